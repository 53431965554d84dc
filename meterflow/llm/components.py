"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, as (node, component); nodes without edges have no row.

    ``edges`` has two columns of node ids.  Every round hangs each node's neighbours below the
    smallest of them, first the larger neighbours, then the smaller ones, until only stars are left.
    The number of rounds grows with the logarithm of the longest path, and a round moves only node
    ids; minima are taken before the shuffle, so that a node with very many neighbours is no task of
    its own.  Each round's edges are written to the shared folder.
    """
    a, b = edges.columns
    now = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(), "edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stored(smaller.union(least).distinct(), "edges")
    return now.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("node"), "component").union(
        now.select("b", "b").distinct())
