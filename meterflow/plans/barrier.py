"""Plan boundary that keeps expensive per-row work from being duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize_row(df: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """Pass every row through a one-row ``inline`` generator.

    Catalyst pushes a filter below a projection by substituting the projected
    expressions into the condition, so a filter on a column derived from a
    JSON parse would parse the body again.  Columns produced by a generator are
    opaque to that rewrite: the work above is computed once per row, in the
    same stage (no shuffle).  ``drop`` lists working columns not needed later.
    """
    cols = [c for c in df.columns if c not in drop]
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in cols]))))


def spread_rows(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a batch over at least ``min_partitions`` tasks before CPU-heavy parsing.

    JSON decoding costs far more CPU than reading.  A scan of a few large
    Parquet row groups yields fewer splits than there are cores, and one task
    would parse them all; in that case rows are dealt round-robin over the
    session's default parallelism (an explicit partition count, which adaptive
    execution keeps).  A scan that already has enough splits, as any large
    input has, is returned unchanged, so no shuffle is added at scale.
    Streaming inputs are returned unchanged (each micro-batch is spread
    inside the batch job).
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    target = int(min_partitions or spark.sparkContext.defaultParallelism)
    try:
        if "Exchange" in df._jdf.queryExecution().executedPlan().toString():
            # Already shuffled: it has the session's shuffle parallelism, and
            # asking an adaptive plan for its partitions would run its stages.
            return df
        current = df.rdd.getNumPartitions()
    except Exception:  # no JVM plan or RDD view (e.g. a remote session): keep the plan as is
        return df
    return df if current >= target else df.repartition(target)
