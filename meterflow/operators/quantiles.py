"""Exact nearest-rank percentiles per group without gathering a group in one task.

The nearest-rank p-th percentile of N values is the smallest value v with at
least p*N values at or below it, i.e. the value of rank k = ceil(p*N).

A percentile aggregate over a hot group (one worker, one sender) would buffer
all of its values in one task.  Here values are first counted per
(group, bucket), with buckets on a fine monotone log scale, which is a plain
aggregation with map-side combine.  A running sum over the small bucket table
locates the bucket that holds rank k; only the distinct values of that one
bucket are then ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative bucket width on the log scale (about 0.1% of the value).
_BUCKET_WIDTH = 0.001


def _bucket(v: Column) -> Column:
    key = F.signum(v) * F.log1p(F.abs(v))
    return F.floor(key / F.lit(_BUCKET_WIDTH)).cast("long")


def exact_percentiles(
    df: DataFrame, group_cols: list[str], value_col: str, quantiles: dict[str, float]
) -> DataFrame:
    """One row per group with one column per requested nearest-rank percentile.

    NULL and NaN values are ignored.  ``quantiles`` maps output column names to
    fractions in (0, 1].
    """
    vals = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    vals = vals.withColumn("_b", _bucket(F.col("_v")))
    buckets = vals.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_b")
    buckets = (
        buckets.withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_total", F.sum("_n").over(Window.partitionBy(*group_cols)))
    )
    qs = F.array(*[
        F.struct(F.lit(name).alias("_q"), F.lit(float(p)).alias("_p")) for name, p in quantiles.items()
    ])
    targets = (
        buckets.select("*", F.inline(qs))
        .withColumn("_k", F.greatest(F.lit(1), F.ceil(F.col("_p") * F.col("_total"))))
        .where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_n") < F.col("_k")))
        .select(*group_cols, "_b", "_q", (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_r"))
    )
    inside = (
        vals.join(targets, [*group_cols, "_b"])
        .groupBy(*group_cols, "_q", "_r", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w2 = Window.partitionBy(*group_cols, "_q").orderBy("_v")
    picked = (
        inside.withColumn("_cum", F.sum("_c").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
        .where((F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_c") < F.col("_r")))
        .select(*group_cols, "_q", "_v")
    )
    return picked.groupBy(*group_cols).pivot("_q", list(quantiles)).agg(F.first("_v"))
