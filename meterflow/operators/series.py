"""Neighbour and run computations over per-point time series, skew-safe.

A window partitioned by measurement point alone would put a point's whole
history in one task, and a single point may hold a large share of all rows.
Here a series is cut into consecutive pieces of fixed length in time (one
hour by default), so a window task holds one point-hour, which the device's
reporting rate bounds however much data there is.  Values that cross a piece
boundary come from a summary with one row per (series, piece), on which a
window per series covers only the pieces that hold data.  Pieces are a
function of the data alone, so every branch of the plan, and every retried
task, assigns a row to the same piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


PIECE_SECONDS = 3600


def _pieces(df: DataFrame, ts: str, piece_seconds: int) -> DataFrame:
    return df.withColumn("_piece", F.floor(F.unix_micros(F.col(ts)) / F.lit(piece_seconds * 1_000_000)))


def _with_summary(df: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Join the piece summary to its rows.

    The null-safe comparison adds no filter to either side, so both keep the same input plan and
    Spark computes it once.
    """
    names = {k: f"_of_{k}" for k in [*keys, "_piece"]}
    summary = summary.withColumnsRenamed(names)
    same = [F.col(k).eqNullSafe(F.col(renamed)) for k, renamed in names.items()]
    return df.join(summary, same, "left").drop(*names.values())


def with_previous(
    df: DataFrame, keys: list[str], ts: str, cols: list[str], piece_seconds: int = PIECE_SECONDS
) -> DataFrame:
    """Add ``prev_<ts>`` and ``prev_<col>``: the previous row of the same series by ``ts``.

    ``df`` must hold at most one row per (keys, ts).  The first row of a series
    gets NULLs.
    """
    df = _pieces(df, ts, piece_seconds)
    w = Window.partitionBy(*keys, "_piece").orderBy(ts)
    out = df.withColumn(f"prev_{ts}", F.lag(ts).over(w))
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    last = df.groupBy(*keys, "_piece").agg(
        F.max_by(F.struct(F.col(ts).alias("t"), *[F.col(c).alias(c) for c in cols]), F.col(ts)).alias("_last")
    )
    carry = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_piece"))
    ).drop("_last")
    out = _with_summary(out, carry, keys)
    # The first row of a piece takes its previous row from the piece summary.
    out = out.withColumn("_first_in_piece", F.col(f"prev_{ts}").isNull())
    for c in cols:
        out = out.withColumn(
            f"prev_{c}", F.when(F.col("_first_in_piece"), F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}"))
        )
    out = out.withColumn(
        f"prev_{ts}", F.when(F.col("_first_in_piece"), F.col("_carry.t")).otherwise(F.col(f"prev_{ts}"))
    )
    return out.drop("_carry", "_piece", "_first_in_piece")


def with_run_id(
    df: DataFrame, keys: list[str], ts: str, starts: str, piece_seconds: int = PIECE_SECONDS
) -> DataFrame:
    """Add ``run_id``: the running count of rows flagged ``starts`` in the series up to ``ts``.

    Rows with the same ``run_id`` form one run.  The running count is taken per
    piece and offset by the starts of earlier pieces (a window over the piece
    summary).
    """
    df = _pieces(df, ts, piece_seconds)
    w = Window.partitionBy(*keys, "_piece").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    flag = F.col(starts).cast("long")
    out = df.withColumn("_in_piece", F.sum(flag).over(w))
    per_piece = df.groupBy(*keys, "_piece").agg(F.sum(flag).alias("_n"))
    wp = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_piece.withColumn("_offset", F.coalesce(F.sum("_n").over(wp), F.lit(0))).drop("_n")
    return (
        _with_summary(out, offsets, keys)
        .withColumn("run_id", F.col("_offset") + F.col("_in_piece"))
        .drop("_piece", "_in_piece", "_offset")
    )


def counter_series(rows: DataFrame, value_col: str, keys: list[str]) -> DataFrame:
    """A cumulative counter's series: one value per (keys, recorded_at), the largest.

    Readings with NULL time, NULL, NaN or -9999 values are left out.
    """
    v = F.col(value_col)
    clean = rows.where(
        F.col("recorded_at").isNotNull() & v.isNotNull() & ~F.isnan(v) & (v != F.lit(-9999.0))
    )
    return clean.groupBy(*keys, "recorded_at").agg(F.max(v).alias("value"))


def counter_increments(rows: DataFrame, value_col: str, keys: list[str]) -> DataFrame:
    """Each time after the first: increment = value - previous value, 0 when negative."""
    series = counter_series(rows, value_col, keys)
    prev = with_previous(series, keys, "recorded_at", ["value"])
    return prev.where(F.col("prev_recorded_at").isNotNull()).withColumn(
        "increment", F.greatest(F.col("value") - F.col("prev_value"), F.lit(0.0))
    )
