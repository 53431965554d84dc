"""Keyed tables: one row per key, in which a merge writes only the days that it touches.

Every merge appends new versions of those days.  A day's rows are those of its latest version, so
a reader never sees half a merge, and other days are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.times import utc_day
from meterflow.operators.metrics import merge_keyed
from meterflow.plans.store import BATCH_COLUMN, TableStore
from meterflow.session import landed


def read_keyed(store: TableStore, table: str) -> DataFrame:
    """The table's present rows, with their ``day``."""
    rows = store.read_batches(table)
    latest = rows.groupBy("day").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return rows.join(latest, ["day", BATCH_COLUMN], "left_semi").drop(BATCH_COLUMN)


def merge_into(store: TableStore, table: str, updates: DataFrame, keys: list[str], order: list[str], version: int) -> None:
    """Update the rows whose ``keys`` are in the table, insert the others; the greatest ``order`` wins.

    ``recorded_at``, never null, must be among the keys.  Versions count up from merge to merge; the same one
    is given again only to repeat a merge that failed.
    """
    updates = landed(updates.withColumn("day", utc_day(F.col("recorded_at"))), "updates")
    existing = None
    if store.exists(table):
        existing = read_keyed(store, table).join(updates.select("day").distinct(), "day", "left_semi")
    store.append(merge_keyed(existing, updates, [*keys, "day"], order), table, f"v{version:010d}")
