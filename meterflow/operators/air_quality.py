"""One usable air-quality value per sensor and time, from readings of several sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What devices send when they cannot measure.
ERROR_CODE = -9999
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def one_spelling(name: Column) -> Column:
    """An id without surrounding ASCII white space, with ASCII letters in upper case."""
    return F.translate(F.trim(name, F.lit(" \t\n\x0b\f\r")), _LETTERS, _LETTERS.upper())


def with_faults(readings: DataFrame) -> DataFrame:
    """Adds ``fault``, the first reason why a reading cannot be used; null if it can."""
    value = F.col("value")
    fault = (F.when(F.col("recorded_at").isNull(), "no_time").when(value.isNull(), "no_value")
             .when(F.isnan(value), "not_a_number").when(value == ERROR_CODE, "error_code"))
    return readings.withColumn("fault", fault)


def curated(usable: DataFrame) -> DataFrame:
    """One row per sensor and time, from rows with ``source``, ids, ``recorded_at`` and ``value``.

    The smallest value counts; ``conflict`` tells whether there are others.  Counts and minima are taken before the
    shuffle, so that a sensor with very many copies is no task of its own.
    """
    keys = [one_spelling(F.col(name)).alias(name) for name in ("building_id", "measurement_point_id")]
    return usable.groupBy(*keys, "recorded_at").agg(
        F.min("value").alias("value"), (F.min("value") != F.max("value")).alias("conflict"),
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("source")).alias("sources"))
