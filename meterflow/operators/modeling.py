"""Models over the reading tables: load forecast, power anomalies, sensor faults, load clusters.

All models are fitted with Spark aggregations (or Spark ML for k-means), so
training data never leaves the cluster; only model parameters of fixed size
(cluster centres) reach the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.times import seconds_between, utc_day
from meterflow.operators.outcomes import as_table
from meterflow.schemas import SENSOR_MEASURES, SENTINEL_VALUE
from meterflow.session import landed

POINT = ["building_id", "measurement_point_id"]
_HOUR = 3600


def _epoch(iso: str) -> int:
    return int(datetime.fromisoformat(iso.replace("Z", "+00:00")).timestamp())


def _valid(c):
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(SENTINEL_VALUE))


def _hod(ts):
    return (F.floor(F.unix_seconds(ts) / _HOUR) % 24).cast("int")


def _dow(ts):
    # 1970-01-01 was a Thursday; 0 = Monday.
    return ((F.floor(F.unix_seconds(ts) / 86400) + 3) % 7).cast("int")


def forecast_building_load(
    hourly: DataFrame,
    start: str = "2026-03-22T00:00:00Z",
    end: str = "2026-03-29T00:00:00Z",
    min_training_days: int = 14,
) -> DataFrame:
    """Hourly electricity forecast per building for [start, end) from the hours before ``start``.

    Load is the sum of the building's meters' hourly energy.  The model is the
    median load at the same UTC hour of day over the training days: a daily
    profile that is robust to single odd days (a meter reset, a holiday), where
    a seasonal naive forecast repeats last week's noise.  It falls back to the
    building's median hourly load.  Each median is taken over one building's
    history at one hour of day, so its group is bounded by the number of days.
    Buildings need load on at least ``min_training_days`` training days.
    """
    t0s = _epoch(start)
    t1s = _epoch(end)
    load = hourly.groupBy("building_id", "hour").agg(F.sum("energy_kwh").alias("kwh"))
    # Written down, so that the energy is worked out once for both medians.
    train = landed(load.where(F.unix_seconds("hour") < t0s), "building-load")
    eligible = train.groupBy("building_id").agg(
        F.count_distinct(utc_day(F.col("hour"))).alias("days"), F.median("kwh").alias("median_all")
    ).where(F.col("days") >= min_training_days)
    by_hod = train.groupBy("building_id", _hod(F.col("hour")).alias("hod")).agg(
        F.median("kwh").alias("median_hod")
    )
    grid = eligible.select(
        "building_id", "median_all",
        F.explode(F.sequence(F.lit(t0s), F.lit(t1s - _HOUR), F.lit(_HOUR))).alias("_s"),
    ).withColumn("hour", F.timestamp_seconds("_s"))
    grid = grid.withColumn("hod", _hod(F.col("hour")))
    out = grid.join(by_hod, ["building_id", "hod"], "left")
    forecast = F.greatest(F.lit(0.0), F.coalesce("median_hod", "median_all", F.lit(0.0)))
    return out.select("building_id", "hour", forecast.alias("forecast_kwh"))


def detect_power_anomalies(rows: DataFrame, z_threshold: float = 3.5, min_samples: int = 8) -> DataFrame:
    """Power readings far from the meter's learned normal for that weekday and hour.

    The normal is the mean and standard deviation of total watts in the
    meter's (weekday, hour of day) slot; a slot with fewer than
    ``min_samples`` readings falls back to the meter's hour of day over all
    weekdays, then to the whole meter.  All three levels come from one
    aggregation per slot (partial aggregation before the shuffle, so a meter
    with a large share of the data costs few partial rows per task), whose
    small result is joined back to the readings once.  A reading is
    flagged when it lies more than ``z_threshold`` deviations from its normal.
    Output: the flagged readings and the normal used (``basis``).
    """
    g = as_table(rows, "gems").where(F.col("recorded_at").isNotNull() & _valid(F.col("total_w")))
    g = g.withColumn("hod", _hod(F.col("recorded_at"))).withColumn("dow", _dow(F.col("recorded_at")))
    w = F.col("total_w")
    slots = g.groupBy(*POINT, "hod", "dow").agg(
        F.avg(w).alias("m1"), F.stddev_samp(w).alias("s1"), F.count(F.lit(1)).alias("n1"),
    )
    # Coarser levels are put together from the slots, of which a meter has at most 168.
    squares = F.coalesce((F.col("n1") - 1) * F.col("s1") ** 2, F.lit(0.0)) + F.col("n1") * F.col("m1") ** 2
    normal = slots
    for k, keys in ((2, [*POINT, "hod"]), (3, POINT)):
        over = Window.partitionBy(*keys)
        n = F.sum("n1").over(over)
        mean = F.sum(F.col("n1") * F.col("m1")).over(over) / n
        spread = F.sqrt(F.greatest(F.sum(squares).over(over) - n * mean**2, F.lit(0.0)) / F.nullif(n - 1, F.lit(0)))
        normal = normal.withColumns({f"n{k}": n, f"m{k}": mean, f"s{k}": spread})
    level = (
        F.when(F.col("n1") >= min_samples, F.lit(1))
        .when(F.col("n2") >= min_samples, F.lit(2))
        .when(F.col("n3") >= min_samples, F.lit(3))
    )
    normal = normal.select(
        *POINT, "hod", "dow",
        F.when(level == 1, F.col("m1")).when(level == 2, F.col("m2")).otherwise(F.col("m3")).alias("expected_w"),
        F.when(level == 1, F.col("s1")).when(level == 2, F.col("s2")).otherwise(F.col("s3")).alias("std_w"),
        F.when(level == 1, F.lit("weekday_hour")).when(level == 2, F.lit("hour"))
        .when(level == 3, F.lit("meter")).alias("basis"),
    ).where(F.col("basis").isNotNull())
    scored = g.join(normal, [*POINT, "hod", "dow"]).withColumn(
        "z_score", (F.col("total_w") - F.col("expected_w")) / F.col("std_w")
    )
    return scored.where((F.col("std_w") > 0) & (F.abs("z_score") > z_threshold)).select(
        *POINT, "recorded_at", "total_w", "expected_w", "z_score", "basis"
    )


# Measure used to judge each sensor type's health.
_PRIMARY = {"gems": "total_w", "iaq": "value", "test": "value", "heat": "supply_temperature", "gas": "pressure"}


def classify_sensor_faults(rows: DataFrame, min_readings: int = 6) -> DataFrame:
    """Label each measurement point healthy, frozen, drifting, clock-broken or noisy.

    From one aggregation per point over its primary measure: the share of
    readings with an unreadable, pre-2020 or far-future time (clock-broken,
    over 20%), a single repeated value (frozen), a trend over the history larger
    than half the mean level (drifting), or a standard deviation above the mean
    level (noisy).  The first label that applies wins.
    """
    primary = None
    for t, col in _PRIMARY.items():
        slot = F.col(f"m{SENSOR_MEASURES[t].index(col)}")
        primary = F.when(F.col("sensor_type") == t, slot) if primary is None else primary.when(
            F.col("sensor_type") == t, slot
        )
    parts = rows.select("sensor_type", *POINT, "recorded_at", "sent_at", primary.alias("v"))
    ts = F.col("recorded_at")
    bad_clock = ts.isNull() | (ts < F.timestamp_seconds(F.lit(1577836800))) | (
        seconds_between(ts, F.col("sent_at")) > 86400
    )
    v = F.when(_valid(F.col("v")), F.col("v"))
    hours = F.unix_seconds(ts) / _HOUR
    stats = parts.groupBy("sensor_type", *POINT).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(bad_clock.cast("double")).alias("clock_share"),
        F.count_distinct(v).alias("distinct_values"),
        F.count(v).alias("values"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.regr_slope(v, F.when(~bad_clock, hours)).alias("slope"),
        (F.max(F.when(~bad_clock, hours)) - F.min(F.when(~bad_clock, hours))).alias("span_hours"),
    )
    level = F.greatest(F.abs("mean"), F.lit(1e-9))
    label = (
        F.when(F.col("clock_share") > 0.2, F.lit("clock-broken"))
        .when((F.col("values") >= min_readings) & (F.col("distinct_values") <= 1), F.lit("frozen"))
        .when(F.abs(F.col("slope") * F.col("span_hours")) > 0.5 * level, F.lit("drifting"))
        .when(F.col("std") > level, F.lit("noisy"))
        .otherwise(F.lit("healthy"))
    )
    return stats.select("sensor_type", *POINT, "readings", label.alias("classification"))


def cluster_load_profiles(hourly: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 100) -> DataFrame:
    """k-means clusters of power meters by the shape of their daily load profile.

    profile[h] is the mean hourly energy at UTC hour-of-day h, divided by the
    profile's total; meters lacking an hour or with zero total are left out.
    Spark ML's k-means is run until it converges (``max_iter`` is only the first limit) and each meter is assigned to its
    nearest centre (ties to the lower cluster).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    per_hod = hourly.groupBy(*POINT, _hod(F.col("hour")).alias("hod")).agg(F.avg("energy_kwh").alias("e"))
    prof = per_hod.groupBy(*POINT).pivot("hod", list(range(24))).agg(F.first("e"))
    cols = [F.col(f"`{h}`") for h in range(24)]
    total = sum(cols[1:], cols[0])
    complete = prof.where(F.greatest(*[c.isNull() for c in cols]) == F.lit(False)).where(total > 0)
    # Written down, as every step of the search for clusters reads the profiles again.
    shaped = landed(complete.select(*POINT, F.array(*[c / total for c in cols]).alias("profile")), "load-profiles")
    # k-means needs at least two distinct profiles and no more clusters than profiles.
    distinct = shaped.select("profile").distinct().limit(k).count()
    if distinct <= 1:
        return shaped.select(*POINT, F.lit(0).alias("cluster"))
    vec = shaped.select(*POINT, array_to_vector("profile").alias("features"))
    # A sum of doubles depends on the order of its terms, so centres at rest may still move by a last digit.
    while True:
        model = KMeans(k=min(k, distinct), seed=seed, maxIter=max_iter, tol=1e-12, featuresCol="features").fit(vec)
        if model.summary.numIter < max_iter:
            break
        max_iter *= 4
    return model.transform(vec).select(*POINT, F.col("prediction").cast("int").alias("cluster"))
