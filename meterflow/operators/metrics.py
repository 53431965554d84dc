"""Analytics over the typed reading tables.

Inputs are reading rows as produced by ``outcomes.reading_rows`` (accepted
deliveries, one row per reading, with delivery columns and measure slots);
``outcomes.as_table`` names the measures of one type.  Days and hours are UTC
and never depend on the session time zone.  A measure is *valid* when it is
present, not NaN and not the -9999 device error code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.times import seconds_between, utc_day, utc_hour
from meterflow.operators.outcomes import as_table, long_measures
from meterflow.operators.series import counter_increments, counter_series, with_previous, with_run_id
from meterflow.schemas import COUNTER_COLUMNS, SENSOR_MEASURES, SENTINEL_VALUE

POINT = ["building_id", "measurement_point_id"]


def valid(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(SENTINEL_VALUE))


def gems_hourly_energy(rows: DataFrame) -> DataFrame:
    """Hourly energy per power meter from its kWh counter (resets count 0)."""
    inc = counter_increments(as_table(rows, "gems"), "kwh_sum", POINT)
    return inc.groupBy(*POINT, utc_hour(F.col("recorded_at")).alias("hour")).agg(
        F.sum("increment").alias("energy_kwh"), F.count(F.lit(1)).alias("intervals")
    )


def gems_phase_balance(rows: DataFrame) -> DataFrame:
    """Daily current imbalance (max - min) / mean of the three phase currents."""
    g = as_table(rows, "gems")
    phases = [F.col("r_a"), F.col("s_a"), F.col("t_a")]
    mean = (phases[0] + phases[1] + phases[2]) / 3
    ok = (
        F.col("wire").isin(3.0, 4.0) & F.col("recorded_at").isNotNull()
        & valid(phases[0]) & valid(phases[1]) & valid(phases[2]) & (mean > 0)
    )
    imb = (F.greatest(*phases) - F.least(*phases)) / mean
    return (
        g.where(ok)
        .withColumn("imbalance", imb)
        .groupBy(*POINT, utc_day(F.col("recorded_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("imbalance").alias("avg_imbalance"),
            F.max("imbalance").alias("max_imbalance"),
        )
    )


def gems_power_consistency(rows: DataFrame) -> DataFrame:
    """Per meter: readings whose total watts differ from the sum of the phases."""
    g = as_table(rows, "gems")
    single = F.col("wire") == 2.0
    phase_sum = F.when(single, F.col("r_w")).otherwise(F.col("r_w") + F.col("s_w") + F.col("t_w"))
    phases_ok = F.when(single, valid(F.col("r_w"))).otherwise(
        valid(F.col("r_w")) & valid(F.col("s_w")) & valid(F.col("t_w"))
    )
    checked = F.coalesce(valid(F.col("total_w")) & phases_ok, F.lit(False))
    tol = F.greatest(F.lit(1.0), F.abs(F.col("total_w")) * 0.01)
    bad = checked & (F.abs(F.col("total_w") - phase_sum) > tol)
    return (
        g.where(checked)
        .groupBy(*POINT)
        .agg(F.count(F.lit(1)).alias("checked"), F.count(F.when(bad, F.lit(1))).alias("inconsistent"))
    )


def _daily_counter(rows: DataFrame, sensor_type: str, column: str, out: str) -> DataFrame:
    inc = counter_increments(as_table(rows, sensor_type), column, POINT)
    return inc.groupBy("building_id", utc_day(F.col("recorded_at")).alias("day")).agg(
        F.sum("increment").alias(out), F.count_distinct("measurement_point_id").alias("points")
    )


def heat_daily_energy(rows: DataFrame) -> DataFrame:
    """Daily heat energy per building from the cumulative heat counters."""
    return _daily_counter(rows, "heat", "cumulative_heat", "heat")


def gas_daily_consumption(rows: DataFrame) -> DataFrame:
    """Daily gas volume per building from the cumulative flow counters."""
    return _daily_counter(rows, "gas", "cumulative_flow", "volume")


def heat_delta_t(rows: DataFrame) -> DataFrame:
    """Daily mean supply-minus-return temperature per heat meter, and inverted readings."""
    h = as_table(rows, "heat")
    sup, ret = F.col("supply_temperature"), F.col("return_temperature")
    ok = F.col("recorded_at").isNotNull() & valid(sup) & valid(ret)
    return (
        h.where(ok)
        .groupBy(*POINT, utc_day(F.col("recorded_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(sup - ret).alias("avg_delta"),
            F.count(F.when(ret > sup, F.lit(1))).alias("inverted"),
        )
    )


def _valid_iaq(rows: DataFrame) -> DataFrame:
    i = as_table(rows, "iaq")
    return i.where(F.col("recorded_at").isNotNull() & valid(F.col("value")))


def iaq_hourly_stats(rows: DataFrame) -> DataFrame:
    """Hourly min, max and mean per air-quality sensor."""
    return _valid_iaq(rows).groupBy(*POINT, utc_hour(F.col("recorded_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
    )


def iaq_exceedances(rows: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Per building and day: readings above ``threshold`` and the sensors reporting them."""
    above = _valid_iaq(rows).where(F.col("value") > F.lit(float(threshold)))
    return above.groupBy("building_id", utc_day(F.col("recorded_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("measurement_point_id").alias("points"),
        F.min("recorded_at").alias("first_above"),
        F.max("value").alias("peak"),
    )


def hourly_counter_interpolation(rows: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """kWh counter of each power meter at every whole UTC hour, by linear interpolation.

    Only neighbouring readings at most ``max_gap_hours`` apart are bridged.
    """
    series = counter_series(as_table(rows, "gems"), "kwh_sum", POINT)
    pairs = with_previous(series, POINT, "recorded_at", ["value"]).where(
        F.col("prev_recorded_at").isNotNull()
        & (seconds_between(F.col("recorded_at"), F.col("prev_recorded_at")) <= max_gap_hours * 3600)
    )
    t1 = F.unix_seconds("recorded_at")
    first_hour = F.ceil(F.unix_micros("prev_recorded_at") / F.lit(3.6e9)).cast("long") * 3600
    last_hour = F.floor(t1 / 3600).cast("long") * 3600
    hours = pairs.where(first_hour <= last_hour).select(
        *POINT, "prev_recorded_at", "recorded_at", "prev_value", "value",
        F.explode(F.sequence(first_hour, last_hour, F.lit(3600).cast("long"))).alias("_h"),
    )
    span = seconds_between(F.col("recorded_at"), F.col("prev_recorded_at"))
    frac = (F.col("_h") * F.lit(1e6) - F.unix_micros("prev_recorded_at")) / F.lit(1e6) / span
    interpolated = hours.select(
        *POINT,
        F.timestamp_seconds(F.col("_h")).alias("hour"),
        # At a reading's own time the value is the reading, free of rounding.
        F.when(frac == 1, F.col("value"))
        .otherwise(F.col("prev_value") + (F.col("value") - F.col("prev_value")) * frac)
        .alias("kwh_sum"),
    )
    # An hour equal to a reading time is produced by both adjacent pairs, with equal values.
    return interpolated.groupBy(*POINT, "hour").agg(F.first("kwh_sum").alias("kwh_sum"))


def monthly_peak_demand(rows: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Each building's mean and highest quarter-hour demand per UTC month, in kW.

    Between neighbouring readings at most ``max_gap_hours`` apart a meter's kWh counter is taken to rise evenly; pairs
    in which it falls are left out.  A quarter-hour counts for a meter if such pairs cover all of it.
    """
    quarter = 900 * 1_000_000
    series = counter_series(as_table(rows, "gems"), "kwh_sum", POINT)
    pairs = with_previous(series, POINT, "recorded_at", ["value"]).select(
        *POINT, F.unix_micros("prev_recorded_at").alias("start"), F.unix_micros("recorded_at").alias("end"),
        (F.col("value") - F.col("prev_value")).alias("rise"),
    ).where((F.col("rise") >= 0) & (F.col("end") - F.col("start") <= max_gap_hours * 3600 * 1_000_000))
    first, last = (F.floor(at / quarter).cast("long") for at in (F.col("start"), F.col("end") - 1))
    parts = pairs.select(*POINT, "start", "end", "rise", F.explode(F.sequence(first, last)).alias("quarter"))
    covered = F.least("end", (F.col("quarter") + 1) * quarter) - F.greatest("start", F.col("quarter") * quarter)
    # One row per meter and quarter-hour, then one per building and quarter-hour.
    metered = parts.groupBy(*POINT, "quarter").agg(
        F.sum(covered).alias("covered"), F.sum(F.col("rise") * covered / (F.col("end") - F.col("start"))).alias("kwh")
    ).where(F.col("covered") == quarter)
    demand = metered.groupBy("building_id", "quarter").agg((F.sum("kwh") * 4).alias("kw"))
    at = F.timestamp_seconds(F.col("quarter") * 900)
    return demand.groupBy("building_id", F.trunc(utc_day(at), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("quarters"), F.avg("kw").alias("mean_kw"), F.max("kw").alias("peak_kw"), F.max_by(at, "kw").alias("peak_start"),
    )


def unparseable_times(rows: DataFrame) -> DataFrame:
    """``recorded_at`` texts that could not be read as times, per sensor type."""
    bad = rows.where(F.col("recorded_at").isNull() & F.col("recorded_at_text").isNotNull())
    return bad.groupBy("sensor_type", "recorded_at_text").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("sender_id").alias("senders")
    )


def time_format_of(text: Column, parsed: Column) -> Column:
    """Format family of a time text: unreadable, date_only, offset, zulu, space or plain."""
    text = F.trim(text, F.lit(" \t\n\x0b\f\r"))
    return (
        F.when(parsed.isNull(), F.lit("unreadable"))
        .when(~text.contains(":"), F.lit("date_only"))
        .when(text.rlike(r"[+-]\d{2}:\d{2}$"), F.lit("offset"))
        .when(text.endswith("Z"), F.lit("zulu"))
        .when(text.rlike(r"^\d{4}-\d{1,2}-\d{1,2} "), F.lit("space"))
        .otherwise(F.lit("plain"))
    )


def time_format_profile(rows: DataFrame) -> DataFrame:
    """Time text formats (and fraction digits) used per sender."""
    r = rows.where(F.col("recorded_at_text").isNotNull())
    text = F.col("recorded_at_text")
    fraction = F.length(F.regexp_extract(text, r":\d{1,2}\.(\d+)", 1))
    return r.groupBy(
        "sender_id",
        time_format_of(text, F.col("recorded_at")).alias("format"),
        fraction.cast("int").alias("fraction"),
    ).agg(F.count(F.lit(1)).alias("readings"))


def late_readings(rows: DataFrame) -> DataFrame:
    """Lateness (sent_at - recorded_at) bands per sensor type."""
    lateness = seconds_between(F.col("sent_at"), F.col("recorded_at"))
    band = (
        F.when(F.col("recorded_at").isNull(), F.lit("unknown"))
        .when(lateness < 0, F.lit("ahead"))
        .when(lateness < 60, F.lit("under_1m"))
        .when(lateness < 3600, F.lit("1m_to_1h"))
        .when(lateness < 86400, F.lit("1h_to_1d"))
        .otherwise(F.lit("over_1d"))
    )
    return rows.groupBy("sensor_type", band.alias("band")).agg(
        F.count(F.lit(1)).alias("readings"), F.max(lateness).alias("max_lateness_seconds")
    )


def clock_skew_readings(rows: DataFrame, ahead_seconds: int = 300) -> DataFrame:
    """Gateways whose devices report times before 2020 or ahead of sending."""
    r = rows.where(F.col("recorded_at").isNotNull())
    cutoff = F.timestamp_seconds(F.lit(1577836800))  # 2020-01-01T00:00:00Z
    kind = (
        F.when(F.col("recorded_at") < cutoff, F.lit("before_2020"))
        .when(seconds_between(F.col("recorded_at"), F.col("sent_at")) > ahead_seconds, F.lit("ahead"))
    )
    return (
        r.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .groupBy("sender_id", "kind")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("sent_at").alias("first_sent_at"),
            F.min("measurement_point_id").alias("example_point"),
        )
    )


def measure_null_rates(rows: DataFrame) -> DataFrame:
    """Null and NaN rates of every measure column of the five reading tables."""
    long = long_measures(rows)
    return long.groupBy("sensor_type", "column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("nulls"),
        F.count(F.when(F.isnan("value"), F.lit(1))).alias("nans"),
    ).withColumn("null_share", F.col("nulls") / F.col("rows"))


def out_of_range_sentinels(rows: DataFrame) -> DataFrame:
    """Device error codes (-9999) and NaN values per measure column."""
    long = long_measures(rows)
    kind = F.when(F.col("value") == F.lit(SENTINEL_VALUE), F.lit("sentinel")).when(
        F.isnan("value"), F.lit("nan")
    )
    return (
        long.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .groupBy("sensor_type", "column", "kind")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("measurement_point_id").alias("points"))
    )


def duplicate_readings(rows: DataFrame) -> DataFrame:
    """Readings stored more than once for one point and time, and how many versions differ."""
    slots = sorted({c for c in rows.columns if c.startswith("m") and c[1:].isdigit()}, key=lambda c: int(c[1:]))
    r = rows.where(F.col("recorded_at").isNotNull())
    return (
        r.groupBy("sensor_type", *POINT, "recorded_at")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*[F.col(s) for s in slots])).alias("versions"),
        )
        .where(F.col("copies") > 1)
    )


def latest_reading_per_point(rows: DataFrame) -> DataFrame:
    """Per point: first and last reading time, readings and latest send time."""
    r = rows.where(F.col("recorded_at").isNotNull())
    return r.groupBy("sensor_type", *POINT).agg(
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.count(F.lit(1)).alias("readings"),
        F.max("sent_at").alias("last_sent_at"),
    )


def point_activity_daily(rows: DataFrame) -> DataFrame:
    """Daily reading counts per measurement point."""
    r = rows.where(F.col("recorded_at").isNotNull())
    return r.groupBy("sensor_type", *POINT, utc_day(F.col("recorded_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("recorded_at").alias("distinct_times"),
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"),
    )


def reading_gaps(rows: DataFrame, threshold_seconds: int = 6 * 3600) -> DataFrame:
    """Silent periods: neighbouring reading times of a point further apart than the threshold."""
    keys = ["sensor_type", *POINT]
    times = rows.where(F.col("recorded_at").isNotNull()).select(*keys, "recorded_at").distinct()
    prev = with_previous(times, keys, "recorded_at", [])
    gap = seconds_between(F.col("recorded_at"), F.col("prev_recorded_at"))
    return prev.where(gap > threshold_seconds).select(
        *keys,
        F.col("prev_recorded_at").alias("gap_start"),
        F.col("recorded_at").alias("gap_end"),
        F.floor(gap).cast("long").alias("gap_seconds"),
    )


def stuck_sensors(rows: DataFrame, min_run: int = 6) -> DataFrame:
    """Air-quality sensors repeating one value over at least ``min_run`` consecutive times."""
    return stuck_runs(as_table(rows, "iaq"), min_run)


def stuck_runs(readings: DataFrame, min_run: int = 6) -> DataFrame:
    """Runs of one repeated value, from readings with a point, ``value`` and ``recorded_at``.

    Readings without a time or a value are left out and do not end a run.  Of several values
    at one time the smallest counts.
    """
    present = readings.where(
        F.col("recorded_at").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")
    )
    series = present.groupBy(*POINT, "recorded_at").agg(F.min("value").alias("value"))
    prev = with_previous(series, POINT, "recorded_at", ["value"])
    starts = prev.withColumn(
        "_start", F.col("prev_value").isNull() | (F.col("prev_value") != F.col("value"))
    )
    runs = with_run_id(starts, POINT, "recorded_at", "_start")
    return (
        runs.groupBy(*POINT, "run_id")
        .agg(
            F.min("recorded_at").alias("run_start"),
            F.max("recorded_at").alias("run_end"),
            F.min("value").alias("value"),
            F.count(F.lit(1)).alias("run_length"),
        )
        .where(F.col("run_length") >= min_run)
        .drop("run_id")
    )


def power_vs_counter_energy(rows: DataFrame, max_gap_seconds: int = 3600) -> DataFrame:
    """Per power meter: energy by its counter against energy implied by its power readings.

    Both are summed over the same intervals between neighbouring readings: at most
    ``max_gap_seconds`` long and without a fall of the counter.  A ratio far from 1 points to a
    miswired or wrongly scaled meter; it is null where the counter stood still.
    """
    g = as_table(rows, "gems").where(
        F.col("recorded_at").isNotNull() & valid(F.col("kwh_sum")) & valid(F.col("total_w"))
    )
    series = g.groupBy(*POINT, "recorded_at").agg(F.max(F.struct("kwh_sum", "total_w")).alias("_r")).select(
        *POINT, "recorded_at", "_r.kwh_sum", "_r.total_w"
    )
    pairs = with_previous(series, POINT, "recorded_at", ["kwh_sum", "total_w"])
    seconds = seconds_between(F.col("recorded_at"), F.col("prev_recorded_at"))
    implied = (F.col("total_w") + F.col("prev_total_w")) / 2 * seconds / 3600 / 1000
    return (
        pairs.where((seconds <= max_gap_seconds) & (F.col("kwh_sum") >= F.col("prev_kwh_sum")))
        .groupBy(*POINT)
        .agg(
            F.count(F.lit(1)).alias("intervals"),
            F.sum(F.col("kwh_sum") - F.col("prev_kwh_sum")).alias("counter_kwh"),
            F.sum(implied).alias("power_kwh"),
        )
        .withColumn("ratio", F.when(F.col("counter_kwh") != 0, F.col("power_kwh") / F.col("counter_kwh")))
    )


#: Column of the weekly report -> the counter (sensor type, column) it adds up.
UTILITIES = {
    "electricity": ("gems", "kwh_sum"),
    "heat": ("heat", "cumulative_heat"),
    "gas": ("gas", "cumulative_flow"),
}


def weekly_utility_report(rows: DataFrame) -> DataFrame:
    """Electricity, heat and gas used per building and week (Monday, UTC), against the week before.

    All three come from one pass over the counters.  A utility without increments that week is
    null; a ratio is null unless the calendar week just before has a non-zero sum.
    """
    keys = ["sensor_type", "column", *POINT]
    wanted = F.lit(False)
    for sensor_type, column in UTILITIES.values():
        wanted = wanted | ((F.col("sensor_type") == sensor_type) & (F.col("column") == column))
    used = counter_increments(counter_long(rows).where(wanted), "_v", keys)
    day = utc_day(F.col("recorded_at"))
    # One row per building, type and day first, so the weekly step is small.
    daily = used.groupBy("building_id", "sensor_type", day.alias("day")).agg(F.sum("increment").alias("used"))
    weekly = daily.groupBy("building_id", F.trunc("day", "week").alias("week")).agg(
        *[F.sum(F.when(F.col("sensor_type") == t, F.col("used"))).alias(u) for u, (t, _) in UTILITIES.items()],
        F.count_distinct("day").alias("days_metered"),
    )
    # A building has one row per week, so its window stays small whatever the data volume.
    w = Window.partitionBy("building_id").orderBy("week")
    follows = F.lag("week").over(w) == F.date_sub("week", 7)
    ratios = []
    for u in UTILITIES:
        before = F.when(follows, F.lag(u).over(w))
        ratios.append(F.when(before != 0, F.col(u) / before).alias(f"{u}_ratio"))
    return weekly.select("building_id", "week", *UTILITIES, *ratios, "days_metered")


def counter_long(rows: DataFrame) -> DataFrame:
    """One row per (reading, cumulative counter column of its type), in one pass.

    Columns: sensor_type, building_id, measurement_point_id, column,
    recorded_at, _v.
    """
    pairs = F.array(*[
        F.struct(F.lit(t).alias("t"), F.lit(c).alias("column"), F.col(f"m{SENSOR_MEASURES[t].index(c)}").alias("_v"))
        for t, cols in COUNTER_COLUMNS.items() for c in cols
    ])
    mine = F.filter(pairs, lambda p: p["t"] == F.col("sensor_type"))
    return rows.where(F.col("sensor_type").isin(*COUNTER_COLUMNS)).select(
        "sensor_type", *POINT, "recorded_at",
        F.inline(F.transform(mine, lambda p: F.struct(p["column"].alias("column"), p["_v"].alias("_v")))),
    )


def counter_resets(rows: DataFrame) -> DataFrame:
    """Drops in cumulative counters (meter replacement or rollover)."""
    keys = ["sensor_type", *POINT, "column"]
    series = counter_series(counter_long(rows), "_v", keys)
    prev = with_previous(series, keys, "recorded_at", ["value"])
    return prev.where(F.col("value") < F.col("prev_value")).select(
        *keys, "recorded_at", F.col("prev_value").alias("before"), F.col("value").alias("after")
    )


def building_daily_summary(rows: DataFrame) -> DataFrame:
    """Per building and day: readings of each sensor type and active points."""
    r = rows.where(F.col("recorded_at").isNotNull())
    counts = [
        F.count(F.when(F.col("sensor_type") == t, F.lit(1))).alias(t)
        for t in ("gems", "iaq", "heat", "gas", "test")
    ]
    return r.groupBy("building_id", utc_day(F.col("recorded_at")).alias("day")).agg(
        *counts, F.count_distinct("sensor_type", "measurement_point_id").alias("points")
    )


def merge_keyed(existing: DataFrame | None, updates: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Upsert ``updates`` into ``existing``: one row per key, the greatest ``order`` wins.

    The merge is a union and a ``max_by`` aggregation (partial aggregation
    before the shuffle), so merging the same rows again, in any order or
    batching, leaves the result unchanged.
    """
    both = updates if existing is None else existing.unionByName(updates)
    payload = [c for c in both.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    return both.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), ordering).alias("_w")
    ).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])


def merge_gems_readings(rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Gems readings upserted by (building, point, time); latest send wins."""
    g = as_table(rows, "gems", "sent_at", "receipt_handle", "pos").where(F.col("recorded_at").isNotNull())
    merged = merge_keyed(existing, g, [*POINT, "recorded_at"], ["sent_at", "receipt_handle", "pos"])
    cols = [c for c in as_table(rows, "gems").columns]
    return merged.select(*cols, "sent_at", "receipt_handle", "pos")


def approx_distinct_points(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (type, point) pairs per building and day (HyperLogLog++)."""
    r = rows.where(F.col("recorded_at").isNotNull())
    pair = F.concat_ws("\u0001", F.col("sensor_type"), F.col("measurement_point_id"))
    return r.groupBy("building_id", utc_day(F.col("recorded_at")).alias("day")).agg(
        F.approx_count_distinct(pair, rsd).alias("est_points")
    )


def approx_iaq_percentiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of air quality per building."""
    i = as_table(rows, "iaq").where(valid(F.col("value")))
    p = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return i.groupBy("building_id").agg(p.alias("_p")).select(
        "building_id", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99")
    )


# Reference SQL (DuckDB dialect, session time zone UTC) over the typed reading
# tables registered as views: one view per sensor type (gems, iaq, heat, gas,
# test: the table columns plus sensor_type) and ``readings`` (all accepted
# readings with their delivery columns).  Each states what the query of the
# same name returns; the tests compare both.
VALID = "({c} IS NOT NULL AND NOT isnan({c}) AND {c} <> -9999)"

GEMS_PHASE_BALANCE_SQL = f"""
SELECT building_id, measurement_point_id, CAST(recorded_at AS DATE) AS day,
       count(*) AS readings,
       avg((greatest(r_a, s_a, t_a) - least(r_a, s_a, t_a)) / ((r_a + s_a + t_a) / 3)) AS avg_imbalance,
       max((greatest(r_a, s_a, t_a) - least(r_a, s_a, t_a)) / ((r_a + s_a + t_a) / 3)) AS max_imbalance
FROM gems
WHERE wire IN (3, 4) AND recorded_at IS NOT NULL
  AND {VALID.format(c="r_a")} AND {VALID.format(c="s_a")} AND {VALID.format(c="t_a")}
  AND (r_a + s_a + t_a) / 3 > 0
GROUP BY ALL
"""

GEMS_POWER_CONSISTENCY_SQL = f"""
WITH c AS (
  SELECT building_id, measurement_point_id, total_w,
         CASE WHEN wire = 2 THEN r_w ELSE r_w + s_w + t_w END AS phase_sum,
         {VALID.format(c="total_w")} AND CASE WHEN wire = 2 THEN {VALID.format(c="r_w")}
             ELSE {VALID.format(c="r_w")} AND {VALID.format(c="s_w")} AND {VALID.format(c="t_w")} END AS checked
  FROM gems
)
SELECT building_id, measurement_point_id, count(*) AS checked,
       count(*) FILTER (WHERE abs(total_w - phase_sum) > greatest(1, abs(total_w) * 0.01)) AS inconsistent
FROM c WHERE checked
GROUP BY ALL
"""

HEAT_DELTA_T_SQL = f"""
SELECT building_id, measurement_point_id, CAST(recorded_at AS DATE) AS day,
       count(*) AS readings,
       avg(supply_temperature - return_temperature) AS avg_delta,
       count(*) FILTER (WHERE return_temperature > supply_temperature) AS inverted
FROM heat
WHERE recorded_at IS NOT NULL AND {VALID.format(c="supply_temperature")} AND {VALID.format(c="return_temperature")}
GROUP BY ALL
"""

IAQ_HOURLY_STATS_SQL = f"""
SELECT building_id, measurement_point_id, date_trunc('hour', recorded_at) AS hour,
       count(*) AS readings, min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM iaq
WHERE recorded_at IS NOT NULL AND {VALID.format(c="value")}
GROUP BY ALL
"""

IAQ_EXCEEDANCES_SQL = f"""
SELECT building_id, CAST(recorded_at AS DATE) AS day, count(*) AS readings,
       count(DISTINCT measurement_point_id) AS points, min(recorded_at) AS first_above, max(value) AS peak
FROM iaq
WHERE recorded_at IS NOT NULL AND {VALID.format(c="value")} AND value > 1000
GROUP BY ALL
"""

LATE_READINGS_SQL = """
WITH r AS (
  SELECT sensor_type, recorded_at, (epoch_us(sent_at) - epoch_us(recorded_at)) / 1e6 AS lateness FROM readings
)
SELECT sensor_type,
       CASE WHEN recorded_at IS NULL THEN 'unknown' WHEN lateness < 0 THEN 'ahead'
            WHEN lateness < 60 THEN 'under_1m' WHEN lateness < 3600 THEN '1m_to_1h'
            WHEN lateness < 86400 THEN '1h_to_1d' ELSE 'over_1d' END AS band,
       count(*) AS readings, max(lateness) AS max_lateness_seconds
FROM r GROUP BY ALL
"""

CLOCK_SKEW_READINGS_SQL = """
WITH r AS (
  SELECT sender_id, sent_at, measurement_point_id,
         CASE WHEN recorded_at < TIMESTAMPTZ '2020-01-01 00:00:00+00' THEN 'before_2020'
              WHEN (epoch_us(recorded_at) - epoch_us(sent_at)) / 1e6 > 300 THEN 'ahead' END AS kind
  FROM readings WHERE recorded_at IS NOT NULL
)
SELECT sender_id, kind, count(*) AS readings, min(sent_at) AS first_sent_at,
       min(measurement_point_id) AS example_point
FROM r WHERE kind IS NOT NULL GROUP BY ALL
"""

UNPARSEABLE_TIMES_SQL = """
SELECT sensor_type, recorded_at_text, count(*) AS readings, count(DISTINCT sender_id) AS senders
FROM readings WHERE recorded_at IS NULL AND recorded_at_text IS NOT NULL
GROUP BY ALL
"""

POINT_ACTIVITY_DAILY_SQL = """
SELECT sensor_type, building_id, measurement_point_id, CAST(recorded_at AS DATE) AS day,
       count(*) AS readings, count(DISTINCT recorded_at) AS distinct_times,
       min(recorded_at) AS first_at, max(recorded_at) AS last_at
FROM readings WHERE recorded_at IS NOT NULL
GROUP BY ALL
"""

BUILDING_DAILY_SUMMARY_SQL = """
SELECT building_id, CAST(recorded_at AS DATE) AS day,
       count(*) FILTER (WHERE sensor_type = 'gems') AS gems,
       count(*) FILTER (WHERE sensor_type = 'iaq') AS iaq,
       count(*) FILTER (WHERE sensor_type = 'heat') AS heat,
       count(*) FILTER (WHERE sensor_type = 'gas') AS gas,
       count(*) FILTER (WHERE sensor_type = 'test') AS test,
       count(DISTINCT (sensor_type, measurement_point_id)) AS points
FROM readings WHERE recorded_at IS NOT NULL
GROUP BY ALL
"""

READING_GAPS_SQL = """
WITH t AS (
  SELECT DISTINCT sensor_type, building_id, measurement_point_id, recorded_at FROM readings
  WHERE recorded_at IS NOT NULL
), p AS (
  SELECT *, lag(recorded_at) OVER (PARTITION BY sensor_type, building_id, measurement_point_id
                                   ORDER BY recorded_at) AS prev FROM t
)
SELECT sensor_type, building_id, measurement_point_id, prev AS gap_start, recorded_at AS gap_end,
       CAST(floor((epoch_us(recorded_at) - epoch_us(prev)) / 1e6) AS BIGINT) AS gap_seconds
FROM p WHERE (epoch_us(recorded_at) - epoch_us(prev)) / 1e6 > 21600
"""

GEMS_HOURLY_ENERGY_SQL = f"""
WITH s AS (
  SELECT building_id, measurement_point_id, recorded_at, max(kwh_sum) AS v FROM gems
  WHERE recorded_at IS NOT NULL AND {VALID.format(c="kwh_sum")} GROUP BY ALL
), p AS (
  SELECT *, lag(v) OVER (PARTITION BY building_id, measurement_point_id ORDER BY recorded_at) AS pv FROM s
)
SELECT building_id, measurement_point_id, date_trunc('hour', recorded_at) AS hour,
       sum(greatest(v - pv, 0)) AS energy_kwh, count(*) AS intervals
FROM p WHERE pv IS NOT NULL GROUP BY ALL
"""

HEAT_DAILY_ENERGY_SQL = f"""
WITH s AS (
  SELECT building_id, measurement_point_id, recorded_at, max(cumulative_heat) AS v FROM heat
  WHERE recorded_at IS NOT NULL AND {VALID.format(c="cumulative_heat")} GROUP BY ALL
), p AS (
  SELECT *, lag(v) OVER (PARTITION BY building_id, measurement_point_id ORDER BY recorded_at) AS pv FROM s
)
SELECT building_id, CAST(recorded_at AS DATE) AS day, sum(greatest(v - pv, 0)) AS heat,
       count(DISTINCT measurement_point_id) AS points
FROM p WHERE pv IS NOT NULL GROUP BY ALL
"""

DUPLICATE_READINGS_SQL = """
SELECT sensor_type, building_id, measurement_point_id, recorded_at, count(*) AS copies,
       count(DISTINCT [m0, m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11, m12, m13, m14, m15, m16, m17]) AS versions
FROM readings WHERE recorded_at IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

GAS_DAILY_CONSUMPTION_SQL = f"""
WITH s AS (
  SELECT building_id, measurement_point_id, recorded_at, max(cumulative_flow) AS v FROM gas
  WHERE recorded_at IS NOT NULL AND {VALID.format(c="cumulative_flow")} GROUP BY ALL
), p AS (
  SELECT *, lag(v) OVER (PARTITION BY building_id, measurement_point_id ORDER BY recorded_at) AS pv FROM s
)
SELECT building_id, CAST(recorded_at AS DATE) AS day, sum(greatest(v - pv, 0)) AS volume,
       count(DISTINCT measurement_point_id) AS points
FROM p WHERE pv IS NOT NULL GROUP BY ALL
"""

TIME_FORMAT_PROFILE_SQL = r"""
SELECT sender_id,
       CASE WHEN recorded_at IS NULL THEN 'unreadable'
            WHEN regexp_full_match(recorded_at_text, '\d{4}-\d{1,2}-\d{1,2}(Z|[+-]\d{2}:\d{2})?') THEN 'date_only'
            WHEN regexp_matches(recorded_at_text, '[+-]\d{2}:\d{2}$') THEN 'offset'
            WHEN ends_with(recorded_at_text, 'Z') THEN 'zulu'
            WHEN regexp_matches(recorded_at_text, '^\d{4}-\d{1,2}-\d{1,2} ') THEN 'space'
            ELSE 'plain' END AS format,
       CAST(length(regexp_extract(recorded_at_text, ':\d{1,2}\.(\d+)', 1)) AS INTEGER) AS fraction,
       count(*) AS readings
FROM readings WHERE recorded_at_text IS NOT NULL
GROUP BY ALL
"""

HOURLY_COUNTER_INTERPOLATION_SQL = f"""
WITH s AS (
  SELECT building_id, measurement_point_id, recorded_at AS t, max(kwh_sum) AS v FROM gems
  WHERE recorded_at IS NOT NULL AND {VALID.format(c="kwh_sum")} GROUP BY ALL
), p AS (
  SELECT *, lag(t) OVER w AS pt, lag(v) OVER w AS pv
  FROM s WINDOW w AS (PARTITION BY building_id, measurement_point_id ORDER BY t)
), pairs AS (
  SELECT * FROM p WHERE pt IS NOT NULL AND epoch_us(t) - epoch_us(pt) <= CAST(86400000000 AS BIGINT)
), h AS (
  SELECT building_id, measurement_point_id, pt, t, pv, v,
         unnest(generate_series(
           CASE WHEN date_trunc('hour', pt) < pt THEN date_trunc('hour', pt) + INTERVAL 1 HOUR ELSE pt END,
           date_trunc('hour', t), INTERVAL 1 HOUR)) AS hour
  FROM pairs
)
SELECT building_id, measurement_point_id, hour,
       max(pv + (v - pv) * ((epoch_us(hour) - epoch_us(pt)) / (epoch_us(t) - epoch_us(pt)))) AS kwh_sum
FROM h GROUP BY ALL
"""

MERGE_GEMS_READINGS_SQL = """
SELECT * EXCLUDE (sent_at, receipt_handle, pos, rk) FROM (
  SELECT g.*, row_number() OVER (PARTITION BY building_id, measurement_point_id, recorded_at
                                 ORDER BY sent_at DESC, receipt_handle DESC, pos DESC) AS rk
  FROM gems_keyed g WHERE recorded_at IS NOT NULL
) WHERE rk = 1
"""

# Over a view ``iaq_history`` with the columns that ``stuck_runs`` takes.
STUCK_RUNS_SQL = """
WITH series AS (
    SELECT building_id, measurement_point_id, recorded_at, min(value) AS value
    FROM iaq_history WHERE recorded_at IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY building_id, measurement_point_id ORDER BY recorded_at)
            - row_number() OVER (PARTITION BY building_id, measurement_point_id, value ORDER BY recorded_at) AS run
    FROM series
)
SELECT building_id, measurement_point_id, min(recorded_at) AS run_start, max(recorded_at) AS run_end, value,
       count(*) AS run_length
FROM numbered GROUP BY building_id, measurement_point_id, value, run HAVING count(*) >= 6
"""
