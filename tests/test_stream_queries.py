"""Each stream's final table equals the same computation done as one batch."""

from pyspark.sql import functions as F

from meterflow.functions.times import seconds_between, utc_hour
from meterflow.operators import metrics
from meterflow.operators.outcomes import accepted_readings, queue_outcomes
from meterflow.plans import runs
from meterflow.sources import read_table


def _set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _in_rules(rows):
    return rows.where(
        F.col("recorded_at").isNotNull()
        & (F.col("recorded_at") >= F.lit("2026-01-01 00:00:00").cast("timestamp"))
        & (seconds_between(F.col("recorded_at"), F.col("sent_at")) <= 86400)
    )


def test_windowed_counts_equal_batch(spark, small_dir):
    got = runs.stream_type_counts_windowed(spark, small_dir)
    rows = _in_rules(accepted_readings(read_table(spark, small_dir, "queue_messages")))
    want = rows.groupBy("sensor_type", F.window("recorded_at", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("readings")
    ).select("sensor_type", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings")
    cols = ["sensor_type", "window_start", "window_end", "readings"]
    assert _set(got, cols) == _set(want, cols)


def test_dedupe_equals_batch(spark, small_dir):
    got = runs.stream_dedupe_readings(spark, small_dir)
    rows = _in_rules(accepted_readings(read_table(spark, small_dir, "queue_messages")))
    keys = ["sensor_type", "building_id", "measurement_point_id", "recorded_at"]
    want = rows.groupBy(*keys).agg(F.min("received_at").alias("first_received_at"))
    assert _set(got, keys + ["first_received_at"]) == _set(want, keys + ["first_received_at"])


def test_reject_alerts_equal_batch(spark, small_dir):
    got = runs.stream_reject_alerts(spark, small_dir)
    out = queue_outcomes(read_table(spark, small_dir, "queue_messages"), read_table(spark, small_dir, "sensor_routes"))
    per = out.groupBy("sender_id", utc_hour(F.col("received_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count("reason").alias("rejected")
    )
    want = per.where(F.col("rejected") >= 3)
    assert _set(got, ["sender_id", "hour", "rejected", "deliveries"]) == _set(
        want, ["sender_id", "hour", "rejected", "deliveries"])


def test_point_state_equals_batch(spark, small_dir):
    got = runs.latest_reading_per_point(spark, small_dir)
    want = metrics.latest_reading_per_point(accepted_readings(read_table(spark, small_dir, "queue_messages")))
    cols = ["sensor_type", "building_id", "measurement_point_id", "first_recorded_at", "last_recorded_at",
            "readings", "last_sent_at"]
    assert _set(got, cols) == _set(want, cols)
