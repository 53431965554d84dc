"""Ready-to-run jobs over a folder of input tables: ``fn(spark, data_dir) -> DataFrame``.

Each function reads the tables it needs from ``data_dir`` with their declared
schemas, runs the library's operators or jobs over all of their rows, and
returns the result.  Jobs that write tables (the ingest paths, the streams)
write into a fresh run folder under the cluster's shared checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

import logging
from datetime import timedelta
from functools import reduce

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.times import utc_day
from meterflow.operators import envelopes as env
from meterflow.operators import air_quality, metrics, modeling, profiles, queue_health, readings
from meterflow.operators.outcomes import (
    accepted_readings,
    as_table,
    assess_messages,
    assess_requests,
    direct_reason,
    load_routes,
    queue_outcomes,
    reading_rows,
    route_of,
    typed_readings,
)
from meterflow.plans import exports, jobs, repair
from meterflow.plans.keyed import merge_into, read_keyed
from meterflow.plans.recovery import (
    crash_and_resume,
    drain,
    load_in_runs,
    retry_rejected,
    unacknowledged,
    write_by_group,
)
from meterflow.plans.parts import PART_BYTES
from meterflow.plans.store import NamedTables, TableStore
from meterflow.schemas import KNOWN_TYPES, table_schema
from meterflow.session import landed, landed_apart, prepare_session, run_dir
from meterflow.sources import land_heartbeat, read_inbox_stream, read_table, stage_inbox, stream_table
from meterflow.streaming import air_alarms
from meterflow.streaming import queue_stream as qs

logger = logging.getLogger(__name__)

# Replays stage the inbox as at least this many time slices (micro-batches).
INBOX_SLICES = 4


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "queue_messages")


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_routes")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_readings(_messages(spark, data_dir))


def _workspace(spark: SparkSession, label: str) -> tuple[str, TableStore]:
    root = run_dir(spark, label)
    return root, TableStore(spark, f"{root}/tables")


def _files_per_batch(spark: SparkSession) -> int:
    return int(spark.sparkContext.defaultParallelism)


def _staged(spark: SparkSession, df: DataFrame, inbox: str, bytes_of_row: Column, order_by: str = "received_at") -> None:
    """Stage rows as an inbox: time slices of at most about ``PART_BYTES``, with one file per core."""
    size = df.agg(F.sum(bytes_of_row)).first()[0] or 0
    stage_inbox(df, inbox, max(INBOX_SLICES, -(-size // PART_BYTES)), order_by, _files_per_batch(spark))


def _inbox(spark: SparkSession, data_dir: str, root: str) -> str:
    """The queue table staged as an inbox."""
    _staged(spark, _messages(spark, data_dir), f"{root}/inbox", F.octet_length("body"))
    return f"{root}/inbox"


# --- envelopes and readings ---------------------------------------------------------


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue table read as a stream and landed as a table."""
    root, store = _workspace(spark, "read-messages")
    stream = stream_table(spark, data_dir, "queue_messages")
    q = (
        stream.writeStream.foreachBatch(lambda b, i: store.append(b, "inbox_copy", f"m{i:010d}"))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return store.read("inbox_copy")


def parse_envelope(spark, data_dir):
    """Parse status and the three envelope fields of every delivery."""
    return env.parse_envelope(_messages(spark, data_dir))


def accept_envelopes(spark, data_dir):
    """Direct-path requests given as JSON text or as a struct, in one envelope shape."""
    prepare_session(spark)
    return env.accept_envelopes(read_table(spark, data_dir, "api_requests"))


def filter_known_types(spark, data_dir):
    """Deliveries whose sensor_type is exactly one of the five known types; the others go to the rejects table."""
    _, store = _workspace(spark, "known-types")
    known, others = env.split_known_types(_messages(spark, data_dir))
    store.append(others, jobs.REJECTS_TABLE, "t0000000001")
    return known


def require_envelope_fields(spark, data_dir):
    """Which of sensor_type, building_id and data are falsy in each object envelope."""
    return env.require_envelope_fields(_messages(spark, data_dir))


def split_by_sensor_type(spark, data_dir):
    """Deliveries and readings per known sensor type present."""
    return env.split_by_sensor_type(_messages(spark, data_dir))


def flatten_payload(spark, data_dir):
    """One row per reading element of deliveries with a known type and usable data."""
    return env.flatten_payload(_messages(spark, data_dir))


def merge_payloads(spark, data_dir):
    """Per type: readings, contributing deliveries and distinct reading values."""
    return env.merge_payloads(_messages(spark, data_dir))


def apply_schema(spark, data_dir):
    """Each reading element fitted to its type's schema, with its status."""
    return readings.apply_schema(_messages(spark, data_dir))


def enforce_required(spark, data_dir):
    """Per delivery: readings missing a building, measurement point or time."""
    return readings.enforce_required(_messages(spark, data_dir))


def normalize_recorded_at(spark, data_dir):
    """Each distinct recorded_at text and the UTC instant it denotes."""
    return readings.normalize_recorded_at(_messages(spark, data_dir))


def gems_readings(spark, data_dir):
    """Typed rows of the power-meter table from every accepted delivery."""
    return typed_readings(_messages(spark, data_dir), "gems")


def iaq_readings(spark, data_dir):
    """Typed rows of the air-quality table from every accepted delivery."""
    return typed_readings(_messages(spark, data_dir), "iaq")


def heat_readings(spark, data_dir):
    """Typed rows of the heat-meter table from every accepted delivery."""
    return typed_readings(_messages(spark, data_dir), "heat")


def gas_readings(spark, data_dir):
    """Typed rows of the gas-meter table from every accepted delivery."""
    return typed_readings(_messages(spark, data_dir), "gas")


def test_readings(spark, data_dir):
    """Typed rows of the test table from every accepted delivery."""
    return typed_readings(_messages(spark, data_dir), "test")


def classify_errors(spark, data_dir):
    """The rejects table as the queue stream wrote it: every rejected delivery with reason, category and body."""
    return ingest_stream_tables(spark, data_dir, "rejects").read(jobs.REJECTS_TABLE).select(
        "message_id", "receipt_handle", "sensor_type", "building_id", "reason", "category", "body"
    )


def audit_records(spark, data_dir):
    """Violations of the stricter declared reading models."""
    return profiles.audit_records(env.decode_envelopes(_messages(spark, data_dir), keep=env.IDS))


def route_to_table(spark, data_dir):
    """Route status and table of every sensor type seen in object envelopes."""
    return profiles.route_to_table(env.decode_envelopes(_messages(spark, data_dir), keep=()), _routes(spark, data_dir))


def route_config_check(spark, data_dir):
    """Unset routes, routes of unknown types and tables shared by two types."""
    return profiles.route_config_check(spark, _routes(spark, data_dir))


def building_id_mismatch(spark, data_dir):
    """Accepted deliveries whose envelope names another building than their readings."""
    return profiles.building_id_mismatch(assess_messages(_messages(spark, data_dir), keep=env.IDS))


def queue_vs_direct_outcomes(spark, data_dir):
    """How the queue rules and the direct rules judge the same deliveries."""
    m = _messages(spark, data_dir)
    judged = assess_messages(m, "queue", keep=())

    route = route_of(F.col("sensor_type"), load_routes(_routes(spark, data_dir)))
    unset = F.when(route.isNull(), F.lit("table_unset"))
    both = judged.withColumn("_q", F.coalesce(F.col("check_reason"), unset)).withColumn(
        "_d", F.coalesce(direct_reason(judged), unset)
    )
    rows = F.coalesce(F.size("_recs"), F.lit(0)).cast("long")
    return both.groupBy(
        F.coalesce(F.col("_q"), F.lit("accepted")).alias("queue_outcome"),
        F.coalesce(F.col("_d"), F.lit("accepted")).alias("direct_outcome"),
    ).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.when(F.col("_q").isNull(), rows).otherwise(F.lit(0))).cast("long").alias("rows_queue"),
        F.sum(F.when(F.col("_d").isNull(), rows).otherwise(F.lit(0))).cast("long").alias("rows_direct"),
    )


# --- inbox and acknowledgement health ---------------------------------------------------


def redelivery_report(spark, data_dir):
    """Messages delivered under more than one receipt handle."""
    return queue_health.redelivery_report(_messages(spark, data_dir))


def duplicate_deliveries_landed(spark, data_dir):
    """Deliveries stored more than once in the inbox."""
    return queue_health.duplicate_deliveries_landed(_messages(spark, data_dir))


def resent_bodies(spark, data_dir):
    """Byte-identical bodies sent as different messages."""
    return queue_health.resent_bodies(_messages(spark, data_dir))


def pending_messages(spark, data_dir):
    """Messages none of whose deliveries was ever deleted from the queue."""
    return queue_health.pending_messages(_messages(spark, data_dir), read_table(spark, data_dir, "ack_log"))


def ack_failures(spark, data_dir):
    """Failed delete attempts per outcome and worker, repaired ones and unknown handles."""
    return queue_health.ack_failures(read_table(spark, data_dir, "ack_log"), _messages(spark, data_dir))


def acked_then_redelivered(spark, data_dir):
    """Messages delivered again after a successful delete."""
    return queue_health.acked_then_redelivered(_messages(spark, data_dir), read_table(spark, data_dir, "ack_log"))


def ack_latency(spark, data_dir):
    """Seconds from receipt to delete attempt per worker: median, 95th percentile, maximum."""
    return queue_health.ack_latency(read_table(spark, data_dir, "ack_log"), _messages(spark, data_dir))


def consumer_cutover_check(spark, data_dir):
    """Messages deleted though unusable, and usable ones never deleted, before a change of consumer."""
    out = queue_outcomes(
        _messages(spark, data_dir), _routes(spark, data_dir), keep=("message_id", "receipt_handle", "received_at")
    )
    return queue_health.consumer_cutover_check(out, read_table(spark, data_dir, "ack_log"))


def message_size_profile(spark, data_dir):
    """Body sizes and payload counts per envelope sensor type."""
    return profiles.message_size_profile(env.decode_envelopes(_messages(spark, data_dir), keep=()))


def approx_message_size_quantiles(spark, data_dir):
    """Approximate body-size quantiles per envelope sensor type."""
    return profiles.approx_message_size_quantiles(env.decode_envelopes(_messages(spark, data_dir), keep=()))


def sender_volume(spark, data_dir):
    """Daily deliveries, messages, bytes and rejects per gateway."""
    return profiles.sender_volume(queue_outcomes(
        _messages(spark, data_dir), _routes(spark, data_dir), keep=("message_id", "sender_id", "received_at")
    ))


def heavy_senders(spark, data_dir):
    """Gateways sending at least one percent of all deliveries."""
    return profiles.heavy_senders(_messages(spark, data_dir))


def extra_keys_profile(spark, data_dir):
    """Reading keys outside each type's schema, per type and key."""
    return profiles.extra_keys_profile(env.decode_envelopes(_messages(spark, data_dir), keep=()))


def positional_records(spark, data_dir):
    """Readings sent as positional arrays, by length."""
    return profiles.positional_records(env.decode_envelopes(_messages(spark, data_dir), keep=()))


def reject_summary(spark, data_dir):
    """Rejected deliveries per reason, category and sensor type."""
    out = queue_outcomes(_messages(spark, data_dir), _routes(spark, data_dir), keep=("message_id", "received_at"))
    return out.where(F.col("reason").isNotNull()).groupBy("reason", "category", "sensor_type").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("message_id").alias("messages"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


# --- reading analytics -------------------------------------------------------------------


def gems_hourly_energy(spark, data_dir):
    """Hourly energy per power meter from its kWh counter."""
    return metrics.gems_hourly_energy(_rows(spark, data_dir))


def gems_phase_balance(spark, data_dir):
    """Daily current imbalance between the three phases of each meter."""
    return metrics.gems_phase_balance(_rows(spark, data_dir))


def gems_power_consistency(spark, data_dir):
    """Per meter: readings whose total watts differ from the sum of the phases."""
    return metrics.gems_power_consistency(_rows(spark, data_dir))


def heat_daily_energy(spark, data_dir):
    """Daily heat energy per building from the cumulative heat counters."""
    return metrics.heat_daily_energy(_rows(spark, data_dir))


def heat_delta_t(spark, data_dir):
    """Daily supply-minus-return temperature per heat meter."""
    return metrics.heat_delta_t(_rows(spark, data_dir))


def gas_daily_consumption(spark, data_dir):
    """Daily gas volume per building from the cumulative flow counters."""
    return metrics.gas_daily_consumption(_rows(spark, data_dir))


def iaq_hourly_stats(spark, data_dir):
    """Hourly minimum, maximum and mean per air-quality sensor."""
    return metrics.iaq_hourly_stats(_rows(spark, data_dir))


def iaq_exceedances(spark, data_dir):
    """Per building and day: air-quality readings above 1000 and their sensors."""
    return metrics.iaq_exceedances(_rows(spark, data_dir))


def hourly_counter_interpolation(spark, data_dir):
    """Each power meter's kWh counter at every whole UTC hour."""
    return metrics.hourly_counter_interpolation(_rows(spark, data_dir))


def unparseable_times(spark, data_dir):
    """recorded_at texts that could not be read as times."""
    return metrics.unparseable_times(_rows(spark, data_dir))


def time_format_profile(spark, data_dir):
    """Time text formats and fraction digits used per gateway."""
    return metrics.time_format_profile(_rows(spark, data_dir))


def late_readings(spark, data_dir):
    """How late readings reach the queue, per type and lateness band."""
    return metrics.late_readings(_rows(spark, data_dir))


def clock_skew_readings(spark, data_dir):
    """Gateways whose devices report times before 2020 or ahead of sending."""
    return metrics.clock_skew_readings(_rows(spark, data_dir))


def measure_null_rates(spark, data_dir):
    """Null and NaN rates of every measure column."""
    return metrics.measure_null_rates(_rows(spark, data_dir))


def out_of_range_sentinels(spark, data_dir):
    """Device error codes (-9999) and NaN values per measure column."""
    return metrics.out_of_range_sentinels(_rows(spark, data_dir))


def duplicate_readings(spark, data_dir):
    """Readings stored more than once for one point and time."""
    return metrics.duplicate_readings(_rows(spark, data_dir))


def latest_reading_per_point(spark, data_dir):
    """The current-state table, maintained by a stream over the inbox."""
    root, store = _workspace(spark, "point-state")
    inbox = _inbox(spark, data_dir, root)
    qs.start_latest_per_point(
        spark, inbox, store, f"{root}/checkpoint", _files_per_batch(spark)
    ).awaitTermination()
    return qs.latest_per_point_result(store)


def point_activity_daily(spark, data_dir):
    """Daily reading counts per measurement point."""
    return metrics.point_activity_daily(_rows(spark, data_dir))


def reading_gaps(spark, data_dir):
    """Silent periods longer than six hours per measurement point."""
    return metrics.reading_gaps(_rows(spark, data_dir))


def stuck_sensors(spark, data_dir):
    """Air-quality sensors repeating one value over six or more consecutive times."""
    return metrics.stuck_sensors(_rows(spark, data_dir))


def stuck_sensors_check(spark, data_dir):
    """Frozen air-quality sensors among the readings stored by earlier loads."""
    return metrics.stuck_runs(read_table(spark, data_dir, "iaq_history"))


def power_vs_counter_energy(spark, data_dir):
    """Counted against implied energy per power meter, to find miswired ones."""
    return metrics.power_vs_counter_energy(_rows(spark, data_dir))


def weekly_utility_report(spark, data_dir):
    """Electricity, heat and gas per building and week, against the week before."""
    return metrics.weekly_utility_report(_rows(spark, data_dir))


def monthly_peak_demand(spark, data_dir):
    """Each building's highest quarter-hour electricity demand per month, which sets its demand charge."""
    return metrics.monthly_peak_demand(_rows(spark, data_dir))


def counter_resets(spark, data_dir):
    """Drops in cumulative counters."""
    return metrics.counter_resets(_rows(spark, data_dir))


def building_daily_summary(spark, data_dir):
    """Per building and day: readings per sensor type and active points."""
    return metrics.building_daily_summary(_rows(spark, data_dir))


def merge_gems_readings(spark, data_dir):
    """Gems readings upserted into a keyed table; merging the same input twice changes nothing."""
    root, store = _workspace(spark, "gems-merge")
    rows = landed(metrics.merge_gems_readings(_rows(spark, data_dir)), "gems")
    for version in (1, 2):
        merge_into(store, "gems_keyed", rows, [*metrics.POINT, "recorded_at"], ["sent_at", "receipt_handle", "pos"], version)
    return read_keyed(store, "gems_keyed").select(*rows.drop("sent_at", "receipt_handle", "pos").columns)


def approx_distinct_points(spark, data_dir):
    """Approximate distinct active points per building and day."""
    return metrics.approx_distinct_points(_rows(spark, data_dir))


def approx_iaq_percentiles(spark, data_dir):
    """Approximate air-quality median, 90th and 99th percentile per building."""
    return metrics.approx_iaq_percentiles(_rows(spark, data_dir))


def forecast_building_load(spark, data_dir):
    """Hourly electricity forecast per building for the week from 2026-03-22."""
    return modeling.forecast_building_load(metrics.gems_hourly_energy(_rows(spark, data_dir)))


def detect_power_anomalies(spark, data_dir):
    """Power readings far from the meter's normal for that weekday and hour."""
    return modeling.detect_power_anomalies(_rows(spark, data_dir))


def classify_sensor_faults(spark, data_dir):
    """A health label per measurement point."""
    return modeling.classify_sensor_faults(_rows(spark, data_dir))


def cluster_load_profiles(spark, data_dir):
    """k-means clusters of power meters by daily load shape."""
    return modeling.cluster_load_profiles(metrics.gems_hourly_energy(_rows(spark, data_dir)))


# --- ingest jobs -------------------------------------------------------------------------


def ingest_stream_tables(
    spark: SparkSession, data_dir: str, label: str = "ingest", late_after_seconds=None, targets: TableStore | None = None
):
    """Run the queue stream over the whole queue table, where it lies; return the store it wrote."""
    prepare_session(spark)
    root, store = _workspace(spark, label)
    qs.start_ingest(
        stream_table(spark, data_dir, "queue_messages"), _routes(spark, data_dir), store, f"{root}/checkpoint",
        late_after_seconds=late_after_seconds, targets=targets,
    ).awaitTermination()
    return store


def _named_tables(spark: SparkSession, label: str, create: bool = True) -> NamedTables:
    """Named tables in a new database of their own, which lies in the shared folder."""
    root = run_dir(spark, label)
    database = root.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}'")
    return NamedTables(spark, database, create)


def load_all_sources(spark, data_dir):
    """Queue messages, direct requests and backfill files loaded into the same named tables, read back by name."""
    targets = _named_tables(spark, "loaded_tables")
    routes = _routes(spark, data_dir)
    route_map = load_routes(routes)
    for sensor_type, table in route_map.items():
        if table and not targets.exists(table):
            targets.create(table, [(f.name, f.dataType.simpleString()) for f in table_schema(sensor_type).fields])
    store = ingest_stream_tables(spark, data_dir, "load", targets=targets)
    requests = jobs.ingest_envelopes(read_table(spark, data_dir, "api_requests"), routes, store, targets=targets)
    lines = jobs.load_record_lines(read_table(spark, data_dir, "record_lines"), routes, store, targets)
    written = F.col("rows_written").alias("rows")
    summary = jobs.load_summary(
        targets, route_map,
        queue_rows=store.read(jobs.LEDGER_TABLE).select("sensor_type", written),
        api_rows=requests.select("sensor_type", written),
        file_rows=lines.where(F.col("status") == "written").select("sensor_type", F.lit(1).alias("rows")),
    )
    return summary.select(
        "table_name", "queue_rows", "api_rows", "file_rows", "rows", "points", "null_times",
        "first_recorded_at", "last_recorded_at",
    )


def resumable_loads(spark, data_dir):
    """All three sources loaded week by week or type by type; some runs break off and are started again."""
    prepare_session(spark)
    _, store = _workspace(spark, "runs")
    routes = _routes(spark, data_dir)
    messages, requests, lines = (read_table(spark, data_dir, name) for name in ("queue_messages", "api_requests", "record_lines"))
    monday = lambda at: F.date_sub(utc_day(F.col(at)), F.weekday(utc_day(F.col(at)))).cast("string")
    written = F.when(F.col("status") == "written", 1).otherwise(0).alias("rows_written")
    sources = {
        "queue": (messages, monday("received_at"), jobs.LEDGER_TABLE, "body",
                  lambda rows, to, run, size: jobs.backfill_queue(rows, routes, to, run=run, part_bytes=size)),
        "api": (requests, monday("submitted_at"), jobs.REQUESTS_TABLE, "context_text",
                lambda rows, to, run, size: jobs.ingest_envelopes(rows, routes, to, run=run, part_bytes=size)),
        "file": (lines.where(F.col("sensor_type").isin(*KNOWN_TYPES)), F.col("sensor_type"), jobs.LINES_TABLE, "line",
                 lambda rows, to, run, size: jobs.ingest_records(rows, routes, to, rows.first()["sensor_type"], run, size).select("status", written)),
    }
    loads, broken = {}, {}
    for source, (rows, name, table, text, load) in sources.items():
        # Every run goes over its input several times, so it finds it apart from that of the others.
        rows = landed_apart(rows, f"{source}-runs", "_run", name)
        # One row per week or sensor type.  The first run of a source breaks off, in the first of about two parts.
        for run, size in sorted(rows.groupBy("_run").agg(F.sum(F.octet_length(text))).collect()):
            of_run = (lambda rows, load, size: lambda to, run: load(rows, to, run, size))
            loads[f"{source}-{run}"] = of_run(rows.where(F.col("_run") == run).drop("_run"), load, PART_BYTES if source in broken else min(PART_BYTES, (size or 0) // 2 + 1))
            broken.setdefault(source, (f"{source}-{run}", table))
    found = load_in_runs(loads, store, dict(broken.values()), sorted({t for t in load_routes(routes).values() if t}))
    parts = F.split("run", "-", 2)
    found = found.select(parts[0].alias("source"), parts[1].alias("run"), "accepted", "rejected", "rows_written", "rows_added")
    return found.where("accepted + rejected > 0")


def write_failed_isolation(spark, data_dir):
    """The queue job against target tables of which some are missing or have another layout."""
    targets = _named_tables(spark, "given_tables", create=False)
    # The list of target tables is configuration: one row per table.
    for table in read_table(spark, data_dir, "target_tables").collect():
        try:
            targets.create(table["table_name"], [(f["name"], f["data_type"]) for f in table["fields"]])
        except (AnalysisException, ParseException) as exc:  # no table can have this layout, so it stays missing
            logger.warning("cannot create %s: %s", table["table_name"], exc)
    return ingest_stream_tables(spark, data_dir, "isolation", targets=targets).read(jobs.LEDGER_TABLE)


def ingest_stream(spark, data_dir):
    """The queue stream over the whole inbox; returns its delivery ledger."""
    return ingest_stream_tables(spark, data_dir).read(jobs.LEDGER_TABLE)


def backfill_queue(spark, data_dir):
    """The queue path as one bounded batch; returns its delivery ledger."""
    _, store = _workspace(spark, "backfill")
    return jobs.backfill_queue(_messages(spark, data_dir), _routes(spark, data_dir), store)


def acknowledge_written(spark, data_dir):
    """Deliveries to acknowledge: those whose readings were all written."""
    ledger = ingest_stream(spark, data_dir)
    return ledger.where(F.col("status") == "acknowledged").groupBy("receipt_handle").agg(
        F.min("message_id").alias("message_id")
    )


def count_appended(spark, data_dir):
    """Deliveries and rows appended per sensor type by the queue stream."""
    ledger = ingest_stream(spark, data_dir)
    route_map = load_routes(_routes(spark, data_dir))
    return (
        ledger.where(F.col("status") == "acknowledged")
        .groupBy("sensor_type")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.sum("rows_written").cast("long").alias("rows"))
        .select("sensor_type", route_of(F.col("sensor_type"), route_map).alias("table_name"), "deliveries", "rows")
    )


def late_rows_side_output(spark, data_dir):
    """Readings received over an hour after recording, side table of the stream."""
    store = ingest_stream_tables(spark, data_dir, "late", late_after_seconds=3600)
    return store.read(jobs.LATE_TABLE)


def ingest_envelopes(spark, data_dir):
    """The direct path over all requests; one outcome per request."""
    prepare_session(spark)
    _, store = _workspace(spark, "direct")
    out = jobs.ingest_envelopes(read_table(spark, data_dir, "api_requests"), _routes(spark, data_dir), store)
    return out.select("request_id", "sensor_type", "building_id", "status", "reason", "category", "rows_written")


def api_caller_outcomes(spark, data_dir):
    """Direct-path outcomes per calling service."""
    prepare_session(spark)
    out = jobs.judge_requests(read_table(spark, data_dir, "api_requests"), _routes(spark, data_dir))
    return out.groupBy("caller", "status", "reason").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("rows_written").cast("long").alias("rows_written"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"),
    )


def ingest_records(spark, data_dir):
    """JSON-lines backfill of gems readings; one outcome per non-blank line."""
    prepare_session(spark)
    _, store = _workspace(spark, "records")
    return jobs.ingest_records(read_table(spark, data_dir, "record_lines"), _routes(spark, data_dir), store, "gems")


def backfill_file_summary(spark, data_dir):
    """Per backfill file: lines, blank, written, rejected, error and loads."""
    prepare_session(spark)
    return jobs.backfill_file_summary(read_table(spark, data_dir, "record_lines"), _routes(spark, data_dir))


def isolate_failures(spark, data_dir):
    """Groups (minute of receipt, sensor type) written as a whole or held back as a whole."""
    _, store = _workspace(spark, "groups")
    return write_by_group(_messages(spark, data_dir), _routes(spark, data_dir), store)


def ingest_stream_restart(spark, data_dir):
    """Final table sizes after stopping and resuming the queue stream twice."""
    root, store = _workspace(spark, "restart")
    inbox = _inbox(spark, data_dir, root)
    return crash_and_resume(
        spark, inbox, _routes(spark, data_dir), store, f"{root}/checkpoint",
        max_files_per_trigger=_files_per_batch(spark), stop_before_batch=1, crash_after_appends_of=2,
    )


def retry_unacknowledged(spark, data_dir):
    """Messages rejected and never acknowledged, after one retry round."""
    store = ingest_stream_tables(spark, data_dir, "retry")
    messages = _messages(spark, data_dir)
    retry_rejected(messages, _routes(spark, data_dir), store, "retry-0001")
    return unacknowledged(messages, store)


def retry_until_drained(spark, data_dir):
    """Retry rounds until a round drains nothing."""
    store = ingest_stream_tables(spark, data_dir, "drain")
    return drain(_messages(spark, data_dir), _routes(spark, data_dir), store)


def repair_rejects(spark, data_dir):
    """Rejected messages after harmless faults were corrected: what was stored and what was set aside."""
    store = ingest_stream_tables(spark, data_dir, "repair")
    return repair.repair_rejects(_messages(spark, data_dir), _routes(spark, data_dir), store)


def backfill_missing_readings(spark, data_dir):
    """Readings of the backfill files that the live tables lack, added once."""
    _, store = _workspace(spark, "missing")
    repair.store_live_readings(_messages(spark, data_dir), store)
    return repair.backfill_missing_readings(read_table(spark, data_dir, "record_lines"), store)


def curate_air_quality(spark, data_dir):
    """The air-quality table for analysts: every source combined, one usable value per sensor and time."""
    prepare_session(spark)
    _, store = _workspace(spark, "air-quality")
    own_tables = {t: t for t in KNOWN_TYPES}
    requests = assess_requests(read_table(spark, data_dir, "api_requests"))
    lines = jobs.assess_lines(read_table(spark, data_dir, "record_lines").where("sensor_type = 'iaq'"), own_tables)
    sources = {
        "queue": iaq_readings(spark, data_dir),
        "api": as_table(reading_rows(requests, keep=()), "iaq"),
        "file": as_table(reading_rows(lines, F.col("outcome") == "written", keep=()), "iaq"),
        "stored": read_table(spark, data_dir, "iaq_history"),
    }
    rows = [df.select(F.lit(name).alias("source"), "building_id", "measurement_point_id", "recorded_at", "value") for name, df in sources.items()]
    # Written down, so that messages are decoded once for both tables.
    readings = landed(air_quality.with_faults(reduce(DataFrame.unionByName, rows)), "air-readings")
    store.append(readings.where("fault IS NOT NULL"), "unusable_air_quality", "curated")
    store.append(air_quality.curated(readings.where("fault IS NULL")), "air_quality", "curated")
    return store.read("air_quality")


def export_building_files(spark, data_dir):
    """Every building's readings as files of its own, read back and compared with what was exported."""
    # Written down, so that messages are decoded once for the files and for the comparison.
    rows = landed(_rows(spark, data_dir), "readings")
    return exports.export_building_files(rows, run_dir(spark, "building-files"))


def append_readings(spark, data_dir):
    """The gems readings appended twice to an empty table, read back."""
    _, store = _workspace(spark, "append")
    g = typed_readings(_messages(spark, data_dir), "gems")
    store.append(g, "gems", "a0000000001")
    store.append(g, "gems", "a0000000002")
    return store.read("gems")


# --- streams ---------------------------------------------------------------------------------


def stream_type_counts_windowed(spark, data_dir):
    """Readings per type per ten-minute event-time window, from a stream."""
    root, store = _workspace(spark, "type-counts")
    inbox = _inbox(spark, data_dir, root)
    qs.start_type_counts_windowed(
        spark, inbox, store, f"{root}/checkpoint", _files_per_batch(spark)
    ).awaitTermination()
    return qs.type_counts_result(store)


def stream_dedupe_readings(spark, data_dir):
    """Distinct readings with their first receipt, from a stream."""
    root, store = _workspace(spark, "dedupe")
    inbox = _inbox(spark, data_dir, root)
    qs.start_dedupe_readings(
        spark, inbox, store, f"{root}/checkpoint", _files_per_batch(spark)
    ).awaitTermination()
    return qs.dedupe_result(store)


def stream_reject_alerts(spark, data_dir):
    """Gateway-hours with at least three rejected deliveries, from a stream."""
    root, store = _workspace(spark, "alerts")
    inbox = _inbox(spark, data_dir, root)
    qs.start_reject_alerts(
        spark, inbox, _routes(spark, data_dir), store, f"{root}/checkpoint", _files_per_batch(spark)
    ).awaitTermination()
    return qs.reject_alerts_result(store)


def stream_air_alarms(spark, data_dir):
    """Periods in which an air-quality sensor stays above 1000, from a stream with late readings."""
    root, store = _workspace(spark, "air-alarms")
    readings = qs.usable_air_readings(spark, _inbox(spark, data_dir, root), _files_per_batch(spark))
    air_alarms.start_air_alarms(readings, store, f"{root}/checkpoint").awaitTermination()
    return air_alarms.air_alarms(store)


def stream_unacked_deliveries(spark, data_dir):
    """Deliveries not deleted within ten seconds, from the streams of deliveries and of delete attempts."""
    root, store = _workspace(spark, "unacked")
    messages, acks = read_table(spark, data_dir, "queue_messages"), read_table(spark, data_dir, "ack_log")
    # Only these columns are staged; the bodies stay where they are.
    messages = messages.select("receipt_handle", "message_id", "sender_id", "received_at")
    inputs = [(f"{root}/deliveries", messages, "received_at"), (f"{root}/acks", acks, "acked_at")]
    last = max(t for _, df, at in inputs for t in df.agg(F.max(at)).first() if t is not None)
    streams = []
    for inbox, df, at in inputs:
        _staged(spark, df, inbox, F.lit(100), at)
        land_heartbeat(spark, inbox, df.schema, **{at: last + timedelta(days=1), "outcome": "deleted"})
        streams.append(read_inbox_stream(spark, inbox, _files_per_batch(spark), df.schema))
    qs.start_unacked_deliveries(*streams, store, f"{root}/checkpoint").awaitTermination()
    return store.read("unacked_deliveries")


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed gems table: every reading of every accepted power-meter message."""
    return gems_readings(spark, data_dir)

