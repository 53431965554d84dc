"""Structured Streaming jobs over the message inbox.

``start_ingest_stream`` is the queue path: every micro-batch goes through
``process_queue_batch`` inside ``foreachBatch``.  Appends are keyed by
(checkpoint, batch id), so when Spark re-runs a batch that failed before its
commit, the replay overwrites its own partial output instead of adding to
it; the checkpoint then commits the source offsets.  Rejected deliveries are
written before the batch returns, so a swallowed write error never loses a
delivery.

The other streams keep bounded state: event-time aggregations with a
watermark, and per-point aggregates whose state grows with the number of
points, not with the data.  Their sinks write each micro-batch's updated rows
under the batch key; ``*_result`` functions fold those updates into the final
table.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.times import seconds_between
from meterflow.operators.outcomes import REASONS, apply_routes, as_table, assess_messages, load_routes, reading_rows
from meterflow.plans.jobs import process_queue_batch
from meterflow.plans.store import TableStore
from meterflow.schemas import KNOWN_TYPES, MAX_MEASURES, SENTINEL_VALUE
from meterflow.sources.inbox import read_inbox_stream

# What a measurement point is known by.
_POINT = ("sensor_type", "building_id", "measurement_point_id")


def _run_key(checkpoint_dir: str) -> str:
    return "s" + hashlib.sha1(checkpoint_dir.encode()).hexdigest()[:10]


def _trigger(writer, trigger: str | None):
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_ingest_stream(
    spark: SparkSession,
    inbox_dir: str,
    routes: DataFrame,
    store: TableStore,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    **options,
) -> StreamingQuery:
    """Start the queue ingest stream over an inbox folder; ``options`` as in ``start_ingest``."""
    return start_ingest(read_inbox_stream(spark, inbox_dir, max_files_per_trigger), routes, store, checkpoint_dir, **options)


def start_ingest(
    messages: DataFrame,
    routes: DataFrame,
    store: TableStore,
    checkpoint_dir: str,
    trigger: str | None = "availableNow",
    late_after_seconds: int | None = None,
    hook=None,
    scope: str = "message",
    targets: TableStore | None = None,
) -> StreamingQuery:
    """Start the queue ingest over a stream of deliveries; routes are re-read at every micro-batch.

    ``hook(batch_id, stage)`` is called with stage 'start' and
    'after_appends' (between the reading appends and the ledger); raising
    from it stops the query there, which is how crash recovery is tested.
    ``targets`` holds the reading tables where they are kept apart from the
    rejects and the ledger.
    """
    run = _run_key(checkpoint_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if hook is not None:
            hook(batch_id, "start")
        after = (lambda: hook(batch_id, "after_appends")) if hook is not None else None
        process_queue_batch(
            batch, load_routes(routes), store, f"{run}-{batch_id:010d}", late_after_seconds, after,
            scope=scope, targets=targets,
        )

    writer = messages.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, trigger).start()


def _updates_sink(store: TableStore, table: str, checkpoint_dir: str):
    run = _run_key(checkpoint_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, table, f"{run}-{batch_id:010d}")

    return write


def _accepted_stream_readings(spark: SparkSession, inbox_dir: str, max_files: int) -> DataFrame:
    stream = read_inbox_stream(spark, inbox_dir, max_files)
    return reading_rows(assess_messages(stream, "queue"))


def _in_window_rules(rows: DataFrame) -> DataFrame:
    """Readings with a time, not before 2026-01-01Z and at most one day after sending."""
    return rows.where(
        F.col("recorded_at").isNotNull()
        & (F.col("recorded_at") >= F.timestamp_seconds(F.lit(1767225600)))
        & (seconds_between(F.col("recorded_at"), F.col("sent_at")) <= 86400)
    )


def usable_air_readings(spark: SparkSession, inbox_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream of air-quality readings with a credible time and a value that is no error code."""
    # The type is looked at first, so that times are only read of air-quality readings.
    rows = as_table(_accepted_stream_readings(spark, inbox_dir, max_files_per_trigger), "iaq", "sent_at")
    return _in_window_rules(rows.where(~F.isnan("value") & (F.col("value") != SENTINEL_VALUE))).drop("sent_at")


def start_type_counts_windowed(
    spark: SparkSession, inbox_dir: str, store: TableStore, checkpoint_dir: str,
    max_files_per_trigger: int = 1, window: str = "10 minutes", lateness: str = "4 days",
    trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Readings per sensor type per tumbling event-time window, watermark ``lateness``."""
    rows = _in_window_rules(_accepted_stream_readings(spark, inbox_dir, max_files_per_trigger))
    counts = (
        rows.withWatermark("recorded_at", lateness)
        .groupBy("sensor_type", F.window("recorded_at", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("readings"))
        .select("sensor_type", F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"), "readings")
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_updates_sink(store, "type_counts", checkpoint_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, trigger).start()


def type_counts_result(store: TableStore) -> DataFrame:
    """Final windowed counts: the latest (largest) count emitted per window."""
    return store.read("type_counts").groupBy("sensor_type", "window_start", "window_end").agg(
        F.max("readings").alias("readings")
    )


def start_dedupe_readings(
    spark: SparkSession, inbox_dir: str, store: TableStore, checkpoint_dir: str,
    max_files_per_trigger: int = 1, lateness: str = "4 days", trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Write each reading once, to a table per sensor type, whatever the number of its copies.

    A reading is a (type, building, point, time); its first copy's measures are kept, with their receipt.
    The state is bounded by the watermark.  It remembers in which micro-batch a reading first came, so
    that copies in later ones are not written again.
    """
    rows = _in_window_rules(_accepted_stream_readings(spark, inbox_dir, max_files_per_trigger))
    measures = F.struct(*[F.col(f"m{i}") for i in range(MAX_MEASURES)])
    firsts = (
        rows.withColumn("_batch", F.current_timestamp()).withWatermark("recorded_at", lateness)
        .groupBy("sensor_type", "building_id", "measurement_point_id", "recorded_at")
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.min_by(measures, F.struct("received_at", "receipt_handle", "pos")).alias("_m"),
            F.min("_batch").alias("_first_batch"),
        )
        # Within a micro-batch this is one fixed time, also when the batch is replayed.
        .where(F.col("_first_batch") == F.current_timestamp())
        .select("sensor_type", "building_id", "measurement_point_id", "recorded_at", "first_received_at", "_m.*")
    )
    run = _run_key(checkpoint_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for sensor_type in KNOWN_TYPES:
                store.append(as_table(batch, sensor_type, "first_received_at"), f"deduped_{sensor_type}", f"{run}-{batch_id:010d}")
        finally:
            batch.unpersist()

    writer = firsts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, trigger).start()


def dedupe_result(store: TableStore) -> DataFrame:
    """The keys and first receipts of all deduplicated readings."""
    keys = ["building_id", "measurement_point_id", "recorded_at", "first_received_at"]
    parts = [
        store.read(f"deduped_{t}").select(F.lit(t).alias("sensor_type"), *keys)
        for t in KNOWN_TYPES if store.exists(f"deduped_{t}")
    ]
    if not parts:
        return store.spark.createDataFrame([], "sensor_type string, building_id string, measurement_point_id string, recorded_at timestamp, first_received_at timestamp")
    return reduce(DataFrame.unionByName, parts)


def start_reject_alerts(
    spark: SparkSession, inbox_dir: str, routes: DataFrame, store: TableStore, checkpoint_dir: str,
    max_files_per_trigger: int = 1, lateness: str = "2 hours", trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Per (gateway, UTC hour of receipt): deliveries, rejects and reject counts per reason.

    The per-reason counts are fixed columns, so the state per group has a
    fixed size however many deliveries a hot gateway sends.
    """
    stream = read_inbox_stream(spark, inbox_dir, max_files_per_trigger)
    judged = apply_routes(assess_messages(stream, "queue"), load_routes(routes))
    counts = [
        F.count(F.when(F.col("reason") == r, F.lit(1))).alias(f"n_{r}") for r in REASONS
    ]
    agg = (
        judged.withWatermark("received_at", lateness)
        .groupBy("sender_id", F.window("received_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("deliveries"),
             F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejected"), *counts)
        .withColumn("hour", F.col("w.start")).drop("w")
    )
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_updates_sink(store, "reject_alerts", checkpoint_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, trigger).start()


def reject_alerts_result(store: TableStore, threshold: int = 3) -> DataFrame:
    """Gateway-hours with at least ``threshold`` rejected deliveries and their top reason."""
    latest = store.read("reject_alerts").groupBy("sender_id", "hour").agg(
        F.max("deliveries").alias("deliveries"), F.max("rejected").alias("rejected"),
        *[F.max(f"n_{r}").alias(f"n_{r}") for r in REASONS],
    )
    # Highest count wins; on a tie the alphabetically first reason.
    ranked = F.array(*[F.struct(F.col(f"n_{r}").alias("n"), F.lit(r).alias("r")) for r in sorted(REASONS)])
    top = F.aggregate(
        ranked, F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("string").alias("r")),
        lambda acc, x: F.when(x["n"] > acc["n"], x).otherwise(acc),
    )
    return latest.where(F.col("rejected") >= threshold).select(
        "sender_id", "hour", "rejected", "deliveries", top["r"].alias("top_reason")
    )


def start_latest_per_point(
    spark: SparkSession, inbox_dir: str, store: TableStore, checkpoint_dir: str,
    max_files_per_trigger: int = 1, trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Merge each micro-batch into a table with the current state of every point.

    The table has one row per point after every micro-batch.  It is kept twice: a batch reads the copy of
    the batch before it and writes the other one, so that a replay finds its input unchanged.
    """
    rows = _accepted_stream_readings(spark, inbox_dir, max_files_per_trigger).where(
        F.col("recorded_at").isNotNull()
    )
    state = rows.groupBy("sensor_type", "building_id", "measurement_point_id").agg(
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.count(F.lit(1)).alias("readings"),
        F.max("sent_at").alias("last_sent_at"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        before, now = (f"point_state_{(batch_id + k) % 2}" for k in (1, 0))
        version = F.lit(batch_id).cast("long")
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merged = batch.withColumn("version", version)
            if batch_id and store.exists(before):
                new = batch.select(*[F.col(c).alias(f"_new_{c}") for c in _POINT])
                same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in _POINT])
                kept = store.read(before).join(new, same, "left_anti")
                merged = merged.unionByName(kept.withColumn("version", version))
            store.append(merged, now, _run_key(checkpoint_dir))
        finally:
            batch.unpersist()

    writer = state.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, trigger).start()


def latest_per_point_result(store: TableStore) -> DataFrame:
    """The point-state table as the last micro-batch left it."""
    copies = [store.read(t) for t in ("point_state_0", "point_state_1") if store.exists(t)]
    if not copies:
        raise ValueError("no micro-batch has written the point state yet")
    versions = [c.agg(F.max("version")).first()[0] for c in copies]
    return copies[versions.index(max(versions))].drop("version")


def start_unacked_deliveries(
    deliveries: DataFrame, acks: DataFrame, store: TableStore, checkpoint_dir: str,
    timeout_seconds: int = 10, lateness: str = "10 minutes", trigger: str | None = "availableNow",
) -> StreamingQuery:
    """Report each delivery that was not deleted within ``timeout_seconds`` of its receipt, once.

    Joins the stream of deliveries with that of delete attempts.  A delivery is judged, and leaves the
    state, when both streams have passed its timeout by ``lateness``.
    """
    received = (
        deliveries.select("receipt_handle", "message_id", "sender_id", "received_at")
        .withWatermark("received_at", lateness)
        .dropDuplicatesWithinWatermark(["receipt_handle"])
        .withColumn("overdue_at", F.col("received_at") + F.make_dt_interval(secs=F.lit(timeout_seconds)))
    )
    deleted = (
        acks.where(F.col("outcome") == "deleted")
        .select(F.col("receipt_handle").alias("deleted_handle"), "acked_at")
        .withWatermark("acked_at", lateness)
    )
    in_time = F.expr(
        "receipt_handle = deleted_handle AND acked_at >= received_at "
        f"AND acked_at <= received_at + INTERVAL {int(timeout_seconds)} SECONDS"
    )
    overdue = received.join(deleted, in_time, "left_outer").where(F.col("deleted_handle").isNull())
    writer = (
        overdue.select("receipt_handle", "message_id", "sender_id", "received_at", "overdue_at")
        .writeStream.outputMode("append")
        .foreachBatch(_updates_sink(store, "unacked_deliveries", checkpoint_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, trigger).start()
