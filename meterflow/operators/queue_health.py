"""Inbox and acknowledgement health: redeliveries, duplicates, pending and failed deletes.

All are aggregations or key joins on ``message_id`` / ``receipt_handle``;
partial aggregation runs before each shuffle, so a hot key costs one combined
row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.quantiles import exact_percentiles


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Messages delivered under more than one receipt handle."""
    return (
        messages.groupBy("message_id")
        .agg(
            F.count_distinct("receipt_handle").alias("deliveries"),
            F.max("receive_count").alias("max_receive_count"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("deliveries") > 1)
    )


def duplicate_deliveries_landed(messages: DataFrame) -> DataFrame:
    """Receipt handles stored in more than one (identical) inbox row."""
    return (
        messages.groupBy("receipt_handle")
        .agg(F.min("message_id").alias("message_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def resent_bodies(messages: DataFrame) -> DataFrame:
    """Byte-identical bodies sent as more than one message.

    Bodies are grouped by two independent digests (SHA-256 and xxHash64) of
    their bytes, so the shuffle moves 40 bytes per row instead of bodies of up
    to 100 KB.
    """
    keyed = messages.select(
        F.sha2(F.col("body"), 256).alias("_sha"),
        F.xxhash64(F.col("body")).alias("_xx"),
        "message_id",
        "sent_at",
    )
    per_message = keyed.groupBy("_sha", "_xx", "message_id").agg(
        F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at")
    )
    return (
        per_message.groupBy("_sha", "_xx")
        .agg(
            F.min("message_id").alias("first_message_id"),
            F.sort_array(F.collect_list("message_id")).alias("message_ids"),
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
        )
        .where(F.size("message_ids") > 1)
        .drop("_sha", "_xx")
    )


def _handle_acks(acks: DataFrame) -> DataFrame:
    """Per receipt handle: was it deleted, and how many attempts failed."""
    return acks.groupBy("receipt_handle").agg(
        F.max(F.col("outcome") == "deleted").alias("deleted"),
        F.count(F.when(F.col("outcome") != "deleted", F.lit(1))).alias("failed"),
        F.min(F.when(F.col("outcome") == "deleted", F.col("acked_at"))).alias("deleted_at"),
        F.max(F.when(F.col("outcome") == "deleted", F.col("acked_at"))).alias("last_deleted_at"),
    )


def _deliveries(messages: DataFrame) -> DataFrame:
    """One row per delivery (identical inbox rows count once)."""
    return messages.groupBy("receipt_handle").agg(
        F.min("message_id").alias("message_id"), F.min("received_at").alias("received_at")
    )


def pending_messages(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Messages none of whose handles was ever deleted."""
    joined = _deliveries(messages).join(_handle_acks(acks), "receipt_handle", "left")
    return (
        joined.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.max("received_at").alias("last_received_at"),
            F.coalesce(F.sum("failed"), F.lit(0)).cast("long").alias("failed_attempts"),
            F.max(F.coalesce(F.col("deleted"), F.lit(False))).alias("_deleted"),
        )
        .where(~F.col("_deleted"))
        .drop("_deleted")
    )


def ack_failures(acks: DataFrame, messages: DataFrame) -> DataFrame:
    """Failed delete attempts per (outcome, worker), repaired ones and unknown handles."""
    known = messages.select("receipt_handle").distinct().withColumn("_known", F.lit(True))
    last_deleted = _handle_acks(acks).select("receipt_handle", "last_deleted_at")
    failed = acks.where(F.col("outcome") != "deleted")
    joined = failed.join(last_deleted, "receipt_handle", "left").join(known, "receipt_handle", "left")
    return joined.groupBy("outcome", "worker").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("last_deleted_at") > F.col("acked_at"), F.lit(1))).alias("repaired"),
        F.count(F.when(F.col("_known").isNull(), F.lit(1))).alias("unknown_handle"),
    )


def acked_then_redelivered(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Messages delivered again after one of their handles was deleted."""
    deliveries = _deliveries(messages)
    deleted = (
        deliveries.join(_handle_acks(acks).where(F.col("deleted")), "receipt_handle")
        .groupBy("message_id")
        .agg(F.min("deleted_at").alias("deleted_at"))
    )
    later = deliveries.join(deleted, "message_id").where(F.col("received_at") > F.col("deleted_at"))
    return later.groupBy("message_id", "deleted_at").agg(
        F.min("received_at").alias("redelivered_at"),
        F.count(F.lit(1)).alias("later_deliveries"),
    )


def consumer_cutover_check(outcomes: DataFrame, acks: DataFrame) -> DataFrame:
    """Messages that the present consumer treats differently from the ingest rules.

    ``outcomes`` are the judged deliveries (``reason`` null where the readings can be stored, which
    ``_recs`` then holds).  'lost' is a message that was deleted though no delivery of it can be
    stored, 'left_over' one that can be stored but was never deleted.
    """
    deleted = acks.where(F.col("outcome") == "deleted").groupBy("receipt_handle").agg(F.min("acked_at").alias("acked_at"))
    ok = F.col("reason").isNull()
    latest = F.struct("received_at", "receipt_handle")
    judged = outcomes.select(
        "message_id", "receipt_handle", "received_at", "reason",
        F.coalesce(F.size("_recs"), F.lit(0)).cast("long").alias("_rows"),
    )
    per_message = judged.join(deleted, "receipt_handle", "left").groupBy("message_id").agg(
        F.max(ok).alias("_storable"),
        F.min("acked_at").alias("deleted_at"),
        F.max_by("reason", latest).alias("reason"),
        F.max_by("_rows", F.when(ok, latest)).alias("rows_at_stake"),
    )
    was_deleted = F.col("deleted_at").isNotNull()
    lost = was_deleted & ~F.col("_storable")
    left_over = F.col("_storable") & ~was_deleted
    return per_message.where(lost | left_over).select(
        "message_id",
        F.when(lost, F.lit("lost")).otherwise(F.lit("left_over")).alias("verdict"),
        F.when(lost, F.col("reason")).alias("reason"),
        "deleted_at",
        F.when(left_over, F.col("rows_at_stake")).alias("rows_at_stake"),
    )


def ack_latency(acks: DataFrame, messages: DataFrame) -> DataFrame:
    """Seconds from receiving a delivery to its delete attempt, per worker (exact nearest rank)."""
    joined = acks.join(_deliveries(messages).drop("message_id"), "receipt_handle")
    lat = joined.select(
        "worker",
        ((F.unix_micros("acked_at") - F.unix_micros("received_at")) / F.lit(1e6)).alias("latency"),
    )
    stats = lat.groupBy("worker").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("latency").alias("max_latency")
    )
    pct = exact_percentiles(lat, ["worker"], "latency", {"p50": 0.5, "p95": 0.95})
    return stats.join(pct, "worker").select("worker", "attempts", "p50", "p95", "max_latency")


# Reference SQL (DuckDB dialect, input tables registered as views under their
# names) stating what the queries above return; the tests compare both.

REDELIVERY_REPORT_SQL = """
SELECT message_id,
       count(DISTINCT receipt_handle) AS deliveries,
       max(receive_count) AS max_receive_count,
       min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM queue_messages
GROUP BY message_id
HAVING count(DISTINCT receipt_handle) > 1
"""

DUPLICATE_DELIVERIES_LANDED_SQL = """
SELECT receipt_handle, min(message_id) AS message_id, count(*) AS copies
FROM queue_messages
GROUP BY receipt_handle
HAVING count(*) > 1
"""

PENDING_MESSAGES_SQL = """
WITH d AS (
  SELECT receipt_handle, min(message_id) AS message_id, min(received_at) AS received_at
  FROM queue_messages GROUP BY receipt_handle
), a AS (
  SELECT receipt_handle,
         bool_or(outcome = 'deleted') AS deleted,
         count(*) FILTER (WHERE outcome <> 'deleted') AS failed
  FROM ack_log GROUP BY receipt_handle
)
SELECT d.message_id,
       count(*) AS deliveries,
       max(d.received_at) AS last_received_at,
       CAST(coalesce(sum(a.failed), 0) AS BIGINT) AS failed_attempts
FROM d LEFT JOIN a USING (receipt_handle)
GROUP BY d.message_id
HAVING NOT coalesce(bool_or(a.deleted), false)
"""

ACK_FAILURES_SQL = """
WITH last_deleted AS (
  SELECT receipt_handle, max(acked_at) AS t FROM ack_log WHERE outcome = 'deleted' GROUP BY receipt_handle
), known AS (
  SELECT DISTINCT receipt_handle FROM queue_messages
)
SELECT a.outcome, a.worker,
       count(*) AS attempts,
       count(*) FILTER (WHERE l.t > a.acked_at) AS repaired,
       count(*) FILTER (WHERE k.receipt_handle IS NULL) AS unknown_handle
FROM ack_log a
LEFT JOIN last_deleted l USING (receipt_handle)
LEFT JOIN known k USING (receipt_handle)
WHERE a.outcome <> 'deleted'
GROUP BY a.outcome, a.worker
"""

ACKED_THEN_REDELIVERED_SQL = """
WITH d AS (
  SELECT receipt_handle, min(message_id) AS message_id, min(received_at) AS received_at
  FROM queue_messages GROUP BY receipt_handle
), deleted AS (
  SELECT d.message_id, min(a.acked_at) AS deleted_at
  FROM d JOIN ack_log a USING (receipt_handle)
  WHERE a.outcome = 'deleted'
  GROUP BY d.message_id
)
SELECT deleted.message_id, deleted.deleted_at,
       min(d.received_at) AS redelivered_at,
       count(*) AS later_deliveries
FROM deleted JOIN d USING (message_id)
WHERE d.received_at > deleted.deleted_at
GROUP BY deleted.message_id, deleted.deleted_at
"""

RESENT_BODIES_SQL = """
SELECT min(message_id) AS first_message_id,
       list(DISTINCT message_id ORDER BY message_id) AS message_ids,
       min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at
FROM queue_messages
GROUP BY body
HAVING count(DISTINCT message_id) > 1
"""
