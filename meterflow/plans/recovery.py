"""Failure scope, crash recovery and retry of rejected deliveries."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.envelopes import known_type
from meterflow.operators.outcomes import load_routes, queue_outcomes
from meterflow.plans.jobs import GROUP_FAILURES, LEDGER_TABLE, REJECTS_TABLE, append_types, process_queue_batch
from meterflow.plans.store import BATCH_COLUMN, TableStore
from meterflow.session import landed
from meterflow.streaming.queue_stream import start_ingest_stream

RETRY_LEDGER = "retry_ledger"
RETRY_REJECTS = "retry_rejects"
GROUP_REJECTS = "held_groups"


def write_by_group(messages: DataFrame, routes: DataFrame, store: TableStore, batch_seconds: int = 60) -> DataFrame:
    """Group failure scope: write a group only if all of it passes; one row per group.

    A batch is the ``batch_seconds`` slice of ``received_at`` (UTC minute by default); a group is one
    known sensor type within one batch.  One bad delivery holds back its group, which goes to the rejects
    table as a whole, unacknowledged; groups of other types in the same batch are written.
    """
    route_map = load_routes(routes)
    judged = queue_outcomes(messages, routes, keep=("message_id", "receipt_handle", "received_at")).where(
        (F.col("parse_status") == "ok") & known_type(F.col("sensor_type"))
    )
    start = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / batch_seconds) * batch_seconds)
    judged = landed(
        judged.select(
            start.alias("batch_start"), "message_id", "receipt_handle", "sensor_type", "body", "_recs", "reason",
            F.col("reason").isin(*GROUP_FAILURES).alias("_bad"),
        ),
        "groups",
    )
    group = ["batch_start", "sensor_type"]
    bad_groups = judged.where("_bad").select(*[F.col(c).alias(f"_of_{c}") for c in group]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group]

    key, failures = f"groups-{uuid.uuid4().hex}", {}
    passed = judged.join(bad_groups, same, "left_anti")
    append_types(store, passed, F.lit(True), route_map, [t for t in route_map if route_map[t]], key, failures)
    # A type whose table refused the rows failed in all its groups that had any.
    refused = F.col("sensor_type").isin(*failures) & (F.size("_recs") > 0) if failures else F.lit(False)
    bad = F.coalesce(F.col("_bad"), F.lit(False)) | refused
    groups = judged.groupBy(*group).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(bad, F.lit(1))).alias("bad_deliveries"),
        F.sum(F.coalesce(F.size("_recs"), F.lit(0))).cast("long").alias("_rows"),
    )
    held = F.col("bad_deliveries") > 0
    held_groups = groups.where(held).select(*[F.col(c).alias(f"_of_{c}") for c in group])
    store.append(
        judged.join(held_groups, same, "left_semi").select(
            "batch_start", "message_id", "receipt_handle", "sensor_type",
            F.coalesce("reason", F.when(refused, F.lit("write_failed")), F.lit("held_by_group")).alias("reason"), "body",
        ),
        GROUP_REJECTS, key,
    )
    return groups.select(
        *group, "deliveries", "bad_deliveries",
        F.when(held, F.lit("held")).otherwise(F.lit("written")).alias("status"),
        F.when(held, F.lit(0)).otherwise(F.col("_rows")).cast("long").alias("rows_written"),
    )


class _Stop(RuntimeError):
    """Raised from the stream hook to stop the job at a chosen point."""


def crash_and_resume(
    spark: SparkSession, inbox: str, routes: DataFrame, store: TableStore, checkpoint: str,
    stop_before_batch: int = 2, crash_after_appends_of: int = 3, max_files_per_trigger: int = 1,
) -> DataFrame:
    """Stop the ingest stream twice, then resume it from its checkpoint until done.

    First stop: before batch ``stop_before_batch`` starts (earlier batches are
    committed).  Second stop: after the appends of batch
    ``crash_after_appends_of`` but before its ledger and commit.  The resumed
    run replays that batch under the same key.  Returns one row per written
    table with its final row count.
    """

    def first(batch_id, stage):
        if stage == "start" and batch_id >= stop_before_batch:
            raise _Stop("planned stop")

    def second(batch_id, stage):
        if stage == "after_appends" and batch_id >= crash_after_appends_of:
            raise _Stop("planned crash between append and commit")

    for hook in (first, second, None):
        q = start_ingest_stream(spark, inbox, routes, store, checkpoint, max_files_per_trigger, hook=hook)
        try:
            q.awaitTermination()
        except Exception as exc:  # the planned stops end the query with an error
            if hook is None or "planned" not in str(exc):
                raise
    route_map = load_routes(routes)
    targets = sorted({t for t in route_map.values() if t}) + [REJECTS_TABLE, LEDGER_TABLE]
    counts = None
    for t in targets:
        if not store.exists(t):
            continue
        c = store.read(t).groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("target"), "rows"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def _acknowledged_ids(store: TableStore, before: str | None = None) -> DataFrame:
    """Messages with an acknowledged delivery; ``before`` names a retry that does not count."""
    parts = [store.read(LEDGER_TABLE)]
    if store.exists(RETRY_LEDGER):
        parts.append(store.read_batches(RETRY_LEDGER).where(F.col(BATCH_COLUMN) != (before or "")).drop(BATCH_COLUMN))
    led = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return led.where(F.col("status") == "acknowledged").select("message_id").distinct()


def open_rejects(store: TableStore) -> DataFrame:
    """The rejects table without the messages that were acknowledged since, by a retry or another delivery."""
    return store.read(REJECTS_TABLE).join(_acknowledged_ids(store), "message_id", "left_anti")


def unacknowledged(messages: DataFrame, store: TableStore, before: str | None = None) -> DataFrame:
    """Messages with a rejected delivery and none acknowledged (retries included, but for the one named ``before``).

    One row per message: deliveries (input rows), the receipt handle of its
    latest delivery (ties: greatest handle) and that delivery's reject reason.
    """
    ledger = store.read(LEDGER_TABLE)
    rejected = ledger.where(F.col("status") == "rejected").select("message_id").distinct()
    pending = rejected.join(_acknowledged_ids(store, before), "message_id", "left_anti")
    reasons = ledger.where(F.col("status") == "rejected").groupBy("receipt_handle").agg(
        F.min("reason").alias("reason")
    )
    rows = messages.join(pending, "message_id", "left_semi")
    latest = rows.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max_by(F.col("receipt_handle"), F.struct("received_at", "receipt_handle")).alias("receipt_handle"),
    )
    return latest.join(reasons, "receipt_handle", "left").select(
        "message_id", "deliveries", "receipt_handle", "reason"
    )


def retry_rejected(messages: DataFrame, routes: DataFrame, store: TableStore, key: str | None = None) -> dict:
    """Submit each unacknowledged message once more (its latest delivery) to the queue path.

    ``key`` names the retry.  Under the same name it submits the same messages again and replaces what it
    wrote, so that a retry that broke off can be repeated.  By default every retry has a name of its own.
    """
    key = key or f"retry-{uuid.uuid4().hex}"
    pending = unacknowledged(messages, store, key).select("receipt_handle")
    # Written down, as the choice of messages depends on the ledger that the retry extends.
    once = landed(messages.join(pending, "receipt_handle", "left_semi").dropDuplicates(["receipt_handle"]), "resubmitted")
    return process_queue_batch(
        once, load_routes(routes), store, key, rejects_table=RETRY_REJECTS, ledger_table=RETRY_LEDGER,
    )


def drain(messages: DataFrame, routes: DataFrame | Callable[[int], DataFrame], store: TableStore) -> DataFrame:
    """Retry after each repair until a round writes nothing new; one summary row per round.

    ``routes`` is the route table, or a function of the round's number (from 1) that returns it, so that
    repairs between rounds take effect.
    """
    spark, summary, writing = messages.sparkSession, [], True
    before = unacknowledged(messages, store).count()
    while writing:
        n = len(summary) + 1
        written = sum(retry_rejected(messages, routes(n) if callable(routes) else routes, store).values())
        after = unacknowledged(messages, store).count()
        summary.append((n, before, before - after, int(written), after))
        before, writing = after, written > 0
    return spark.createDataFrame(
        summary, "round int, resubmitted long, drained long, rows_written long, remaining long"
    )


class BrokenStore(TableStore):
    """A store in which writes to one table fail, to break off a load after its readings were appended."""

    def __init__(self, store: TableStore, table: str):
        super().__init__(store.spark, store.root, store.fmt)
        self.broken = table

    def append(self, df: DataFrame, table: str, batch_key: str) -> None:
        if table == self.broken:
            raise _Stop(f"planned stop before writing {table}")
        super().append(df, table, batch_key)


def load_in_runs(
    loads: dict[str, Callable[[TableStore, str], DataFrame]], store: TableStore, broken: dict[str, str], tables: list[str]
) -> DataFrame:
    """Load run after run, and report what each says it did and by how much the tables grew.

    ``loads`` maps a run's name to a function of (store, name) that gives its outcomes (status, rows_written).
    The runs named in ``broken`` first fail at the given table, are then started again until complete, and
    once more.  One row per run: run, accepted, rejected, rows_written and rows_added.
    """

    def size() -> int:
        return sum(store.read(table).count() for table in tables if store.exists(table))

    summary, before = None, size()
    for run, load in loads.items():
        if run in broken:
            try:
                load(BrokenStore(store, broken[run]), run)
            except _Stop:
                load(store, run)
        outcomes, now = load(store, run), size()
        rejected = F.col("status") == "rejected"
        row = outcomes.agg(
            F.count_if(~rejected).alias("accepted"), F.count_if(rejected).alias("rejected"),
            F.coalesce(F.sum("rows_written"), F.lit(0)).cast("long").alias("rows_written"),
        ).select(F.lit(run).alias("run"), "*", F.lit(now - before).cast("long").alias("rows_added"))
        summary, before = row if summary is None else summary.unionByName(row), now
    if summary is None:
        raise ValueError("there is nothing to load")
    return summary
