"""Batch jobs: process one batch of queue deliveries, the direct path, JSON-lines backfill.

``process_queue_batch`` is the unit of work of both the streaming job and the
bounded backfill: judge every delivery, append each routed type's readings
(one append per target table), write the rejects and then the ledger.  The
judged batch is persisted once and each output is a filter of it; the row
counts come from the ledger, so nothing is read back or counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.json import parse_json_text
from meterflow.functions.times import seconds_between
from meterflow.operators.outcomes import (
    apply_routes,
    as_table,
    assess_messages,
    assess_requests,
    category_of,
    load_routes,
    reading_rows,
    route_of,
)
from meterflow.operators.readings import fit_readings
from meterflow.plans.barrier import spread_rows
from meterflow.plans.parts import PART_BYTES, new_run, parts_of, written_by
from meterflow.plans.store import SchemaMismatch, TableStore
from meterflow.session import prepare_session
from meterflow.schemas import KNOWN_TYPES

# Reading tables appended at the same time within one batch.
MAX_CONCURRENT_APPENDS = 4

REJECTS_TABLE = "rejects"
LEDGER_TABLE = "ledger"
LATE_TABLE = "late_readings"
REQUESTS_TABLE, REQUEST_REJECTS_TABLE = "direct_outcomes", "direct_rejects"
LINES_TABLE, LINE_REJECTS_TABLE = "line_outcomes", "line_rejects"


def _targets(route_map: dict[str, str | None], types) -> dict[str, list[str]]:
    """Target table -> sensor types routed to it (types may share a table)."""
    out: dict[str, list[str]] = {}
    for t in types:
        table = route_map.get(t)
        if table:
            out.setdefault(table, []).append(t)
    return out


def append_types(store: TableStore, judged: DataFrame, accepted, route_map, types, batch_key, failures):
    """Append the readings of ``types``, one append per target table; record failures.

    Types routed to one table are unioned into a single append, so no two
    writers ever share a path; different tables are written concurrently
    (one Spark job each, submitted from a small thread pool).  A failing
    table rejects its own types only.
    """
    rows = reading_rows(judged, accepted)
    targets = _targets(route_map, types)

    def write(table: str, group: list[str]):
        parts = [as_table(rows, t) for t in group]
        data = parts[0]
        for p in parts[1:]:
            data = data.unionByName(p)
        store.append(data, table, batch_key)

    if not targets:
        return
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_APPENDS, len(targets))) as pool:
        futures = {pool.submit(write, table, group): group for table, group in targets.items()}
        for future, group in futures.items():
            try:
                future.result()
            except (AnalysisException, SchemaMismatch) as exc:
                # The table refused the rows: missing, or another schema.
                failures.update({t: ("ANALYSIS", str(exc)) for t in group})
            except Exception as exc:  # a failed write rejects its group, others still commit
                failures.update({t: ("UNEXPECTED", str(exc)) for t in group})


def _with_write_failures(judged: DataFrame, failures: dict) -> DataFrame:
    """Final reason and category once the writes are known; a delivery without readings had nothing to write."""
    if not failures:
        return judged
    failed = F.col("sensor_type").isin(*failures) & (F.size("_recs") > 0)
    analysis = F.col("sensor_type").isin(*[t for t, (cat, _) in failures.items() if cat == "ANALYSIS"])
    reason = F.coalesce(F.col("reason"), F.when(failed, F.lit("write_failed")))
    return judged.withColumn("reason", reason).withColumn("category", category_of(reason, analysis))


def process_queue_batch(
    messages: DataFrame,
    route_map: dict[str, str | None],
    store: TableStore,
    batch_key: str,
    late_after_seconds: int | None = None,
    after_appends=None,
    rejects_table: str = REJECTS_TABLE,
    ledger_table: str = LEDGER_TABLE,
    scope: str = "message",
    targets: TableStore | None = None,
) -> dict:
    """Judge and write one batch of queue deliveries; return rows written per type.

    Order: reading tables first, then the rejects, the ledger (and the late
    readings) together, so the ledger never covers data that is not there;
    any failure of those fails the batch, which is then replayed.
    ``after_appends`` is called between the reading appends and the ledger
    (used to test crash recovery).  ``scope`` 'message' rejects only the
    failing delivery; 'group' holds back every delivery of a type in the
    batch when one of them fails.  ``targets`` holds the reading tables where
    they are kept apart from the rejects and the ledger.
    """
    judged = apply_routes(assess_messages(messages, "queue"), route_map)
    if scope == "group":
        judged = hold_failed_groups(judged)
    elif scope != "message":
        raise ValueError(f"scope must be 'message' or 'group', not {scope!r}")
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        types = [t for t in KNOWN_TYPES if route_map.get(t)]
        ok = F.col("reason").isNull()
        per_type = {
            r["sensor_type"]: r["rows"]
            for r in judged.where(ok).groupBy("sensor_type").agg(
                F.sum(F.size("_recs")).alias("rows")
            ).collect()
        }
        with_rows = [t for t in types if per_type.get(t)]
        failures: dict = {}
        append_types(targets or store, judged, ok, route_map, with_rows, batch_key, failures)
        final = _with_write_failures(judged, failures)
        if after_appends is not None:
            after_appends()
        # With the data in place, the side tables are independent of each other.
        side = {
            rejects_table: final.where(F.col("reason").isNotNull()).select(
                "message_id", "receipt_handle", "sensor_type",
                F.col("envelope_building_id").alias("building_id"), "reason", "category", "body",
                "sender_id", "received_at",
            ),
            ledger_table: ledger_of(final),
        }
        if late_after_seconds is not None:
            # Every accepted reading counts, whether or not its type has a route.
            late = reading_rows(final, F.col("check_reason").isNull(), keep=(
                "message_id", "receipt_handle", "received_at"))
            side[LATE_TABLE] = late.where(
                F.col("recorded_at").isNotNull()
                & (seconds_between(F.col("received_at"), F.col("recorded_at")) > late_after_seconds)
            ).select(
                "message_id", "receipt_handle", "pos", "sensor_type", "building_id",
                "measurement_point_id", "recorded_at", "received_at",
            )
        with ThreadPoolExecutor(max_workers=len(side)) as pool:
            for future in [pool.submit(store.append, df, table, batch_key) for table, df in side.items()]:
                future.result()
        return {t: (0 if t in failures else per_type.get(t, 0)) for t in types}
    finally:
        judged.unpersist()


# Reasons that hold back a whole (batch, type) group under group scope.
GROUP_FAILURES = ("bad_record", "null_required", "missing_field", "table_unset", "write_failed")


def hold_failed_groups(judged: DataFrame) -> DataFrame:
    """Group scope: a failing delivery of a known type holds back all of that type in the batch.

    The held deliveries get reason 'held_by_group' (category UNEXPECTED).  The
    per-type verdict is one small aggregate joined back on the type (at most
    one row per known type, broadcast).
    """
    from meterflow.operators.envelopes import known_type

    typed = (F.col("parse_status") == "ok") & known_type(F.col("sensor_type"))
    bad_types = (
        judged.where(typed & F.col("reason").isin(*GROUP_FAILURES))
        .select("sensor_type").distinct().withColumn("_group_bad", F.lit(True))
    )
    out = judged.join(F.broadcast(bad_types), "sensor_type", "left")
    held = typed & F.coalesce(F.col("_group_bad"), F.lit(False)) & F.col("reason").isNull()
    reason = F.when(held, F.lit("held_by_group")).otherwise(F.col("reason"))
    return out.withColumn("reason", reason).withColumn("category", category_of(reason)).drop("_group_bad")


def ledger_of(final: DataFrame) -> DataFrame:
    """One ledger row per delivery: status, reason, category and rows written."""
    ok = F.col("reason").isNull()
    return final.select(
        "message_id",
        "receipt_handle",
        "sensor_type",
        F.when(ok, F.lit("acknowledged")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        "category",
        F.when(ok, F.coalesce(F.size("_recs"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_written"),
    )


def backfill_queue(
    messages: DataFrame, routes: DataFrame, store: TableStore, late_after_seconds=None,
    run: str | None = None, part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Run the queue path once over a bounded table; returns the ledger of this run.

    The table is worked through in parts by time of receipt, so that what is held at a time does not grow with
    it.  A ``run`` that broke off goes on under the same name; a complete one changes nothing.
    """
    run, route_map = run or new_run("backfill"), load_routes(routes)
    for key, part in parts_of(store, run, messages, F.octet_length("body"), F.unix_micros("received_at"), part_bytes):
        process_queue_batch(part, route_map, store, key, late_after_seconds)
    return written_by(store, LEDGER_TABLE, run)


# --- direct path ------------------------------------------------------------------


def _outcome(reason: Column) -> Column:
    return F.when(reason.isNull(), F.lit("written")).otherwise(F.lit("rejected"))


def request_outcomes(final: DataFrame) -> DataFrame:
    """One row per judged request: status, reason, category and rows written."""
    written = F.when(F.col("reason").isNull(), F.coalesce(F.size("_recs"), F.lit(0))).otherwise(F.lit(0))
    return final.select(
        "request_id", "caller", "submitted_at", "sensor_type", F.col("envelope_building_id").alias("building_id"),
        _outcome(F.col("reason")).alias("status"), "reason", "category", written.cast("long").alias("rows_written"),
    )


def ingest_envelopes(
    requests: DataFrame, routes: DataFrame, store: TableStore, on_error: str = "reject",
    targets: TableStore | None = None, run: str | None = None, part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Direct path over a table of requests; returns one outcome row per request of this run.

    ``on_error="raise"`` fails before any write when a request is rejected.  Parts and ``run`` are as in
    ``backfill_queue``, by time of submission.
    """
    run, route_map = run or new_run("direct"), load_routes(routes)
    if on_error == "raise":
        bad = apply_routes(assess_requests(requests), route_map).where("reason IS NOT NULL").select("request_id", "reason").first()
        if bad:
            raise ValueError(f"request {bad['request_id']} rejected: {bad['reason']}")
    size = F.coalesce(F.octet_length("context_text"), F.octet_length("context.data"), F.lit(0))
    for key, part in parts_of(store, run, requests, size, F.unix_micros("submitted_at"), part_bytes):
        with _appended(apply_routes(assess_requests(part), route_map), store, targets, route_map, key) as final:
            out = request_outcomes(final)
            store.append(out.where("status = 'rejected'"), REQUEST_REJECTS_TABLE, key)
            store.append(out, REQUESTS_TABLE, key)
    return written_by(store, REQUESTS_TABLE, run)


@contextmanager
def _appended(judged: DataFrame, store: TableStore, targets: TableStore | None, route_map: dict, key: str) -> Iterator[DataFrame]:
    """Append the readings of judged inputs; gives these with their final reasons, held while the caller writes them."""
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ok = F.col("reason").isNull()
        present = {r["sensor_type"] for r in judged.where(ok).select("sensor_type").distinct().collect()}
        failures: dict = {}
        append_types(targets or store, judged, ok, route_map, [t for t in KNOWN_TYPES if t in present], key, failures)
        yield _with_write_failures(judged, failures)
    finally:
        judged.unpersist()


def judge_requests(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Direct-path outcome of each request without writing (routes consulted)."""
    return request_outcomes(apply_routes(assess_requests(requests), load_routes(routes)))


# --- JSON-lines backfill ------------------------------------------------------------


def assess_lines(lines: DataFrame, route_map: dict[str, str | None]) -> DataFrame:
    """Judge each backfill line as one bare reading of its file's sensor type.

    Adds ``blank`` (empty or white space only; skipped), ``outcome``
    ('error' for every line of a type outside the known set, else NULL for
    blank lines, 'written' or 'rejected') and ``reason``.  A leading byte order mark and surrounding
    white space are ignored.
    """
    prepare_session(lines.sparkSession)
    text = F.regexp_replace(F.col("line"), "^\ufeff", "")
    text = F.regexp_replace(text, "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$", "")
    df = spread_rows(lines).withColumn("_text", text).withColumn("blank", F.col("_text") == "")
    df = df.withColumn("_el", parse_json_text(F.col("_text")))
    df = df.withColumn("_elems", F.when(F.col("_el").isNotNull(), F.array(F.col("_el")))).drop("_el")
    fitted = fit_readings(df)
    known = F.col("sensor_type").isin(*KNOWN_TYPES)
    reason = (
        F.when(F.col("_recs").isNull() | (F.size("_recs") == 0), F.lit("malformed_json"))
        .when(F.col("_has_bad"), F.lit("bad_record"))
        .when(F.col("_n_violating") > 0, F.lit("null_required"))
        .when(route_of(F.col("sensor_type"), route_map).isNull(), F.lit("table_unset"))
    )
    return (
        fitted.withColumn("reason", F.when(known & ~F.col("blank"), reason))
        .withColumn(
            "outcome",
            F.when(~known, F.lit("error"))
            .when(F.col("blank"), F.lit(None))
            .when(F.col("reason").isNull(), F.lit("written"))
            .otherwise(F.lit("rejected")),
        )
    )


def _judged_lines(lines: DataFrame, route_map: dict[str, str | None]) -> DataFrame:
    judged = assess_lines(lines, route_map).where(~F.col("blank"))
    return judged.withColumn("category", category_of(F.col("reason")))


def ingest_records(
    lines: DataFrame, routes: DataFrame, store: TableStore | None, sensor_type: str = "gems",
    run: str | None = None, part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Append bare readings of one sensor type from JSON-lines files; one row per non-blank line of this run.

    With no line of that type the job returns no rows and checks nothing;
    otherwise a type outside the known set is an error.  Lines loaded twice
    are written twice.  Without ``store`` the lines are only judged.
    """
    mine = lines.where(F.col("sensor_type") == sensor_type)
    empty = mine.select("line_id").first() is None
    if not empty and sensor_type not in KNOWN_TYPES:
        raise ValueError(f"unknown sensor type: {sensor_type!r}")
    columns = ["line_id", "file_path", "line_no", "status", "reason"]
    if store is None or empty:
        return _judged_lines(mine, load_routes(routes)).withColumn("status", _outcome(F.col("reason"))).select(*columns)
    return load_record_lines(mine, routes, store, run=run, part_bytes=part_bytes).select(*columns)


def load_record_lines(
    lines: DataFrame, routes: DataFrame, store: TableStore, targets: TableStore | None = None,
    run: str | None = None, part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Append the bare readings of all known sensor types in one pass; one row per non-blank line of this run.

    Lines of other types are left out.  Rejected lines, also those whose table refused the write, go to
    ``line_rejects`` with their reason.  Parts and ``run`` are as in ``backfill_queue``, by ``line_id``.
    """
    run, route_map = run or new_run("lines"), load_routes(routes)
    known = lines.where(F.col("sensor_type").isin(*KNOWN_TYPES))
    for key, part in parts_of(store, run, known, F.octet_length("line"), F.col("line_id"), part_bytes):
        with _appended(_judged_lines(part, route_map), store, targets, route_map, key) as final:
            source, reason = ["line_id", "file_path", "line_no"], F.col("reason")
            store.append(final.where(reason.isNotNull()).select(*source, "line", "reason"), LINE_REJECTS_TABLE, key)
            store.append(final.select(*source, "sensor_type", _outcome(reason).alias("status"), "reason"), LINES_TABLE, key)
    return written_by(store, LINES_TABLE, run)


def load_summary(targets: TableStore, route_map: dict[str, str | None], **sources: DataFrame) -> DataFrame:
    """Each routed table as read back by name, with the readings that every source appended to it.

    A source has ``sensor_type`` and ``rows`` (readings written); its count is named after it.
    """
    tables = sorted({t for t in route_map.values() if t})
    spark = targets.spark
    out = spark.createDataFrame([(t,) for t in tables], "table_name string")
    for name, written in sources.items():
        per_table = written.groupBy(route_of(F.col("sensor_type"), route_map).alias("table_name")).agg(
            F.sum("rows").cast("long").alias(name)
        )
        out = out.join(per_table, "table_name", "left")
    stored = None
    for t in tables:
        if not targets.exists(t):
            continue
        seen = targets.read(t).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("building_id", "measurement_point_id")).alias("points"),
            F.count(F.when(F.col("recorded_at").isNull(), F.lit(1))).alias("null_times"),
            F.min("recorded_at").alias("first_recorded_at"),
            F.max("recorded_at").alias("last_recorded_at"),
        ).select(F.lit(t).alias("table_name"), "*")
        stored = seen if stored is None else stored.unionByName(seen)
    if stored is None:
        raise ValueError("none of the routed tables exists")
    return out.join(stored, "table_name", "left").na.fill(0)


def backfill_file_summary(lines: DataFrame, routes: DataFrame) -> DataFrame:
    """Per backfill file: lines, blank, written, rejected, error and load count."""
    judged = assess_lines(lines, load_routes(routes))
    per_file = judged.groupBy("file_path").agg(
        F.min("sensor_type").alias("sensor_type"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("blank"), F.lit(1))).alias("blank"),
        F.count(F.when(F.col("outcome") == "written", F.lit(1))).alias("written"),
        F.count(F.when(F.col("outcome") == "rejected", F.lit(1))).alias("rejected"),
        F.count(F.when(F.col("outcome") == "error", F.lit(1))).alias("error"),
    )
    loads = (
        lines.groupBy("file_path", "line_no").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("file_path").agg(F.max("_n").alias("loads"))
    )
    return per_file.join(loads, "file_path")
