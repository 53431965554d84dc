"""Repair of rejected messages, and backfill of readings that are missing from the tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.json import EXACT_NUMBER
from meterflow.operators.envelopes import data_usable, decode_envelopes, known_type
from meterflow.operators.outcomes import accepted_readings, as_table, load_routes, reading_rows, route_of
from meterflow.operators.readings import fit_readings
from meterflow.plans.jobs import append_types, assess_lines
from meterflow.plans.recovery import RETRY_LEDGER, unacknowledged
from meterflow.plans.store import TableStore
from meterflow.schemas import KNOWN_TYPES
from meterflow.session import landed

SET_ASIDE_TABLE = "set_aside_readings"
QUARANTINE_TABLE = "backfill_quarantine"


def _closest_type(sensor_type: Column) -> Column:
    """The type's name without surrounding white space and with A-Z in lower case, where that is a known type."""
    plain = F.translate(
        F.regexp_replace(sensor_type, r"(?U)\A\s+|\s+\z", ""), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(known_type(plain), plain).otherwise(sensor_type)


def repair_rejects(messages: DataFrame, routes: DataFrame, store: TableStore) -> DataFrame:
    """Correct harmless faults of unacknowledged messages and store what can be read; one row per message.

    Corrected are the type's letter case and surrounding white space, and measures given as text that is
    a number.  Readings that stay faulty are set aside alone, each with its fault.  A message with a
    stored reading counts as acknowledged from then on, so a second run leaves it out; the others stay
    among the rejects.
    """
    pending = unacknowledged(messages, store).select("message_id", "receipt_handle", F.col("reason").alias("_why"))
    once = messages.select("message_id", "receipt_handle", "body").join(
        pending, ["message_id", "receipt_handle"]
    ).dropDuplicates(["message_id"])
    decoded = decode_envelopes(once).withColumn("sensor_type", _closest_type(F.col("sensor_type")))
    decoded = decoded.withColumn("_texts", F.transform("_elems", lambda e: F.regexp_replace(F.to_json(e), f'"{EXACT_NUMBER}([^"]*)"', "$1")))
    fitted = fit_readings(decoded, text_numbers=True)

    def sound(r: Column) -> Column:
        return (r["status"] == "ok") & ~r["violating"]

    usable = (F.col("parse_status") == "ok") & known_type(F.col("sensor_type")) & data_usable(
        F.col("data_kind"), F.col("_data_empty_obj")
    )
    route_map = load_routes(routes)
    # Written down before the ledger changes, on which the choice of messages depends.
    judged = landed(
        fitted.select(
            "message_id", "receipt_handle", "sensor_type", "_why", "_texts",
            F.filter("_recs", sound).alias("_recs"),
            F.filter("_recs", lambda r: ~sound(r)).alias("_faulty"),
            (usable & route_of(F.col("sensor_type"), route_map).isNotNull()).alias("_usable"),
        ),
        "repair",
    )
    key, failures = f"repair-{uuid.uuid4().hex}", {}
    good = F.coalesce(F.col("_usable") & (F.size("_recs") > 0), F.lit(False))
    present = {r["sensor_type"] for r in judged.where(good).select("sensor_type").distinct().collect()}
    append_types(store, judged, good, route_map, [t for t in KNOWN_TYPES if t in present], key, failures)
    repaired = good & ~F.col("sensor_type").isin(*failures) if failures else good

    faulty = judged.where(repaired).select("message_id", "receipt_handle", "sensor_type", "_texts", F.inline("_faulty"))
    store.append(
        faulty.select(
            "message_id", "receipt_handle", "sensor_type", "pos",
            F.when(F.col("status") == "ok", F.lit("null_required")).otherwise(F.col("status")).alias("fault"),
            F.get("_texts", F.col("pos")).alias("reading"),
        ),
        SET_ASIDE_TABLE, key,
    )
    stored = F.when(repaired, F.size("_recs")).otherwise(F.lit(0)).cast("long")
    none = F.lit(None).cast("string")
    store.append(
        judged.where(repaired).select(
            "message_id", "receipt_handle", "sensor_type", F.lit("acknowledged").alias("status"),
            none.alias("reason"), none.alias("category"), stored.alias("rows_written"),
        ),
        RETRY_LEDGER, key,
    )
    return judged.select(
        "message_id",
        F.col("_why").alias("reason"),
        F.when(repaired, F.lit("repaired")).otherwise(F.lit("unrepaired")).alias("status"),
        stored.alias("rows_written"),
        F.when(repaired, F.size("_faulty")).otherwise(F.lit(0)).cast("long").alias("rows_set_aside"),
    )


def store_live_readings(messages: DataFrame, store: TableStore) -> None:
    """Append every accepted reading of the queue to the table named after its sensor type."""
    rows = landed(accepted_readings(messages, keep=()), "live")
    for sensor_type in KNOWN_TYPES:
        store.append(as_table(rows, sensor_type), sensor_type, "live")


def backfill_missing_readings(lines: DataFrame, store: TableStore) -> DataFrame:
    """Add the readings of backfill files that the type tables lack; one row per added line.

    A reading is there already if its table has one with the same ids and time.  Of several lines with
    one reading the first counts.  Rejected lines and lines without a readable time are quarantined with
    their reason.  The same files loaded again add nothing.
    """
    own_tables = {t: t for t in KNOWN_TYPES}
    judged = assess_lines(lines.where(F.col("sensor_type").isin(*KNOWN_TYPES)), own_tables).where(~F.col("blank"))
    judged = landed(judged.select("line_id", "file_path", "line_no", "line", "sensor_type", "reason", "_recs"), "lines")
    rows = reading_rows(judged, F.col("reason").isNull(), keep=("line_id", "file_path", "line_no", "line"))

    names = ["sensor_type", "building_id", "measurement_point_id", "recorded_at"]
    there = None
    for t in KNOWN_TYPES:
        if store.exists(t):
            keys = store.read(t).select(F.lit(t).alias("sensor_type"), *names[1:])
            there = keys if there is None else there.unionByName(keys)
    timed = rows.where(F.col("recorded_at").isNotNull()).drop("file_path", "line_no", "line")
    new = timed if there is None else timed.join(there, names, "left_anti")
    payload = [c for c in new.columns if c not in names]
    first = new.groupBy(*names).agg(F.min_by(F.struct(*payload), "line_id").alias("_first")).select(*names, "_first.*")
    # Written down before the tables change, on which the choice of lines depends.
    added = landed(first, "missing")

    key = f"missing-{uuid.uuid4().hex}"
    for t in KNOWN_TYPES:
        store.append(as_table(added, t), t, key)
    source = ["line_id", "file_path", "line_no", "line"]
    timeless = rows.where(F.col("recorded_at").isNull()).select(*source, F.lit("unreadable_time").alias("reason"))
    rejected = judged.where(F.col("reason").isNotNull()).select(*source, "reason")
    store.append(rejected.unionByName(timeless), QUARANTINE_TABLE, key)
    return added.select("line_id", *names)
