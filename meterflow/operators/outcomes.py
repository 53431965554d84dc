"""Delivery outcomes: reject reasons, error categories, routes and accepted readings.

A delivery (one input row) is rejected with the first reason that applies,
in this order::

    malformed_json, not_an_object, missing_field, unknown_sensor_type,
    bad_record, null_required, table_unset, write_failed

Queue mode requires ``sensor_type`` (absent, null or '' is missing) and
``data`` (absent, null or ``{}`` is missing); an empty list is accepted with
no rows.  Direct mode requires ``sensor_type``, ``building_id`` and ``data`` to
be truthy in Python's sense and rejects a request without any envelope as
``not_an_envelope``.  One bad reading rejects its own delivery only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.envelopes import (
    accept_envelope_forms,
    decode_envelopes,
    known_type,
)
from meterflow.operators.readings import fit_readings
from meterflow.schemas import KNOWN_TYPES, SENSOR_MEASURES
from meterflow.functions.times import parse_iso_timestamp

REASONS = (
    "not_an_envelope",
    "malformed_json",
    "not_an_object",
    "missing_field",
    "unknown_sensor_type",
    "bad_record",
    "null_required",
    "table_unset",
    "write_failed",
    "held_by_group",
)


def category_of(reason: Column, analysis: Column | None = None) -> Column:
    """Error category of a reject reason.

    INPUT for undecodable JSON, USAGE for a missing field or envelope,
    ANALYSIS for a write refused by the table (missing or mismatched schema),
    UNEXPECTED otherwise.
    """
    analysis = analysis if analysis is not None else F.lit(False)
    return (
        F.when(reason.isNull(), F.lit(None).cast("string"))
        .when(reason == "malformed_json", F.lit("INPUT"))
        .when(reason.isin("missing_field", "not_an_envelope"), F.lit("USAGE"))
        .when((reason == "write_failed") & analysis, F.lit("ANALYSIS"))
        .otherwise(F.lit("UNEXPECTED"))
    )


def _queue_reason(df: DataFrame) -> Column:
    st_missing = F.col("_st_kind").isin("absent", "null") | (
        (F.col("_st_kind") == "string") & (F.col("sensor_type") == "")
    )
    data_missing = F.col("data_kind").isin("absent", "null") | F.col("_data_empty_obj")
    return (
        F.when(F.col("parse_status") == "malformed_json", F.lit("malformed_json"))
        .when(F.col("parse_status") == "not_an_object", F.lit("not_an_object"))
        .when(st_missing | data_missing, F.lit("missing_field"))
        .when(~known_type(F.col("sensor_type")), F.lit("unknown_sensor_type"))
        .when(F.col("_has_bad"), F.lit("bad_record"))
        .when(F.col("_n_violating") > 0, F.lit("null_required"))
    )


def direct_reason(df: DataFrame) -> Column:
    """Direct-path reason of a fitted delivery (routes not consulted)."""
    all_truthy = F.col("_st_truthy") & F.col("_bid_truthy") & F.col("_data_truthy")
    return (
        F.when(F.col("parse_status") == "not_an_envelope", F.lit("not_an_envelope"))
        .when(
            (F.col("parse_status") == "malformed_json") | (F.col("data_kind") == "malformed"),
            F.lit("malformed_json"),
        )
        .when(F.col("parse_status") == "not_an_object", F.lit("not_an_object"))
        .when(~all_truthy, F.lit("missing_field"))
        .when(~known_type(F.col("sensor_type")), F.lit("unknown_sensor_type"))
        .when(F.col("_has_bad"), F.lit("bad_record"))
        .when(F.col("_n_violating") > 0, F.lit("null_required"))
    )


def assess_messages(messages: DataFrame, mode: str = "queue", text_col: str = "body", keep=None) -> DataFrame:
    """Decode, fit and judge each delivery; adds ``check_reason`` (NULL = passes).

    Routes are not consulted here (see ``apply_routes``).  ``mode`` is 'queue'
    or 'direct'; the direct mode judges ``text_col`` as the envelope text.
    ``keep`` names the input columns to carry along (default: all).
    """
    fitted = fit_readings(decode_envelopes(messages, text_col, keep))
    reason = _queue_reason(fitted) if mode == "queue" else direct_reason(fitted)
    return fitted.withColumn("check_reason", reason)


def assess_requests(requests: DataFrame) -> DataFrame:
    """Direct-path requests (text or struct envelope), judged as in ``assess_messages``."""
    fitted = fit_readings(accept_envelope_forms(requests))
    return fitted.withColumn("check_reason", direct_reason(fitted))


# --- routes -----------------------------------------------------------------------


def load_routes(routes: DataFrame) -> dict[str, str | None]:
    """Configured table of each known sensor type.

    Only rows of the known types are read, one per type, so at most
    ``len(KNOWN_TYPES)`` rows reach the driver; a type configured twice is an
    error.  Unset (NULL or empty) names map to None.
    """
    rows = (
        routes.where(F.col("sensor_type").isin(*KNOWN_TYPES))
        .select("sensor_type", "table_name")
        .limit(2 * len(KNOWN_TYPES) + 1)
        .collect()
    )
    out: dict[str, str | None] = {t: None for t in KNOWN_TYPES}
    seen: set[str] = set()
    for r in rows:
        if r["sensor_type"] in seen:
            raise ValueError(f"sensor type {r['sensor_type']!r} has more than one route")
        seen.add(r["sensor_type"])
        out[r["sensor_type"]] = r["table_name"] or None
    return out


def route_of(sensor_type: Column, route_map: dict[str, str | None]) -> Column:
    """Target table of ``sensor_type`` under ``route_map``; NULL when unset or unknown."""
    pairs = []
    for t, name in route_map.items():
        if name:
            pairs += [F.lit(t), F.lit(name)]
    if not pairs:
        return F.lit(None).cast("string")
    return F.try_element_at(F.create_map(*pairs), sensor_type)


def apply_routes(assessed: DataFrame, route_map: dict[str, str | None]) -> DataFrame:
    """Add ``table_name``, the final ``reason`` (with table_unset) and ``category``."""
    df = assessed.withColumn("table_name", route_of(F.col("sensor_type"), route_map))
    reason = F.coalesce(
        F.col("check_reason"),
        F.when(F.col("table_name").isNull(), F.lit("table_unset")),
    )
    return df.withColumn("reason", reason).withColumn("category", category_of(F.col("reason")))


def queue_outcomes(messages: DataFrame, routes: DataFrame, keep=None) -> DataFrame:
    """Every delivery with its queue-mode outcome, before any write."""
    return apply_routes(assess_messages(messages, "queue", keep=keep), load_routes(routes))


# --- accepted readings ------------------------------------------------------------

READING_KEYS = ("message_id", "receipt_handle", "sent_at", "received_at", "sender_id")


def reading_rows(assessed: DataFrame, accepted: Column | None = None, keep=READING_KEYS) -> DataFrame:
    """One row per reading of accepted deliveries, with delivery columns kept.

    ``accepted`` defaults to passing the checks (routes not consulted).
    Columns: ``keep``, sensor_type, pos, building_id, measurement_point_id,
    recorded_at_text, recorded_at, m0.. (measure slots).
    """
    cond = accepted if accepted is not None else F.col("check_reason").isNull()
    keep = [k for k in keep if k in assessed.columns]
    rows = assessed.where(cond).select(*keep, "sensor_type", F.inline("_recs"))
    return rows.drop("record_kind", "status", "violating").withColumn(
        "recorded_at", parse_iso_timestamp(F.col("recorded_at_text"))
    )


def accepted_readings(messages: DataFrame, keep=READING_KEYS) -> DataFrame:
    """Readings of all deliveries that pass the checks (every delivery counts)."""
    return reading_rows(assess_messages(messages, "queue", keep=keep), keep=keep)


def as_table(rows: DataFrame, sensor_type: str, *extra: str) -> DataFrame:
    """``sensor_type``'s table columns (named measures) from reading rows."""
    measures = SENSOR_MEASURES[sensor_type]
    return rows.where(F.col("sensor_type") == sensor_type).select(
        *extra,
        "building_id",
        "measurement_point_id",
        *[F.col(f"m{i}").alias(m) for i, m in enumerate(measures)],
        "recorded_at",
    )


def typed_readings(messages: DataFrame, sensor_type: str) -> DataFrame:
    """Typed rows of ``sensor_type``'s table: every reading of every accepted delivery."""
    return as_table(accepted_readings(messages, keep=()), sensor_type)


def long_measures(rows: DataFrame, *extra: str) -> DataFrame:
    """Unpivot reading rows to one row per (reading, measure column) of its type.

    Columns: ``extra``, sensor_type, building_id, measurement_point_id,
    recorded_at, column, value.
    """
    pairs = F.array(*[
        F.struct(F.lit(t).alias("t"), F.lit(m).alias("column"), F.col(f"m{i}").alias("value"))
        for t, ms in SENSOR_MEASURES.items() for i, m in enumerate(ms)
    ])
    mine = F.filter(pairs, lambda p: p["t"] == F.col("sensor_type"))
    return rows.select(
        *extra, "sensor_type", "building_id", "measurement_point_id", "recorded_at",
        F.inline(F.transform(mine, lambda p: F.struct(p["column"].alias("column"), p["value"].alias("value")))),
    )
