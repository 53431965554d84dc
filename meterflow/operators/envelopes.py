"""Envelope operators: decode message bodies, check and split them by type.

A message body is a JSON envelope ``{sensor_type, building_id, data}``.
``decode_envelopes`` decodes it once per row into typed fields (kept in
``_``-prefixed working columns); the public operators below select from that.
Everything is a per-row projection: no shuffle and no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.json import (
    json_kind,
    json_string,
    json_text,
    json_truthy,
    parse_json_text,
)
from meterflow.plans.barrier import materialize_row, spread_rows
from meterflow.schemas import KNOWN_TYPES
from meterflow.session import landed, prepare_session

# Delivery identity carried by most operators.
IDS = ("message_id", "receipt_handle")

# Working columns only needed while the envelope is being decoded.
_DECODE_ONLY = ("_env", "_st", "_bid", "_bid_kind", "_data", "_data_arr", "_obj_data")


def _first_char(text: Column) -> Column:
    return F.regexp_extract(text, "^[ \\t\\n\\r]*(\\S)", 1)


def _data_kind(data: Column, arr: Column) -> Column:
    schema = F.schema_of_variant(data)
    return (
        F.when(data.isNull(), F.lit("absent"))
        .when(arr.isNotNull(), F.lit("array"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("other"))
    )


def _with_fields(df: DataFrame, ok: Column, st: Column, bid: Column, data: Column) -> DataFrame:
    """Add the typed envelope columns from the three field VARIANTs.

    ``ok`` marks rows whose envelope is an object; for other rows every field
    is NULL.  Columns are added in a few ``withColumns`` stages (each stage
    only refers to columns of the previous ones).
    """
    c = F.col
    df = df.withColumns({"_st": F.when(ok, st), "_bid": F.when(ok, bid), "_data": F.when(ok, data)})
    df = df.withColumns({
        "_st_kind": F.when(ok, json_kind(c("_st"))),
        "_bid_kind": F.when(ok, json_kind(c("_bid"))),
        "_data_arr": F.try_variant_get(c("_data"), "$", "array<variant>"),
    })
    df = df.withColumn("data_kind", F.when(ok, _data_kind(c("_data"), c("_data_arr"))))
    empty_obj = (c("data_kind") == "object") & (F.schema_of_variant(c("_data")) == "OBJECT<>")
    df = df.withColumn("_data_empty_obj", F.coalesce(empty_obj, F.lit(False)))
    return df.withColumns({
        "sensor_type": json_string(c("_st"), c("_st_kind")),
        "building_id": json_text(c("_bid"), c("_bid_kind")),
        "envelope_building_id": json_string(c("_bid"), c("_bid_kind")),
        "data_items": F.when(c("data_kind") == "array", F.size("_data_arr"))
        .when(c("data_kind") == "object", F.lit(1))
        .cast("int"),
        # One reading per array element; any other present value is one reading.
        "_elems": F.when(c("data_kind") == "array", c("_data_arr"))
        .when(c("data_kind").isin("object", "other") & ~c("_data_empty_obj"), F.array(c("_data")))
        .otherwise(F.array().cast("array<variant>")),
        "_st_truthy": F.coalesce(json_truthy(c("_st"), c("_st_kind")), F.lit(False)),
        "_bid_truthy": F.coalesce(json_truthy(c("_bid"), c("_bid_kind")), F.lit(False)),
        "_data_truthy": F.coalesce(
            F.when(c("data_kind") == "array", F.size("_data_arr") > 0)
            .when(c("data_kind") == "object", ~c("_data_empty_obj"))
            .otherwise(json_truthy(c("_data"), json_kind(c("_data")))),
            F.lit(False),
        ),
    })


def project(df: DataFrame, keep, text_col: str) -> DataFrame:
    """Only ``keep`` and the text column, so the scan reads nothing else (``None`` keeps all)."""
    if keep is None:
        return df
    return df.select(*dict.fromkeys([*keep, text_col]))


def decode_envelopes(df: DataFrame, text_col: str = "body", keep=None) -> DataFrame:
    """Decode the JSON envelope held as text in ``text_col``.

    Adds ``parse_status`` ('malformed_json', 'not_an_object' or 'ok'),
    ``sensor_type`` (the value when a JSON string), ``building_id`` (a string,
    or a number's text), ``data_kind`` ('absent', 'null', 'array', 'object',
    'other'), ``data_items`` and working columns used by later operators.
    ``keep`` names the input columns to carry along (default: all).
    """
    prepare_session(df.sparkSession)
    text = F.col(text_col)
    df = spread_rows(project(df, keep, text_col)).withColumn("_env", parse_json_text(text))
    df = df.withColumn(
        "parse_status",
        F.when(F.col("_env").isNull(), F.lit("malformed_json"))
        .when(_first_char(text) != "{", F.lit("not_an_object"))
        .otherwise(F.lit("ok")),
    )
    ok = F.col("parse_status") == "ok"
    env = F.col("_env")
    df = _with_fields(
        df,
        ok,
        F.variant_get(env, "$.sensor_type", "variant"),
        F.variant_get(env, "$.building_id", "variant"),
        F.variant_get(env, "$.data", "variant"),
    )
    return materialize_row(df, _DECODE_ONLY)


def _string_as_variant(value: Column) -> Column:
    """A SQL string as a JSON string VARIANT (NULL stays NULL)."""
    return F.variant_get(F.parse_json(F.to_json(F.struct(value.alias("v")))), "$.v", "variant")


def accept_envelope_forms(df: DataFrame) -> DataFrame:
    """Bring direct-path envelopes, given as JSON text or as a struct, to one shape.

    ``context_text`` (JSON text) wins; else the ``context`` struct, whose
    ``data`` is raw JSON text; else the row carries no envelope.  Adds ``form``
    ('text', 'object', 'none') and the columns of ``decode_envelopes``;
    ``parse_status`` is 'not_an_envelope' when there is none, and a struct
    whose data text is not JSON gets ``data_kind`` 'malformed'.
    """
    prepare_session(df.sparkSession)
    has_text = F.col("context_text").isNotNull()
    has_obj = F.col("context").isNotNull()
    df = spread_rows(df).withColumn(
        "form",
        F.when(has_text, F.lit("text")).when(has_obj, F.lit("object")).otherwise(F.lit("none")),
    )
    df = df.withColumn("_env", parse_json_text(F.col("context_text")))
    df = df.withColumn("_obj_data", parse_json_text(F.col("context.data")))
    df = df.withColumn(
        "parse_status",
        F.when(F.col("form") == "none", F.lit("not_an_envelope"))
        .when(F.col("form") == "object", F.lit("ok"))
        .when(F.col("_env").isNull(), F.lit("malformed_json"))
        .when(_first_char(F.col("context_text")) != "{", F.lit("not_an_object"))
        .otherwise(F.lit("ok")),
    )
    is_text = F.col("form") == "text"
    env = F.col("_env")
    df = _with_fields(
        df,
        F.col("parse_status") == "ok",
        F.when(is_text, F.variant_get(env, "$.sensor_type", "variant")).otherwise(
            _string_as_variant(F.col("context.sensor_type"))
        ),
        F.when(is_text, F.variant_get(env, "$.building_id", "variant")).otherwise(
            _string_as_variant(F.col("context.building_id"))
        ),
        F.when(is_text, F.variant_get(env, "$.data", "variant")).otherwise(F.col("_obj_data")),
    )
    malformed_data = (
        (F.col("form") == "object")
        & F.col("context.data").isNotNull()
        & F.col("_obj_data").isNull()
    )
    df = df.withColumn(
        "data_kind", F.when(malformed_data, F.lit("malformed")).otherwise(F.col("data_kind"))
    )
    return materialize_row(df, _DECODE_ONLY)


def known_type(col: Column) -> Column:
    """True when ``col`` is exactly one of the known sensor types (case and spaces matter)."""
    return F.coalesce(col.isin(*KNOWN_TYPES), F.lit(False))


def data_usable(df_col_kind: Column, empty_obj: Column) -> Column:
    """Data is present, not JSON null and not ``{}``."""
    return df_col_kind.isin("array", "object", "other") & ~empty_obj


# --- public operators -------------------------------------------------------------


def parse_envelope(messages: DataFrame) -> DataFrame:
    """One row per delivery: parse status and the three envelope fields."""
    d = decode_envelopes(messages, keep=IDS)
    return d.select(
        "message_id", "receipt_handle", "parse_status", "sensor_type", "building_id",
        "data_kind", "data_items",
    )


def accept_envelopes(requests: DataFrame) -> DataFrame:
    """One row per direct-path request, both envelope forms in one shape."""
    d = accept_envelope_forms(requests)
    return d.select(
        "request_id", "form", "parse_status", "sensor_type", "building_id", "data_kind", "data_items",
    )


def split_known_types(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deliveries whose envelope is an object with a known ``sensor_type`` string, and all others with their body."""
    d = decode_envelopes(messages, keep=IDS)
    known = (F.col("parse_status") == "ok") & known_type(F.col("sensor_type"))
    judged = landed(
        d.select(*IDS, "sensor_type", "parse_status", known.alias("_known"), F.when(~known, F.col("body")).alias("body")),
        "known-types",
    )
    return (
        judged.where("_known").select(*IDS, "sensor_type"),
        judged.where("NOT _known").select(*IDS, "sensor_type", "parse_status", "body"),
    )


def require_envelope_fields(messages: DataFrame) -> DataFrame:
    """Direct-path truthiness check of ``sensor_type``, ``building_id`` and ``data``."""
    d = decode_envelopes(messages, keep=IDS).where(F.col("parse_status") == "ok")
    missing = F.filter(
        F.array(
            F.when(~F.col("_st_truthy"), F.lit("sensor_type")),
            F.when(~F.col("_bid_truthy"), F.lit("building_id")),
            F.when(~F.col("_data_truthy"), F.lit("data")),
        ),
        lambda x: x.isNotNull(),
    )
    return d.select(
        "message_id", "receipt_handle", (F.size(missing) == 0).alias("ok"), missing.alias("missing"),
    )


def split_by_sensor_type(messages: DataFrame) -> DataFrame:
    """Per known type present: deliveries and the readings they carry."""
    d = decode_envelopes(messages, keep=())
    kept = d.where((F.col("parse_status") == "ok") & known_type(F.col("sensor_type")))
    return kept.groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.coalesce(F.col("data_items"), F.lit(0))).cast("long").alias("readings"),
    )


def _element_kind(e: Column) -> Column:
    schema = F.schema_of_variant(e)
    return (
        F.when(e.isNull() | (schema == "VOID"), F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("scalar"))
    )


def flattened_elements(decoded: DataFrame, *keep: str) -> DataFrame:
    """One row per reading element of deliveries with a known type and usable data.

    ``data`` ``[]`` gives no row; an array gives one row per element (one level);
    any other value gives one row at position 0.  Columns: ``keep``,
    ``sensor_type``, ``pos``, ``record_kind`` and the element as ``element``.
    """
    kept = decoded.where(
        (F.col("parse_status") == "ok")
        & known_type(F.col("sensor_type"))
        & data_usable(F.col("data_kind"), F.col("_data_empty_obj"))
    )
    exploded = kept.select(*keep, "sensor_type", F.posexplode("_elems").alias("pos", "element"))
    return exploded.withColumn("pos", F.col("pos").cast("int")).withColumn(
        "record_kind", _element_kind(F.col("element"))
    )


def flatten_payload(messages: DataFrame) -> DataFrame:
    """One row per reading element: position and element kind."""
    flat = flattened_elements(decode_envelopes(messages, keep=IDS), *IDS)
    return flat.select("message_id", "receipt_handle", "sensor_type", "pos", "record_kind")


def merge_payloads(messages: DataFrame) -> DataFrame:
    """Bag union of all payloads per type: readings, messages, distinct readings.

    A delivery is one input row, so ``messages`` counts contributing rows.  The
    distinct count compares parsed JSON values (object keys are held sorted in
    a VARIANT, so key order does not matter).
    """
    flat = flattened_elements(decode_envelopes(messages, keep=()))
    return flat.groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("readings"),
        # every contributing delivery has exactly one element at position 0
        F.count(F.when(F.col("pos") == 0, F.lit(1))).alias("messages"),
        # SHA-256 of the canonical JSON: 32 bytes per reading cross the shuffle.
        F.count_distinct(F.sha2(F.to_json("element"), 256)).alias("distinct_readings"),
    )
