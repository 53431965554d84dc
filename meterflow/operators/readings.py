"""Reading operators: fit each reading to its type's schema, check it, type it.

``fit_readings`` works per delivery on the array of reading elements held in
``_elems`` (see ``envelopes.decode_envelopes``): a higher-order ``transform``
fits every element, and ``exists`` / ``filter`` over the result give the
delivery's verdict.  Readings are exploded into rows only for the typed
tables, so validation never shuffles.

Fitting: an object is matched by name (case-sensitive; extra keys dropped,
absent measures NULL, the last of a repeated key wins); an array by position
and must have exactly the schema's length.  A measure must be a JSON number
(bare ``NaN`` included) or null; ids and ``recorded_at`` must not be a
boolean, object or array, and a number gives its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.json import is_exact_number, is_numeric_schema, text_of_id
from meterflow.functions.memo import per_context
from meterflow.functions.times import parse_iso_timestamp
from meterflow.operators.envelopes import IDS, decode_envelopes, known_type
from meterflow.plans.barrier import materialize_row
from meterflow.schemas import (
    KNOWN_TYPES,
    MAX_MEASURES,
    SENSOR_MEASURES,
    field_names,
    record_width,
)

_SLOTS = [f"m{i}" for i in range(MAX_MEASURES)]


def _per_type(st: Column, values: dict[str, Column]) -> Column | None:
    expr = None
    for t, v in values.items():
        expr = F.when(st == t, v) if expr is None else expr.when(st == t, v)
    return expr


# Every field name any sensor type uses; an object reading is cast once to a
# struct of these (as VARIANTs), matching names exactly and leaving absent
# keys NULL, so each field is then a plain struct access.
_ALL_FIELDS = list(dict.fromkeys(f for t in KNOWN_TYPES for f in field_names(t)))
_OBJECT_AS_STRUCT = "struct<" + ", ".join(f"`{f}`: variant" for f in _ALL_FIELDS) + ">"


def _element_shape(e: Column) -> Column:
    """Stage 0: the element as an object (struct of named fields) or as an array, computed once."""
    obj = F.try_variant_get(e, "$", _OBJECT_AS_STRUCT)
    arr = F.try_variant_get(e, "$", "array<variant>")
    return F.struct(obj.alias("obj"), arr.alias("arr"), e.isNull().alias("missing"), F.is_variant_null(e).alias("jnull"))


def _raw_fields(x: Column, st: Column) -> Column:
    """Stage 1: the element's kind, array length and each schema field as a VARIANT."""
    obj, arr = x["obj"], x["arr"]
    is_obj = obj.isNotNull()
    is_arr = arr.isNotNull()
    kind = (
        F.when(is_obj, F.lit("object"))
        .when(is_arr, F.lit("array"))
        .when(x["missing"] | x["jnull"], F.lit("null"))
        .otherwise(F.lit("scalar"))
    )

    def field(name: str, by_pos: Column) -> Column:
        return F.when(is_obj, obj[name]).when(is_arr, by_pos)

    parts = [
        kind.alias("kind"),
        F.size(arr).alias("length"),
        field("building_id", F.get(arr, 0)).alias("b"),
        field("measurement_point_id", F.get(arr, 1)).alias("p"),
        field("recorded_at", _per_type(st, {t: F.get(arr, record_width(t) - 1) for t in KNOWN_TYPES})).alias("t"),
    ]
    for i, slot in enumerate(_SLOTS):
        owners = [t for t, m in SENSOR_MEASURES.items() if i < len(m)]
        by_name = _per_type(st, {t: obj[SENSOR_MEASURES[t][i]] for t in owners})
        parts.append(F.when(is_obj, by_name).when(is_arr & st.isin(*owners), F.get(arr, i + 2)).alias(slot))
    return F.struct(*parts)


#: Text that is exactly a JSON number.
_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def _typed_fields(r: Column) -> Column:
    """Stage 2: the JSON type of each field, worked out once for the checks that ask for it."""
    types = [F.schema_of_variant(r[f]).alias(f"{f}_type") for f in ("b", "p", "t", *_SLOTS)]
    return F.struct(r.alias("raw"), *types)


def _checked_fields(typed: Column, st: Column, text_numbers: bool) -> Column:
    """Stage 3: check each field's JSON type and convert it."""
    r = typed["raw"]

    def text_of(field: str) -> tuple[Column, Column]:
        x, s = r[field], typed[f"{field}_type"]
        bad = F.coalesce((s == "BOOLEAN") | s.startswith("OBJECT") | s.startswith("ARRAY"), F.lit(False))
        text = F.when((s == "STRING") | is_numeric_schema(s), text_of_id(x))
        return bad, text

    def number_of(field: str) -> tuple[Column, Column]:
        x, s = r[field], typed[f"{field}_type"]
        num = F.coalesce(is_numeric_schema(s) | ((s == "STRING") & is_exact_number(x)), F.lit(False))
        if text_numbers:
            num = num | F.coalesce((s == "STRING") & F.try_variant_get(x, "$", "string").rlike(_NUMBER), F.lit(False))
        bad = x.isNotNull() & ~num & (s != "VOID")
        return F.coalesce(bad, F.lit(False)), F.when(num, F.coalesce(F.try_variant_get(x, "$", "double"), text_of_id(x).try_cast("double")))

    b_bad, b = text_of("b")
    p_bad, p = text_of("p")
    t_bad, t = text_of("t")
    measure_bad = F.lit(False)
    measures = []
    for slot in _SLOTS:
        bad, val = number_of(slot)
        measure_bad = measure_bad | bad
        measures.append(val.alias(slot))
    width = _per_type(st, {t_: F.lit(record_width(t_)) for t_ in KNOWN_TYPES})
    shape_bad = ~r["kind"].isin("object", "array") | (
        (r["kind"] == "array") & F.coalesce(r["length"] != width, F.lit(True))
    )
    bad = shape_bad | measure_bad | b_bad | p_bad | t_bad
    return F.struct(
        r["kind"].alias("record_kind"),
        bad.alias("bad"),
        b.alias("building_id"),
        p.alias("measurement_point_id"),
        t.alias("recorded_at_text"),
        *measures,
    )


def _final_fields(c: Column, pos: Column) -> Column:
    """Stage 4: status, required-field verdict; fields of bad readings are NULL."""
    bad = c["bad"]
    ok = ~bad
    return F.struct(
        pos.alias("pos"),
        c["record_kind"].alias("record_kind"),
        F.when(bad, F.lit("bad_record")).otherwise(F.lit("ok")).alias("status"),
        F.when(ok, c["building_id"]).alias("building_id"),
        F.when(ok, c["measurement_point_id"]).alias("measurement_point_id"),
        F.when(ok, c["recorded_at_text"]).alias("recorded_at_text"),
        *[F.when(ok, c[slot]).alias(slot) for slot in _SLOTS],
        (ok & (c["building_id"].isNull() | c["measurement_point_id"].isNull()
               | c["recorded_at_text"].isNull())).alias("violating"),
    )


@per_context
def _fitted_column(text_numbers: bool) -> Column:
    """The fitted readings of a delivery, from ``_elems`` and ``sensor_type`` (built once)."""
    st = F.col("sensor_type")
    shaped = F.transform(F.col("_elems"), _element_shape)
    raw = F.transform(shaped, lambda x: _raw_fields(x, st))
    typed = F.transform(raw, _typed_fields)
    checked = F.transform(typed, lambda r: _checked_fields(r, st, text_numbers))
    final = F.transform(checked, lambda c, i: _final_fields(c, i.cast("int")))
    return F.when(known_type(st), final)


def fit_readings(decoded: DataFrame, text_numbers: bool = False) -> DataFrame:
    """Fit every reading element of each delivery; add per-delivery verdict columns.

    Adds ``_recs`` (array of fitted readings: pos, record_kind, status,
    building_id, measurement_point_id, recorded_at_text, m0.., violating),
    ``_has_bad``, ``_n_violating`` and ``_first_violating``.  Only rows with a
    known sensor type are fitted; others get NULL.  Each stage is one
    ``transform`` over the elements, so a field is decoded once.  With
    ``text_numbers`` a measure given as text that is a JSON number is that number.
    """
    df = decoded.withColumn("_recs", _fitted_column(text_numbers)).drop("_elems")
    df = materialize_row(df)
    recs = F.coalesce(F.col("_recs"), F.array())
    violators = F.filter(F.col("_recs"), lambda r: r["violating"])
    df = (
        df.withColumn("_has_bad", F.exists(recs, lambda r: r["status"] == "bad_record"))
        .withColumn("_n_violating", F.coalesce(F.size(violators), F.lit(0)).cast("long"))
        .withColumn("_first_violating", F.array_min(F.transform(violators, lambda r: r["pos"])))
    )
    return df


# --- public operators -------------------------------------------------------------


def fitted_elements(messages: DataFrame, keep=IDS) -> DataFrame:
    """Decode and fit the deliveries that have reading elements; ``keep`` columns carried."""
    fitted = fit_readings(decode_envelopes(messages, keep=keep))
    return fitted.where(
        (F.col("parse_status") == "ok")
        & known_type(F.col("sensor_type"))
        & F.col("data_kind").isin("array", "object", "other")
        & ~F.col("_data_empty_obj")
    )


def apply_schema(messages: DataFrame) -> DataFrame:
    """One row per reading element: fit status and the fitted ids and time text."""
    fitted = fitted_elements(messages)
    return fitted.select("message_id", "receipt_handle", F.inline("_recs")).select(
        "message_id", "receipt_handle", "pos", "status", "building_id",
        "measurement_point_id", "recorded_at_text",
    )


def enforce_required(messages: DataFrame) -> DataFrame:
    """Per delivery with at least one ok reading: readings missing a required field."""
    fitted = fitted_elements(messages)
    has_ok = F.exists(F.col("_recs"), lambda r: r["status"] == "ok")
    return fitted.where(has_ok).select(
        "message_id",
        "receipt_handle",
        F.col("_n_violating").alias("violating"),
        F.col("_first_violating").alias("first_pos"),
        (F.col("_n_violating") == 0).alias("passes"),
    )


def normalize_recorded_at(messages: DataFrame) -> DataFrame:
    """Each distinct ``recorded_at`` text of ok readings and the instant it denotes."""
    fitted = fitted_elements(messages, keep=())
    texts = (
        fitted.select(F.inline("_recs"))
        .where((F.col("status") == "ok") & F.col("recorded_at_text").isNotNull())
        .select("recorded_at_text")
        .distinct()
    )
    return texts.withColumn("recorded_at", parse_iso_timestamp(F.col("recorded_at_text")))

