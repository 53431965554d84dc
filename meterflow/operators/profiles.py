"""Delivery-level profiles and checks: sizes, senders, routes, schema drift, audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.json import is_exact_number, is_numeric_schema
from meterflow.functions.times import utc_day
from meterflow.operators.envelopes import flattened_elements
from meterflow.operators.outcomes import load_routes, route_of
from meterflow.schemas import AUDITED_TYPES, KNOWN_TYPES, SENSOR_MEASURES, field_names, record_width


def message_size_profile(decoded: DataFrame) -> DataFrame:
    """Body sizes and payload counts per envelope sensor type (NULL type its own group)."""
    return decoded.groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.octet_length("body")).cast("long").alias("body_bytes"),
        F.max(F.octet_length("body")).cast("long").alias("max_body_bytes"),
        F.max("data_items").alias("max_items"),
    )


def approx_message_size_quantiles(decoded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate body-size quantiles per sensor type (mergeable sketch per group)."""
    p = F.percentile_approx(F.octet_length("body").cast("long"), [0.5, 0.9, 0.99], accuracy)
    return decoded.groupBy("sensor_type").agg(p.alias("_p")).select(
        "sensor_type",
        F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"),
    )


def sender_volume(outcomes: DataFrame) -> DataFrame:
    """Daily traffic per gateway: deliveries, distinct messages, bytes and rejects."""
    return outcomes.groupBy("sender_id", utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("message_id").alias("messages"),
        F.sum(F.octet_length("body")).cast("long").alias("body_bytes"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejected"),
    )


def heavy_senders(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Gateways sending at least ``share`` of all deliveries, with their counts.

    Counting per sender is an aggregation with map-side combine, so a hot
    gateway costs one partial row per task; the counts are exact, which is
    within any allowed approximation error.  The total is one scalar action.
    """
    total = messages.count()
    counts = messages.groupBy("sender_id").agg(F.count(F.lit(1)).alias("est_deliveries"))
    return counts.where(F.col("est_deliveries") >= F.lit(share * total))


def extra_keys_profile(decoded: DataFrame) -> DataFrame:
    """Reading keys outside the type's schema, per (type, key): elements holding them."""
    flat = flattened_elements(decoded).where(F.col("record_kind") == "object")
    allowed = F.create_map(*[
        x for t in KNOWN_TYPES for x in (F.lit(t), F.array(*[F.lit(n) for n in field_names(t)]))
    ])
    keys = F.map_keys(F.try_variant_get(F.col("element"), "$", "map<string,variant>"))
    mine = F.element_at(allowed, F.col("sensor_type"))
    extra = F.filter(keys, lambda k: ~F.array_contains(mine, k))
    return (
        flat.select("sensor_type", F.explode(extra).alias("key_name"))
        .groupBy("sensor_type", "key_name")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def positional_records(decoded: DataFrame) -> DataFrame:
    """Readings sent as positional arrays, by length, and whether the length fits."""
    flat = flattened_elements(decoded).where(F.col("record_kind") == "array")
    expected = F.element_at(
        F.create_map(*[x for t in KNOWN_TYPES for x in (F.lit(t), F.lit(record_width(t)))]),
        F.col("sensor_type"),
    )
    length = F.size(F.try_variant_get(F.col("element"), "$", "array<variant>"))
    return (
        flat.groupBy("sensor_type", length.cast("int").alias("length"))
        .agg(F.count(F.lit(1)).alias("elements"))
        .withColumn("expected_length", expected.cast("int"))
        .withColumn("fits", F.col("length") == F.col("expected_length"))
    )


def route_to_table(decoded: DataFrame, routes: DataFrame) -> DataFrame:
    """Each sensor type seen in object envelopes, with its route status and table."""
    route_map = load_routes(routes)
    seen = decoded.where((F.col("parse_status") == "ok") & F.col("sensor_type").isNotNull())
    counts = seen.groupBy("sensor_type").agg(F.count(F.lit(1)).alias("deliveries"))
    table = route_of(F.col("sensor_type"), route_map)
    status = (
        F.when(~F.col("sensor_type").isin(*KNOWN_TYPES), F.lit("unknown_sensor_type"))
        .when(table.isNull(), F.lit("table_unset"))
        .otherwise(F.lit("routed"))
    )
    return counts.select(
        "sensor_type",
        F.when(status == "routed", table).alias("table_name"),
        status.alias("route_status"),
        "deliveries",
    )


def route_config_check(spark: SparkSession, routes: DataFrame) -> DataFrame:
    """Check the settings: unset routes, routes of unknown types, shared tables."""
    known = spark.createDataFrame([(t,) for t in KNOWN_TYPES], "sensor_type string")
    r = routes.select("sensor_type", "table_name")
    all_types = known.join(r, "sensor_type", "full_outer")
    named = r.where(F.col("table_name").isNotNull() & (F.col("table_name") != ""))
    shared = (
        named.alias("a")
        .join(named.alias("b"), (F.col("a.table_name") == F.col("b.table_name")) & (F.col("a.sensor_type") != F.col("b.sensor_type")))
        .groupBy(F.col("a.sensor_type").alias("sensor_type"))
        .agg(F.sort_array(F.collect_list(F.col("b.sensor_type"))).alias("shared_with"))
    )
    status = (
        F.when(~F.col("sensor_type").isin(*KNOWN_TYPES), F.lit("unknown_type"))
        .when(F.col("table_name").isNull() | (F.col("table_name") == ""), F.lit("unset"))
        .otherwise(F.lit("ok"))
    )
    return all_types.join(shared, "sensor_type", "left").select(
        "sensor_type", "table_name", status.alias("status"),
        F.coalesce(F.col("shared_with"), F.array().cast("array<string>")).alias("shared_with"),
    )


def building_id_mismatch(assessed: DataFrame) -> DataFrame:
    """Accepted deliveries whose envelope building differs from a reading's building."""
    ids = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.col("_recs"), lambda r: r["building_id"]), lambda x: x.isNotNull()
    )))
    env = F.col("envelope_building_id")
    accepted = assessed.where(F.col("check_reason").isNull() & env.isNotNull())
    differs = F.exists(F.col("_recs"), lambda r: r["building_id"] != env)
    return accepted.where(differs).select(
        "message_id", "receipt_handle", env.alias("envelope_building_id"), ids.alias("reading_building_ids"),
    )


# SQL casts also read numbers with a type's letter, such as 1.5d.
_TYPED_NUMBER = r"[0-9.][dDfF]\s*$"


def _audit_checks(e: Column, sensor_type: str) -> Column:
    """Violations of one object element against ``sensor_type``'s declared model."""
    checks = []
    for name in field_names(sensor_type):
        f = F.variant_get(e, f"$.{name}", "variant")
        s = F.schema_of_variant(f)
        if name in SENSOR_MEASURES[sensor_type]:
            as_text = F.when(s == "STRING", F.variant_get(f, "$", "string"))
            floatish = (
                (s == "VOID") | is_numeric_schema(s) | (s == "BOOLEAN")
                | ((s == "STRING") & as_text.try_cast("double").isNotNull() & ~as_text.rlike(_TYPED_NUMBER))
            )
            violation = F.when(f.isNull(), F.lit("missing_key")).when(~floatish, F.lit("not_float"))
        else:
            violation = F.when(f.isNull(), F.lit("missing_key")).when((s != "STRING") | is_exact_number(f), F.lit("not_string"))
        checks.append(F.struct(F.lit(name).alias("field"), violation.alias("violation")))
    return F.filter(F.array(*checks), lambda c: c["violation"].isNotNull())


def audit_records(decoded: DataFrame) -> DataFrame:
    """Violations of the stricter declared reading models (types with a model only).

    A boolean measure is accepted, as a lax float conversion would.
    """
    flat = flattened_elements(decoded, *[c for c in ("message_id", "receipt_handle") if c in decoded.columns]).where(
        F.col("sensor_type").isin(*AUDITED_TYPES)
    )
    not_obj = F.array(F.struct(F.lit("*").alias("field"), F.lit("not_object").alias("violation")))
    per_type = None
    for t in AUDITED_TYPES:
        v = _audit_checks(F.col("element"), t)
        per_type = F.when(F.col("sensor_type") == t, v) if per_type is None else per_type.when(F.col("sensor_type") == t, v)
    found = F.when(F.col("record_kind") != "object", not_obj).otherwise(per_type)
    return flat.select("message_id", "receipt_handle", "pos", F.inline(found))



# Reference SQL (DuckDB dialect, sensor_routes registered as a view) stating
# what route_config_check returns; the tests compare both.
ROUTE_CONFIG_CHECK_SQL = """
WITH known(sensor_type) AS (VALUES ('gems'), ('iaq'), ('heat'), ('gas'), ('test')),
types AS (SELECT sensor_type FROM known UNION SELECT sensor_type FROM sensor_routes),
named AS (SELECT sensor_type, table_name FROM sensor_routes WHERE table_name IS NOT NULL AND table_name <> '')
SELECT t.sensor_type,
       r.table_name,
       CASE WHEN t.sensor_type NOT IN ('gems', 'iaq', 'heat', 'gas', 'test') THEN 'unknown_type'
            WHEN r.table_name IS NULL OR r.table_name = '' THEN 'unset'
            ELSE 'ok' END AS status,
       coalesce((SELECT list(b.sensor_type ORDER BY b.sensor_type)
                 FROM named a JOIN named b ON a.table_name = b.table_name AND a.sensor_type <> b.sensor_type
                 WHERE a.sensor_type = t.sensor_type), []) AS shared_with
FROM types t LEFT JOIN sensor_routes r USING (sensor_type)
"""
