"""Hand-written messages for each input rule, in queue and direct mode.

All messages, ids and buildings below are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from meterflow.functions.times import parse_iso_timestamp
from meterflow.operators.envelopes import parse_envelope, require_envelope_fields
from meterflow.operators.outcomes import apply_routes, assess_messages
from meterflow.operators.quantiles import exact_percentiles
from meterflow.sources import QUEUE_MESSAGES_SCHEMA

ROUTES = {"gems": "t.gems", "iaq": "t.iaq", "heat": "t.heat", "gas": "t.gas", "test": None}
IAQ = {"building_id": "B1", "measurement_point_id": "MP1", "value": 412.5, "recorded_at": "2024-01-01T10:00:00"}


def _messages(spark, bodies):
    rows = [(i, f"h{i}", b, None, None, 1, "gw") for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, QUEUE_MESSAGES_SCHEMA)


def _judge(spark, bodies, mode="queue"):
    out = apply_routes(assess_messages(_messages(spark, bodies), mode), ROUTES)
    return [r["reason"] for r in out.orderBy("message_id").select("reason").collect()]


def env(**kw):
    base = {"sensor_type": "iaq", "building_id": "B1", "data": [IAQ]}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


CASES = [
    # body, queue reason, direct reason
    ('{"sensor_type": "iaq", "data": [', "malformed_json", "malformed_json"),
    ("[1, 2]", "not_an_object", "not_an_object"),
    ("null", "not_an_object", "not_an_object"),
    (env(sensor_type=...), "missing_field", "missing_field"),
    (env(sensor_type=None), "missing_field", "missing_field"),
    (env(sensor_type=""), "missing_field", "missing_field"),
    (env(sensor_type="GEMS"), "unknown_sensor_type", "unknown_sensor_type"),
    (env(sensor_type=" iaq"), "unknown_sensor_type", "unknown_sensor_type"),
    (env(building_id=...), None, "missing_field"),
    (env(building_id=0), None, "missing_field"),
    (env(building_id="0"), None, None),
    (env(data=...), "missing_field", "missing_field"),
    (env(data=None), "missing_field", "missing_field"),
    (env(data={}), "missing_field", "missing_field"),
    (env(data=[]), None, "missing_field"),
    (env(data=IAQ), None, None),
    (env(data=[{**IAQ, "measurement_point_id": None}]), "null_required", "null_required"),
    (env(data=[{k: v for k, v in IAQ.items() if k != "recorded_at"}]), "null_required", "null_required"),
    (env(data=[{**IAQ, "building_id": ""}]), None, None),
    (env(data=[{**IAQ, "value": "1.5"}]), "bad_record", "bad_record"),
    (env(data=[{**IAQ, "value": True}]), "bad_record", "bad_record"),
    (env(data=[5]), "bad_record", "bad_record"),
    (env(data=[["B1", "MP1", 1.0, "2024-01-01"]]), None, None),
    (env(data=[["B1", "MP1", 1.0]]), "bad_record", "bad_record"),
    (env(data=[{**IAQ, "value": None, "extra": "é"}]), None, None),
    (env(data=[{**IAQ, "recorded_at": "not-a-time"}]), None, None),
    (env(sensor_type="test"), "table_unset", "table_unset"),
    ('{"sensor_type": "iaq", "sensor_type": "gas", "building_id": "B1", "data": '
     '{"building_id": "B1", "measurement_point_id": "G1", "cumulative_flow": NaN, "recorded_at": "2024-01-01"}}',
     None, None),
    ('  {"sensor_type": "iaq", "building_id": "B1", "data": []}  \n', None, "missing_field"),
]


def test_queue_reasons(spark):
    assert _judge(spark, [c[0] for c in CASES]) == [c[1] for c in CASES]


def test_direct_reasons(spark):
    assert _judge(spark, [c[0] for c in CASES], "direct") == [c[2] for c in CASES]


def test_parse_envelope_fields(spark):
    bodies = [env(building_id=7), env(data=IAQ), "[]", "{not json"]
    out = parse_envelope(_messages(spark, bodies)).orderBy("message_id").collect()
    assert [r["building_id"] for r in out] == ["7", "B1", None, None]
    assert [r["data_kind"] for r in out] == ["array", "object", None, None]
    assert [r["data_items"] for r in out] == [1, 1, None, None]
    assert [r["parse_status"] for r in out] == ["ok", "ok", "not_an_object", "malformed_json"]


def test_require_envelope_fields_lists_falsy(spark):
    bodies = [env(building_id=False, data=[]), env(sensor_type="0")]
    out = require_envelope_fields(_messages(spark, bodies)).orderBy("message_id").collect()
    assert out[0]["missing"] == ["building_id", "data"] and not out[0]["ok"]
    assert out[1]["missing"] == [] and out[1]["ok"]


TIMES = [
    ("2024-01-01 10:00:00", "2024-01-01 10:00:00"),
    ("2024-01-01T10:00:00Z", "2024-01-01 10:00:00"),
    ("2024-01-01T10:00:00+09:00", "2024-01-01 01:00:00"),
    ("2024-01-01T10:00:00.123456789", "2024-01-01 10:00:00.123456"),
    ("2024-01-01", "2024-01-01 00:00:00"),
    ("2024-1-1 1:2:3", "2024-01-01 01:02:03"),
    ("2024/01/01 10:00:00", None),
    ("1704103200", None),
    ("2024-02-30 00:00:00", None),
    ("2024-01-01T25:00:00", None),
    ("", None),
    ("NaT", None),
]


@pytest.mark.parametrize("tz", ["UTC", "Asia/Tokyo"])
def test_time_parsing_ignores_session_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
        got = df.select(F.date_format(
            F.convert_timezone(F.lit(tz), F.lit("UTC"), parse_iso_timestamp(F.col("t")).cast("timestamp_ntz")),
            "yyyy-MM-dd HH:mm:ss.SSSSSS",
        ).alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for (text, want), row in zip(TIMES, got):
        if want is None:
            assert row["s"] is None, text
        else:
            full = want if "." in want else want + ".000000"
            assert row["s"] == full.ljust(26, "0"), text


def test_exact_percentiles_match_nearest_rank(spark):
    import math
    import random

    rnd = random.Random(3)
    data = [("a", rnd.choice([0.5, 1.0, 2.5, 7.0, 11.0, 300.0]) + rnd.random() * 1e-3) for _ in range(400)]
    data += [("b", float(v)) for v in (5, 1, 5, 3)] + [("c", 2.0)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {r["g"]: (r["p50"], r["p95"]) for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    for g in ("a", "b", "c"):
        vals = sorted(v for k, v in data if k == g)
        want = tuple(vals[max(1, math.ceil(q * len(vals))) - 1] for q in (0.5, 0.95))
        assert got[g] == want
