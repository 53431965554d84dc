"""What counts as JSON, as a time, as a number and as present; the bodies are made up for these tests."""

import json

import brute_force
import pytest
from pyspark.sql import functions as F

from meterflow.functions.times import parse_iso_timestamp
from meterflow.operators.envelopes import decode_envelopes
from meterflow.operators.profiles import audit_records
from meterflow.operators.readings import apply_schema, fit_readings
from meterflow.plans.jobs import process_queue_batch
from meterflow.operators.outcomes import load_routes
from meterflow.plans.recovery import drain
from meterflow.plans.store import TableStore

GOOD = '{"sensor_type": "iaq", "building_id": "B", "data": []}'


@pytest.mark.parametrize("body, status", [
    (GOOD, "ok"), (f" {GOOD}\n", "ok"), ('{"a": NaN}', "ok"), ('{"a": "Infinity }{ \\" INF"}', "ok"),
    (GOOD + ' {"x": 1}', "malformed_json"), (GOOD + " junk}", "malformed_json"), (GOOD + "}", "malformed_json"),
    (GOOD + ",7", "malformed_json"), ('{"a": Infinity}', "malformed_json"), ('{"a": +INF}', "malformed_json"), ("[1]", "not_an_object"), ("", "malformed_json"),
])
def test_only_json_is_decoded(spark, body, status):
    rows = spark.createDataFrame([(body,)], "body string")
    assert decode_envelopes(rows).first().parse_status == status


@pytest.mark.parametrize("text, time", [
    ("2024", "2024-01-01 00:00:00"), ("2026-03", "2026-03-01 00:00:00"), ("2026-3-4", "2026-03-04 00:00:00"),
    (" 2026-03-01T10:00:00 ", "2026-03-01 10:00:00"), ("\t2026-03-01 10:00Z\r\n", "2026-03-01 10:00:00"), ("2026-03-01T10:00+09:00", "2026-03-01 01:00:00"),
    ("2026-03-01Z", None), ("2026-03+09:00", None), ("2024Z", None), ("2026-13", None), ("202", None), ("20260", None), ("\u00a02024", None), ("2026-03-01T", None), ("", None), (" ", None),
])
def test_times(spark, text, time):
    rows = spark.createDataFrame([(text,)], "t string").select(parse_iso_timestamp(F.col("t")).cast("string").alias("t"))
    assert rows.first().t == time and str(brute_force.parse_time(text))[:19] == str(time)


def test_typed_literals_are_no_numbers(spark):
    record = '{"building_id": "B", "measurement_point_id": "P", "recorded_at": "2026-03-01", "sensor_type": "x", "value": "%s"}'
    body = '{"sensor_type": "iaq", "building_id": "B", "data": [' + ", ".join(record % v for v in ("1.5", "1.5d", "1.5f", "inf")) + "]}"
    rows = spark.createDataFrame([(1, "h", body)], "message_id long, receipt_handle string, body string")
    found = audit_records(decode_envelopes(rows)).where("field = 'value'").collect()
    assert sorted((r.pos, r.violation) for r in found) == [(1, "not_float"), (2, "not_float")]


def _request(data: str) -> str:
    return f'{{"sensor_type": "iaq", "building_id": "B", "data": {data}}}'


def test_falsy_data_is_missing(spark):
    texts = [_request(d) for d in ("0", "false", '""', "null", "[]", "{}", "7")]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "request_id long, body string")
    ok = {r.request_id: r._data_truthy for r in decode_envelopes(rows).collect()}
    assert ok == {0: False, 1: False, 2: False, 3: False, 4: False, 5: False, 6: True}


def test_a_second_retry_keeps_what_the_first_wrote(spark, tmp_path):
    reading = '{"building_id": "B", "measurement_point_id": "%s", "recorded_at": "2026-03-01T00:00:00", "value": 1.0}'
    bodies = [f'{{"sensor_type": "{t}", "building_id": "B", "data": [{reading % t}]}}' for t in ("iaq", "test")]
    messages = spark.createDataFrame(
        [(n, f"h{n}", 1, "s", body) for n, body in enumerate(bodies)],
        "message_id long, receipt_handle string, receive_count int, sender_id string, body string",
    ).withColumns({"received_at": F.timestamp_seconds(F.lit(1_772_400_000)), "sent_at": F.timestamp_seconds(F.lit(1_772_400_000))})
    routes = lambda **named: spark.createDataFrame([(t, named.get(t), None) for t in ("iaq", "test")], "sensor_type string, table_name string, updated_at timestamp")
    store = TableStore(spark, str(tmp_path / "tables"))
    process_queue_batch(messages, load_routes(routes()), store, "first")
    assert drain(messages, routes(iaq="air"), store).collect()[0].rows_written == 1
    rounds = drain(messages, lambda n: routes(iaq="air", test="air"), store).collect()
    assert [(r.rows_written, r.remaining) for r in rounds] == [(1, 0), (0, 0)]
    assert sorted(r.measurement_point_id for r in store.read("air").collect()) == ["iaq", "test"]


def test_ids_by_position_keep_their_text(spark):
    readings = ['[7.0, 1e3 ,1.50,-0]', '["a [7.0, 1.0]",-0,NaN, 2026.0]', '[ "x\\"" , 7 , -0 , "2026-03-01" ]', '[7.0,"P",[1.0],"t"]', '[1.5,"P","1.5","t"]']
    body = '{"sensor_type": "iaq", "building_id": "b [1.0,2.0]", "data": [' + ",".join(readings) + "]}"
    rows = spark.createDataFrame([(1, "h", body), (2, "h", body + '"')], "message_id long, receipt_handle string, body string")
    found = apply_schema(rows).orderBy("pos").collect()
    assert [tuple(r)[3:] for r in found] == [("ok", "7.0", "1e3", "-0"), ("ok", "a [7.0, 1.0]", "-0", "2026.0"), ("ok", 'x"', "7", "2026-03-01"), *[("bad_record", None, None, None)] * 2]
    values = fit_readings(decode_envelopes(rows.where("message_id = 1"))).select(F.inline("_recs")).orderBy("pos").limit(3).collect()
    assert [str(r.m0) for r in values] == ["1.5", "nan", "-0.0"] and decode_envelopes(rows).where("parse_status = 'ok'").count() == 1


def test_ids_that_are_numbers_keep_their_text(spark):
    reading = '{"building_id": %s, "measurement_point_id":%s , "recorded_at": "2026-03-01", "value": 7.0}'
    texts = ["7", "7.0", "7.10", "1e3", "-0", "0.0", '"7.0"', '"a \\"building_id\\": 7.0, b"']
    bodies = [f'{{"sensor_type": "iaq", "building_id": {t}, "data": [{reading % (t, t)}]}}' for t in texts]
    rows = spark.createDataFrame([(n, "h", b) for n, b in enumerate(bodies)], "message_id long, receipt_handle string, body string")
    want = [json.loads(t) if t.startswith('"') else t for t in texts]
    found = apply_schema(rows).orderBy("message_id").collect()
    assert [(r.status, r.building_id, r.measurement_point_id) for r in found] == [("ok", w, w) for w in want]
    envelopes = decode_envelopes(rows).orderBy("message_id").collect()
    assert [r.building_id for r in envelopes] == want
    assert [r._bid_truthy for r in envelopes] == [True, True, True, True, False, False, True, True]
    assert [r.envelope_building_id for r in envelopes] == [None] * 6 + want[6:]
    assert {r.message_id for r in audit_records(decode_envelopes(rows)).where("violation = 'not_string'").collect()} == set(range(6))
