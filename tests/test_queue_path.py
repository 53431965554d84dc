"""The queue path against a brute-force Python model, delivery by delivery."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from brute_force import MEASURES, judge, parse_time, same_float
from meterflow.operators.outcomes import as_table, load_routes, queue_outcomes, reading_rows
from meterflow.sources import read_table


def _expected(spark, data_dir):
    messages = read_table(spark, data_dir, "queue_messages").select("message_id", "receipt_handle", "body").collect()
    routes = load_routes(read_table(spark, data_dir, "sensor_routes"))
    return [(m["message_id"], m["receipt_handle"], *judge(m["body"], routes)) for m in messages], routes


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_reasons_match_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected, _ = _expected(spark, data_dir)
    out = queue_outcomes(read_table(spark, data_dir, "queue_messages"), read_table(spark, data_dir, "sensor_routes"))
    got = Counter((r["message_id"], r["receipt_handle"], r["reason"], r["sensor_type"])
                  for r in out.select("message_id", "receipt_handle", "reason", "sensor_type").collect())
    want = Counter((m, h, reason, st) for m, h, reason, st, _ in expected)
    assert got == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_typed_rows_match_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected, _ = _expected(spark, data_dir)
    messages = read_table(spark, data_dir, "queue_messages")
    from meterflow.operators.outcomes import assess_messages

    rows = reading_rows(assess_messages(messages))
    for sensor_type, measures in MEASURES.items():
        got = as_table(rows, sensor_type).collect()
        want = [
            (b, p, ms, parse_time(t))
            for _, _, reason, st, fitted in expected
            if st == sensor_type and reason in (None, "table_unset")
            for _, b, p, t, ms in fitted
        ]
        assert len(got) == len(want), sensor_type
        def key(x):
            return (x[0], x[1], str(x[3]), str(x[2]))

        got_t = sorted(((r["building_id"], r["measurement_point_id"], [r[m] for m in measures],
                         r["recorded_at"]) for r in got), key=key)
        want_t = sorted(want, key=key)
        for g, w in zip(got_t, want_t):
            assert g[0] == w[0] and g[1] == w[1]
            assert all(same_float(a, b) for a, b in zip(g[2], w[2]))
            assert (g[3] is None) == (w[3] is None)
            if w[3] is not None:
                assert g[3].timestamp() == pytest.approx(w[3].timestamp(), abs=1e-6)


def test_every_delivery_acknowledged_or_rejected(spark, small_dir):
    out = queue_outcomes(read_table(spark, small_dir, "queue_messages"), read_table(spark, small_dir, "sensor_routes"))
    n = read_table(spark, small_dir, "queue_messages").count()
    assert out.count() == n
    assert out.where(F.col("reason").isNull() == F.col("category").isNotNull()).count() == 0
