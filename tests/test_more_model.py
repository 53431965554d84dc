"""More queries against plain-Python computations with the brute-force model."""

import json
import math
from collections import Counter, defaultdict

import pytest

from brute_force import MEASURES, _MISSING, judge, loads, parse_time
from meterflow.operators.outcomes import load_routes
from meterflow.plans import runs
from meterflow.sources import read_table


@pytest.fixture(scope="module")
def base(spark, odd_dir):
    rows = read_table(spark, odd_dir, "queue_messages").collect()
    route_map = load_routes(read_table(spark, odd_dir, "sensor_routes"))
    return odd_dir, rows, [judge(r["body"], route_map) for r in rows]


def _accepted(rows, verdicts):
    for r, (reason, st, fitted) in zip(rows, verdicts):
        if reason in (None, "table_unset"):
            for pos, (_, b, p, t, ms) in enumerate(fitted):
                yield r, st, pos, b, p, t, ms


def test_null_rates_and_sentinels(spark, base):
    data_dir, rows, verdicts = base
    rates = defaultdict(lambda: [0, 0, 0])
    sentinels = defaultdict(lambda: [0, set()])
    for _, st, _, _, p, _, ms in _accepted(rows, verdicts):
        for col, v in zip(MEASURES[st], ms):
            rr = rates[(st, col)]
            rr[0] += 1
            rr[1] += v is None
            rr[2] += v is not None and math.isnan(v)
            kind = "sentinel" if v == -9999 else "nan" if v is not None and math.isnan(v) else None
            if kind:
                sentinels[(st, col, kind)][0] += 1
                sentinels[(st, col, kind)][1].add(p)
    got = {(r["sensor_type"], r["column"]): (r["rows"], r["nulls"], r["nans"], r["null_share"])
           for r in runs.measure_null_rates(spark, data_dir).collect()}
    assert got == {k: (a, b, c, b / a) for k, (a, b, c) in rates.items()}
    got_s = {(r["sensor_type"], r["column"], r["kind"]): (r["readings"], r["points"])
             for r in runs.out_of_range_sentinels(spark, data_dir).collect()}
    assert got_s == {k: (a, len(b)) for k, (a, b) in sentinels.items()}


def test_late_rows(spark, base):
    data_dir, rows, verdicts = base
    want = Counter()
    for r, st, pos, b, p, t, _ in _accepted(rows, verdicts):
        ts = parse_time(t)
        if ts is not None and (r["received_at"].timestamp() - ts.timestamp()) > 3600:
            want[(r["message_id"], r["receipt_handle"], pos, st, b, p, ts.timestamp())] += 1
    got = Counter((r["message_id"], r["receipt_handle"], r["pos"], r["sensor_type"], r["building_id"],
                   r["measurement_point_id"], r["recorded_at"].timestamp())
                  for r in runs.late_rows_side_output(spark, data_dir).collect())
    assert got == want


def test_heavy_senders(spark, base):
    data_dir, rows, _ = base
    counts = Counter(r["sender_id"] for r in rows)
    n = len(rows)
    got = {r["sender_id"]: r["est_deliveries"] for r in runs.heavy_senders(spark, data_dir).collect()}
    assert got == {s: c for s, c in counts.items() if c >= 0.01 * n}


def test_accept_envelopes_columns(spark, data_root):
    data_dir = f"{data_root}/odd"
    want = {}
    for r in read_table(spark, data_dir, "api_requests").collect():
        rid = r["request_id"]
        if r["context_text"] is not None:
            try:
                env = loads(r["context_text"])
            except ValueError:
                want[rid] = ("text", "malformed_json", None, None, None, None)
                continue
            if not isinstance(env, dict):
                want[rid] = ("text", "not_an_object", None, None, None, None)
                continue
            st, bid, data = env.get("sensor_type"), env.get("building_id", _MISSING), env.get("data", _MISSING)
            bid_text = bid if isinstance(bid, str) else (
                json.dumps(bid) if isinstance(bid, (int, float)) and not isinstance(bid, bool) else None)
            form = "text"
        elif r["context"] is not None:
            st, bid_text, raw = r["context"]["sensor_type"], r["context"]["building_id"], r["context"]["data"]
            form = "object"
            if raw is None:
                data = _MISSING
            else:
                try:
                    data = loads(raw)
                except ValueError:
                    data = "malformed"
        else:
            want[rid] = ("none", "not_an_envelope", None, None, None, None)
            continue
        kind = ("absent" if data is _MISSING else "malformed" if data == "malformed" and form == "object"
                else "null" if data is None else "array" if isinstance(data, list)
                else "object" if isinstance(data, dict) else "other")
        items = len(data) if isinstance(data, list) else 1 if isinstance(data, dict) else None
        want[rid] = (form, "ok", st if isinstance(st, str) else None, bid_text, kind, items)
    got = {r["request_id"]: (r["form"], r["parse_status"], r["sensor_type"], r["building_id"], r["data_kind"],
                             r["data_items"]) for r in runs.accept_envelopes(spark, data_dir).collect()}
    assert got == want


def test_reject_alert_top_reason_and_count_appended(spark, small_dir):
    rows = read_table(spark, small_dir, "queue_messages").collect()
    route_map = load_routes(read_table(spark, small_dir, "sensor_routes"))
    per = defaultdict(lambda: [0, Counter()])
    acked = defaultdict(lambda: [0, 0])
    for r in rows:
        reason, st, fitted = judge(r["body"], route_map)
        hour = int(r["received_at"].timestamp()) // 3600 * 3600
        p = per[(r["sender_id"], hour)]
        p[0] += 1
        if reason is not None:
            p[1][reason] += 1
        else:
            acked[st][0] += 1
            acked[st][1] += len(fitted)
    want = {}
    for k, (n, reasons) in per.items():
        rejected = sum(reasons.values())
        if rejected >= 3:
            top = sorted(reasons.items(), key=lambda x: (-x[1], x[0]))[0][0]
            want[k] = (rejected, n, top)
    got = {(r["sender_id"], int(r["hour"].timestamp())): (r["rejected"], r["deliveries"], r["top_reason"])
           for r in runs.stream_reject_alerts(spark, small_dir).collect()}
    assert got == want
    got_c = {r["sensor_type"]: (r["table_name"], r["deliveries"], r["rows"])
             for r in runs.count_appended(spark, small_dir).collect()}
    assert got_c == {t: (route_map[t], d, n) for t, (d, n) in acked.items()}


def test_size_quantiles_within_rank_band(spark, base):
    data_dir, rows, _ = base
    sizes = defaultdict(list)
    for r in rows:
        try:
            env = loads(r["body"])
        except ValueError:
            env = None
        st = env.get("sensor_type") if isinstance(env, dict) else None
        sizes[st if isinstance(st, str) else None].append(len(r["body"].encode("utf-8")))
    got = {r["sensor_type"]: r for r in runs.approx_message_size_quantiles(spark, data_dir).collect()}
    assert set(got) == set(sizes)
    for st, vals in sizes.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[st][col]]
            assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks), (st, col)
