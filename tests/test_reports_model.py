"""Delivery-level reports against plain-Python computations with the brute-force model."""

import math
from collections import Counter, defaultdict
from datetime import timezone

import pytest

from brute_force import MEASURES, judge, judge_direct, loads
from meterflow.operators.outcomes import load_routes
from meterflow.plans import runs
from meterflow.sources import read_table


@pytest.fixture(scope="module")
def base(spark, odd_dir):
    messages = read_table(spark, odd_dir, "queue_messages")
    route_map = load_routes(read_table(spark, odd_dir, "sensor_routes"))
    rows = messages.collect()
    verdicts = [judge(r["body"], route_map) for r in rows]
    return odd_dir, rows, verdicts, route_map


def _utc(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo is None else ts.astimezone(timezone.utc).replace(tzinfo=None)


def test_isolate_failures(spark, base):
    data_dir, rows, verdicts, _ = base
    groups = defaultdict(lambda: [0, 0, 0])
    for r, (reason, st, fitted) in zip(rows, verdicts):
        if st not in MEASURES or reason in ("malformed_json", "not_an_object"):
            continue
        minute = int(r["received_at"].timestamp()) // 60 * 60
        g = groups[(minute, st)]
        g[0] += 1
        g[1] += reason in ("bad_record", "null_required", "missing_field", "table_unset")
        g[2] += len(fitted) if reason is None else 0
    want = {k: (d, b, "held" if b else "written", 0 if b else n) for k, (d, b, n) in groups.items()}
    got = {(int(r["batch_start"].timestamp()), r["sensor_type"]):
           (r["deliveries"], r["bad_deliveries"], r["status"], r["rows_written"])
           for r in runs.isolate_failures(spark, data_dir).collect()}
    assert got == want


def test_queue_vs_direct_and_routes(spark, base):
    data_dir, rows, verdicts, route_map = base
    pairs = defaultdict(lambda: [0, 0, 0])
    seen = Counter()
    for r, (reason, st, fitted) in zip(rows, verdicts):
        d_reason, _, _, d_rows = judge_direct(r["body"], None, route_map)
        p = pairs[(reason or "accepted", d_reason or "accepted")]
        p[0] += 1
        p[1] += len(fitted) if reason is None else 0
        p[2] += d_rows
        try:
            env = loads(r["body"])
        except ValueError:
            continue
        if isinstance(env, dict) and isinstance(env.get("sensor_type"), str):
            seen[env["sensor_type"]] += 1
    got = {(r["queue_outcome"], r["direct_outcome"]): [r["deliveries"], r["rows_queue"], r["rows_direct"]]
           for r in runs.queue_vs_direct_outcomes(spark, data_dir).collect()}
    assert got == dict(pairs)
    routes = {r["sensor_type"]: (r["route_status"], r["table_name"], r["deliveries"])
              for r in runs.route_to_table(spark, data_dir).collect()}
    want = {}
    for st, n in seen.items():
        status = "unknown_sensor_type" if st not in MEASURES else ("routed" if route_map.get(st) else "table_unset")
        want[st] = (status, route_map.get(st) if status == "routed" else None, n)
    assert routes == want


def test_building_id_mismatch(spark, base):
    data_dir, rows, verdicts, _ = base
    want = Counter()
    for r, (reason, st, fitted) in zip(rows, verdicts):
        if reason not in (None, "table_unset"):
            continue
        env = loads(r["body"])
        bid = env.get("building_id")
        if not isinstance(bid, str):
            continue
        ids = [f[1] for f in fitted]
        if any(i != bid for i in ids):
            want[(r["message_id"], r["receipt_handle"], bid, tuple(sorted({i for i in ids if i is not None})))] += 1
    got = Counter((r[0], r[1], r[2], tuple(r[3])) for r in runs.building_id_mismatch(spark, data_dir).collect())
    assert got == want


def test_sender_volume_and_reject_summary(spark, base):
    data_dir, rows, verdicts, _ = base
    vol = defaultdict(lambda: [0, set(), 0, 0])
    summary = defaultdict(lambda: [0, set(), None, None])
    for r, (reason, st, _) in zip(rows, verdicts):
        day = _utc(r["received_at"]).date() if r["received_at"].tzinfo else r["received_at"].date()
        v = vol[(r["sender_id"], day)]
        v[0] += 1
        v[1].add(r["message_id"])
        v[2] += len(r["body"].encode("utf-8"))
        v[3] += reason is not None
        if reason is not None:
            cat = "INPUT" if reason == "malformed_json" else "USAGE" if reason == "missing_field" else "UNEXPECTED"
            s = summary[(reason, cat, st)]
            s[0] += 1
            s[1].add(r["message_id"])
            t = r["received_at"]
            s[2] = t if s[2] is None or t < s[2] else s[2]
            s[3] = t if s[3] is None or t > s[3] else s[3]
    got_v = {(r["sender_id"], r["day"]): (r["deliveries"], r["messages"], r["body_bytes"], r["rejected"])
             for r in runs.sender_volume(spark, data_dir).collect()}
    assert got_v == {k: (a, len(b), c, d) for k, (a, b, c, d) in vol.items()}
    got_s = {(r["reason"], r["category"], r["sensor_type"]):
             (r["deliveries"], r["messages"], r["first_received_at"], r["last_received_at"])
             for r in runs.reject_summary(spark, data_dir).collect()}
    assert got_s == {k: (a, len(b), c, d) for k, (a, b, c, d) in summary.items()}


def test_ack_latency_nearest_rank(spark, base):
    data_dir, rows, _, _ = base
    received = {r["receipt_handle"]: r["received_at"] for r in rows}
    lat = defaultdict(list)
    for a in read_table(spark, data_dir, "ack_log").collect():
        if a["receipt_handle"] in received:
            micros = round((a["acked_at"] - received[a["receipt_handle"]]).total_seconds() * 1e6)
            lat[a["worker"]].append(micros / 1e6)
    got = {r["worker"]: r for r in runs.ack_latency(spark, data_dir).collect()}
    assert set(got) == set(lat)
    for w, vals in lat.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            assert got[w][col] == pytest.approx(vals[max(1, math.ceil(q * n)) - 1], abs=1e-6)
        assert got[w]["attempts"] == n and got[w]["max_latency"] == pytest.approx(vals[-1], abs=1e-6)
