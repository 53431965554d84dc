"""Envelope-level queries against plain-Python computations over the same bodies."""

import json
from collections import Counter, defaultdict

import pytest

from brute_force import MEASURES, _MISSING, _is_number, fit, loads
from meterflow.operators import envelopes as env
from meterflow.operators import profiles, readings
from meterflow.sources import read_table

KNOWN = set(MEASURES)


def _decode(body):
    try:
        value = loads(body)
    except ValueError:
        return "malformed_json", None
    if not isinstance(value, dict):
        return "not_an_object", None
    return "ok", value


def _kind(v):
    if v is _MISSING:
        return "absent"
    if v is None:
        return "null"
    if isinstance(v, list):
        return "array"
    if isinstance(v, dict):
        return "object"
    return "other"


def _elements(e):
    """(sensor_type, elements) of a delivery kept for flattening, else None."""
    st = e.get("sensor_type")
    data = e.get("data", _MISSING)
    if st not in KNOWN or not isinstance(st, str) or data is _MISSING or data is None or data == {}:
        return None
    return st, (data if isinstance(data, list) else [data])


def _record_kind(x):
    return "object" if isinstance(x, dict) else "array" if isinstance(x, list) else "null" if x is None else "scalar"


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data(spark, request):
    data_dir = request.getfixturevalue(request.param)
    messages = read_table(spark, data_dir, "queue_messages")
    rows = [(r["message_id"], r["receipt_handle"], r["body"]) for r in messages.collect()]
    return messages, rows


def test_parse_envelope(data):
    messages, rows = data
    want = Counter()
    for mid, h, body in rows:
        status, e = _decode(body)
        if status != "ok":
            want[(mid, h, status, None, None, None, None)] += 1
            continue
        st = e.get("sensor_type")
        bid = e.get("building_id", _MISSING)
        bid_text = bid if isinstance(bid, str) else (json.dumps(bid) if _is_number(bid) else None)
        d = e.get("data", _MISSING)
        items = len(d) if isinstance(d, list) else 1 if isinstance(d, dict) else None
        want[(mid, h, "ok", st if isinstance(st, str) else None, bid_text, _kind(d), items)] += 1
    got = Counter(tuple(r) for r in env.parse_envelope(messages).collect())
    assert got == want


def test_require_envelope_fields(data):
    messages, rows = data
    want = Counter()
    for mid, h, body in rows:
        status, e = _decode(body)
        if status != "ok":
            continue
        missing = [f for f in ("sensor_type", "building_id", "data") if not e.get(f)]
        want[(mid, h, not missing, tuple(missing))] += 1
    got = Counter((r["message_id"], r["receipt_handle"], r["ok"], tuple(r["missing"]))
                  for r in env.require_envelope_fields(messages).collect())
    assert got == want


def test_flatten_split_merge_and_profiles(data):
    messages, rows = data
    flat, split, merged = Counter(), defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0, set()])
    positional, extra = Counter(), Counter()
    for mid, h, body in rows:
        status, e = _decode(body)
        if status != "ok":
            continue
        st = e.get("sensor_type")
        if isinstance(st, str) and st in KNOWN:
            d = e.get("data", _MISSING)
            split[st][0] += 1
            split[st][1] += len(d) if isinstance(d, list) else 1 if isinstance(d, dict) else 0
        kept = _elements(e)
        if kept is None:
            continue
        st, elements = kept
        for pos, x in enumerate(elements):
            flat[(mid, h, st, pos, _record_kind(x))] += 1
            merged[st][0] += 1
            merged[st][1] += pos == 0
            merged[st][2].add(json.dumps(x, sort_keys=True))
            if isinstance(x, list):
                positional[(st, len(x))] += 1
            if isinstance(x, dict):
                allowed = {"building_id", "measurement_point_id", "recorded_at", *MEASURES[st]}
                for k in x:
                    if k not in allowed:
                        extra[(st, k)] += 1
    assert Counter(tuple(r) for r in env.flatten_payload(messages).collect()) == flat
    assert {r["sensor_type"]: [r["deliveries"], r["readings"]] for r in env.split_by_sensor_type(messages).collect()} == dict(split)
    got_m = {r["sensor_type"]: (r["readings"], r["messages"], r["distinct_readings"])
             for r in env.merge_payloads(messages).collect()}
    assert got_m == {k: (v[0], v[1], len(v[2])) for k, v in merged.items()}
    decoded = env.decode_envelopes(messages)
    got_p = {(r["sensor_type"], r["length"]): r["elements"] for r in profiles.positional_records(decoded).collect()}
    assert got_p == dict(positional)
    got_x = {(r["sensor_type"], r["key_name"]): r["readings"] for r in profiles.extra_keys_profile(decoded).collect()}
    assert got_x == dict(extra)


def test_apply_schema_and_enforce_required(data):
    messages, rows = data
    applied, enforced = Counter(), Counter()
    for mid, h, body in rows:
        status, e = _decode(body)
        if status != "ok":
            continue
        kept = _elements(e)
        if kept is None:
            continue
        st, elements = kept
        fitted = [fit(x, st) for x in elements]
        violating = []
        for pos, (s, b, p, t, _) in enumerate(fitted):
            applied[(mid, h, pos, s, b, p, t)] += 1
            if s == "ok" and (b is None or p is None or t is None):
                violating.append(pos)
        if any(f[0] == "ok" for f in fitted):
            enforced[(mid, h, len(violating), min(violating) if violating else None, not violating)] += 1
    assert Counter(tuple(r) for r in readings.apply_schema(messages).collect()) == applied
    assert Counter(tuple(r) for r in readings.enforce_required(messages).collect()) == enforced


def test_message_size_profile(data):
    messages, rows = data
    want = defaultdict(lambda: [0, 0, 0, None])
    for mid, h, body in rows:
        status, e = _decode(body)
        st = e.get("sensor_type") if status == "ok" else None
        st = st if isinstance(st, str) else None
        d = e.get("data", _MISSING) if status == "ok" else _MISSING
        items = len(d) if isinstance(d, list) else 1 if isinstance(d, dict) else None
        w = want[st]
        size = len(body.encode("utf-8"))
        w[0] += 1
        w[1] += size
        w[2] = max(w[2], size)
        if items is not None:
            w[3] = items if w[3] is None else max(w[3], items)
    got = {r["sensor_type"]: [r["deliveries"], r["body_bytes"], r["max_body_bytes"], r["max_items"]]
           for r in profiles.message_size_profile(env.decode_envelopes(messages)).collect()}
    assert got == {k: v for k, v in want.items()}


def test_audit_records(data):
    messages, rows = data
    want = Counter()
    for mid, h, body in rows:
        status, e = _decode(body)
        if status != "ok":
            continue
        kept = _elements(e)
        if kept is None or kept[0] == "test":
            continue
        st, elements = kept
        for pos, x in enumerate(elements):
            if not isinstance(x, dict):
                want[(mid, h, pos, "*", "not_object")] += 1
                continue
            for f in ["building_id", "measurement_point_id", *MEASURES[st], "recorded_at"]:
                if f not in x:
                    want[(mid, h, pos, f, "missing_key")] += 1
                elif f in MEASURES[st]:
                    v = x[f]
                    ok = v is None or isinstance(v, (int, float))
                    if isinstance(v, str):
                        try:
                            float(v)
                            ok = True
                        except ValueError:
                            ok = False
                    if not ok:
                        want[(mid, h, pos, f, "not_float")] += 1
                elif not isinstance(x[f], str):
                    want[(mid, h, pos, f, "not_string")] += 1
    got = Counter(tuple(r) for r in profiles.audit_records(env.decode_envelopes(messages)).collect())
    assert got == want
