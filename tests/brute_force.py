"""A plain-Python model of the queue path, used only to check the Spark jobs.

It judges one delivery at a time with the standard ``json`` module, which
accepts bare NaN and keeps the last of a repeated key, and follows the same
written rules as the library.  It is deliberately naive and slow.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

MEASURES = {
    "gems": ["wire", "total_a", "total_w", "total_pf", "r_v", "r_a", "r_w", "r_pf", "s_v", "s_a",
             "s_w", "s_pf", "t_v", "t_a", "t_w", "t_pf", "kwh_sum", "kwh_export_sum"],
    "iaq": ["value"],
    "heat": ["instant_flow", "instant_heat", "supply_temperature", "return_temperature",
             "cumulative_flow", "cumulative_heat"],
    "gas": ["cumulative_flow", "instant_flow", "pressure", "temp"],
    "test": ["value"],
}

_MISSING = object()
_ISO = re.compile(
    r"(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?)?)?\Z", re.ASCII
)


def _reject_constant(name):
    if name == "NaN":
        return float("nan")
    raise ValueError(name)


def loads(text):
    return json.loads(text, parse_constant=_reject_constant)


def parse_time(text):
    m = _ISO.match(text.strip(" \t\n\v\f\r"))
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = datetime(int(y), int(mo or 1), int(d or 1), int(h or 0), int(mi or 0), int(s or 0), tzinfo=timezone.utc)
    except ValueError:
        return None
    micros = int((frac or "")[:6].ljust(6, "0")) if frac else 0
    offset = 0
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh >= 24 or mm >= 60:
            return None
        offset = sign * (hh * 3600 + mm * 60)
    return base + timedelta(microseconds=micros) - timedelta(seconds=offset)


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _text(v):
    if isinstance(v, str):
        return v, False
    if _is_number(v):
        return (str(v) if not isinstance(v, float) or not v.is_integer() else repr(v)), False
    if isinstance(v, (bool, dict, list)):
        return None, True
    return None, False


def fit(element, sensor_type):
    """(status, building_id, point, time_text, measures) of one reading element."""
    fields = ["building_id", "measurement_point_id", *MEASURES[sensor_type], "recorded_at"]
    if isinstance(element, dict):
        values = [element.get(f, _MISSING) for f in fields]
    elif isinstance(element, list):
        if len(element) != len(fields):
            return ("bad_record", None, None, None, None)
        values = list(element)
    else:
        return ("bad_record", None, None, None, None)
    values = [None if v is _MISSING else v for v in values]
    b, b_bad = _text(values[0])
    p, p_bad = _text(values[1])
    t, t_bad = _text(values[-1])
    measures = []
    bad = b_bad or p_bad or t_bad
    for v in values[2:-1]:
        if v is None:
            measures.append(None)
        elif _is_number(v):
            measures.append(float(v))
        else:
            bad = True
    if bad:
        return ("bad_record", None, None, None, None)
    return ("ok", b, p, t, measures)


def judge(body, routes):
    """(reason, sensor_type, readings) of one delivery in queue mode."""
    try:
        env = loads(body)
    except ValueError:
        return "malformed_json", None, []
    if not isinstance(env, dict):
        return "not_an_object", None, []
    st_raw = env.get("sensor_type", _MISSING)
    st = st_raw if isinstance(st_raw, str) else None
    data = env.get("data", _MISSING)
    if st_raw is _MISSING or st_raw is None or st_raw == "" or data is _MISSING or data is None or data == {}:
        return "missing_field", st, []
    if st not in MEASURES:
        return "unknown_sensor_type", st, []
    elements = data if isinstance(data, list) else [data]
    fitted = [fit(e, st) for e in elements]
    if any(f[0] == "bad_record" for f in fitted):
        return "bad_record", st, []
    if any(f[1] is None or f[2] is None or f[3] is None for f in fitted):
        return "null_required", st, []
    if not routes.get(st):
        return "table_unset", st, fitted
    return None, st, fitted


def same_float(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def judge_direct(context_text, context, routes):
    """(reason, sensor_type, building_id, rows) of one direct-path request."""
    if context_text is not None:
        try:
            env = loads(context_text)
        except ValueError:
            return "malformed_json", None, None, 0
        if not isinstance(env, dict):
            return "not_an_object", None, None, 0
        st, bid, data = env.get("sensor_type"), env.get("building_id"), env.get("data")
    elif context is not None:
        st, bid, raw = context["sensor_type"], context["building_id"], context["data"]
        data = None
        if raw is not None:
            try:
                data = loads(raw)
            except ValueError:
                return "malformed_json", st, bid, 0
    else:
        return "not_an_envelope", None, None, 0
    st_out = st if isinstance(st, str) else None
    bid_out = bid if isinstance(bid, str) else None
    if not (st and bid and data):
        return "missing_field", st_out, bid_out, 0
    if st not in MEASURES:
        return "unknown_sensor_type", st_out, bid_out, 0
    elements = data if isinstance(data, list) else [data]
    fitted = [fit(e, st) for e in elements]
    if any(f[0] == "bad_record" for f in fitted):
        return "bad_record", st_out, bid_out, 0
    if any(f[1] is None or f[2] is None or f[3] is None for f in fitted):
        return "null_required", st_out, bid_out, 0
    if not routes.get(st):
        return "table_unset", st_out, bid_out, 0
    return None, st_out, bid_out, len(fitted)


def judge_line(line, sensor_type, routes):
    """Outcome of one backfill line: None when blank, 'error' for an unknown type,
    else (reason or None) for the one reading it holds."""
    text = line[1:] if line.startswith("\ufeff") else line
    text = text.strip(" \t\r\n")
    if sensor_type not in MEASURES:
        return "error"
    if text == "":
        return None
    try:
        value = loads(text)
    except ValueError:
        return "malformed_json"
    status, b, p, t, _ = fit(value, sensor_type)
    if status == "bad_record":
        return "bad_record"
    if b is None or p is None or t is None:
        return "null_required"
    if not routes.get(sensor_type):
        return "table_unset"
    return "written"
