"""JSON-lines backfill against the brute-force model, line by line and per file."""

from collections import Counter, defaultdict

import pytest

from brute_force import judge_line
from meterflow.operators.outcomes import load_routes
from meterflow.plans.jobs import backfill_file_summary, ingest_records
from meterflow.sources import read_table


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_lines_match_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = read_table(spark, data_dir, "record_lines")
    routes = read_table(spark, data_dir, "sensor_routes")
    route_map = load_routes(routes)
    rows = lines.collect()
    for sensor_type in ("gems", "iaq", "heat", "gas", "test"):
        want = {}
        for r in rows:
            if r["sensor_type"] != sensor_type:
                continue
            outcome = judge_line(r["line"], sensor_type, route_map)
            if outcome is not None:
                want[r["line_id"]] = ("written", None) if outcome == "written" else ("rejected", outcome)
        got = {r["line_id"]: (r["status"], r["reason"])
               for r in ingest_records(lines, routes, None, sensor_type).collect()}
        assert got == want, sensor_type

    per_file = defaultdict(Counter)
    loads_ = defaultdict(Counter)
    for r in rows:
        outcome = judge_line(r["line"], r["sensor_type"], route_map)
        key = "error" if outcome == "error" else ("written" if outcome == "written" else "rejected")
        f = per_file[r["file_path"]]
        f["lines"] += 1
        text = r["line"].lstrip("\ufeff").strip(" \t\r\n")
        f["blank"] += text == ""
        if outcome is not None:
            f[key] += 1
        loads_[r["file_path"]][r["line_no"]] += 1
    got = {r["file_path"]: r for r in backfill_file_summary(lines, routes).collect()}
    assert set(got) == set(per_file)
    for path, c in per_file.items():
        g = got[path]
        assert (g["lines"], g["blank"], g["written"], g["rejected"], g["error"]) == (
            c["lines"], c["blank"], c["written"], c["rejected"], c["error"]), path
        assert g["loads"] == max(loads_[path].values())
