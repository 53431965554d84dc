"""The direct path against the brute-force model, request by request."""

import pytest

from brute_force import judge_direct
from meterflow.operators.outcomes import load_routes
from meterflow.plans.jobs import judge_requests
from meterflow.sources import read_table


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_direct_outcomes_match_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    requests = read_table(spark, data_dir, "api_requests")
    routes = read_table(spark, data_dir, "sensor_routes")
    route_map = load_routes(routes)
    want = {}
    for r in requests.collect():
        ctx = r["context"].asDict() if r["context"] is not None else None
        want[r["request_id"]] = judge_direct(r["context_text"], ctx, route_map)
    got = {
        r["request_id"]: (r["reason"], r["sensor_type"], r["building_id"], r["rows_written"])
        for r in judge_requests(requests, routes).collect()
    }
    assert got == want
