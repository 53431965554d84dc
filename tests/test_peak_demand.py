"""Quarter-hour demand against a plain Python version that walks over every quarter-hour."""

import collections
import math
from datetime import datetime, timedelta

import pytest

from meterflow.operators.outcomes import typed_readings
from meterflow.plans import runs
from meterflow.sources import read_table

QUARTER = 900 * 10**6


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_demand_equals_walk_over_quarter_hours(spark, request, which):
    folder = request.getfixturevalue(which)
    zero, series = datetime(1970, 1, 1), collections.defaultdict(dict)
    rows = typed_readings(read_table(spark, folder, "queue_messages"), "gems").selectExpr("building_id", "measurement_point_id", "unix_micros(recorded_at)", "kwh_sum")
    for building, point, at, value in rows.collect():
        if at is not None and value is not None and not math.isnan(value) and value != -9999:
            series[building, point][at] = max(value, series[building, point].get(at, value))
    demand = collections.defaultdict(float)
    for (building, _), values in series.items():
        covered, kwh = collections.Counter(), collections.Counter()
        times = sorted(values)
        for a, b in zip(times, times[1:]):
            if b - a <= 96 * QUARTER and values[b] >= values[a]:
                for quarter in range(a // QUARTER, (b - 1) // QUARTER + 1):
                    part = min(b, (quarter + 1) * QUARTER) - max(a, quarter * QUARTER)
                    covered[quarter] += part
                    kwh[quarter] += (values[b] - values[a]) * part / (b - a)
        for quarter, size in covered.items():
            if size == QUARTER:
                demand[building, quarter] += 4 * kwh[quarter]
    months = collections.defaultdict(dict)
    for (building, quarter), kw in demand.items():
        at = zero + timedelta(seconds=900 * quarter)
        months[building, at.date().replace(day=1)][quarter] = kw
    found = {(r.building_id, r.month): r for r in runs.monthly_peak_demand(spark, folder).selectExpr("*", "unix_seconds(peak_start) AS peak_s").collect()}
    assert set(found) == set(months) and found
    for key, own in months.items():
        r = found[key]
        assert r.quarters == len(own) and r.mean_kw == pytest.approx(sum(own.values()) / len(own)) and r.peak_kw == pytest.approx(max(own.values()))
        assert own[r.peak_s // 900] == pytest.approx(r.peak_kw)
