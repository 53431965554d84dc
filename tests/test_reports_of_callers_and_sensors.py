"""Outcomes per calling service, and health labels of made-up sensors."""

from collections import Counter
from datetime import datetime, timedelta

from meterflow.operators.modeling import classify_sensor_faults
from meterflow.plans import runs
from meterflow.schemas import MAX_MEASURES
from meterflow.sources import read_table


def test_caller_outcomes_add_up_to_the_requests(spark, small_dir):
    callers = {r.request_id: r.caller for r in read_table(spark, small_dir, "api_requests").collect()}
    want, written = Counter(), Counter()
    for r in runs.ingest_envelopes(spark, small_dir).collect():
        want[callers[r.request_id], r.status, r.reason] += 1
        written[callers[r.request_id], r.status, r.reason] += r.rows_written
    found = runs.api_caller_outcomes(spark, small_dir).collect()
    assert {(r.caller, r.status, r.reason): (r.requests, r.rows_written) for r in found} == {key: (n, written[key]) for key, n in want.items()}


def test_sensors_get_the_label_of_their_fault(spark):
    start = datetime(2026, 3, 2)
    values = {
        "healthy": [400 + k % 3 for k in range(40)], "frozen": [400] * 40, "drifting": [100 + 10 * k for k in range(40)],
        "noisy": [200 if k % 8 in (3, 4) else 1 for k in range(40)], "clock-broken": [400 + k % 3 for k in range(40)],
    }
    rows = []
    for point, series in values.items():
        for k, value in enumerate(series):
            at = start + timedelta(hours=k)
            rows.append(("iaq", "B", point, datetime(2000, 1, 1) if point == "clock-broken" and k % 2 else at, at, float(value)))
    rows = spark.createDataFrame(rows, "sensor_type string, building_id string, measurement_point_id string, recorded_at timestamp, sent_at timestamp, m0 double")
    rows = rows.selectExpr("*", *(f"CAST(NULL AS DOUBLE) AS m{k}" for k in range(1, MAX_MEASURES)))
    assert {r.measurement_point_id: r.classification for r in classify_sensor_faults(rows).collect()} == {point: point for point in values}
