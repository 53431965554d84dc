"""Results do not depend on the session time zone."""

import math

import pytest

from meterflow.plans import runs

QUERIES = ["gems_hourly_energy", "iaq_exceedances", "heat_delta_t", "late_readings", "isolate_failures",
           "gems_readings", "clock_skew_readings", "time_format_profile"]


def _value(v):
    if hasattr(v, "timestamp"):
        return v.timestamp()
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _collect(spark, name, data_dir):
    rows = getattr(runs, name)(spark, data_dir).collect()
    return sorted((tuple(_value(v) for v in r) for r in rows), key=lambda r: tuple(str(x) for x in r))


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_in_any_session_zone(spark, small_dir, name):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _collect(spark, name, small_dir)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = _collect(spark, name, small_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == tokyo
