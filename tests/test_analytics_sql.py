"""Reading analytics against their reference SQL, run by DuckDB on the typed readings."""

import math
from datetime import datetime, timezone

import duckdb
import pytest

from meterflow.operators import metrics
from meterflow.operators.outcomes import accepted_readings, as_table
from meterflow.schemas import KNOWN_TYPES
from meterflow.sources import read_table

CASES = [
    ("gems_phase_balance", metrics.gems_phase_balance, metrics.GEMS_PHASE_BALANCE_SQL),
    ("gems_power_consistency", metrics.gems_power_consistency, metrics.GEMS_POWER_CONSISTENCY_SQL),
    ("heat_delta_t", metrics.heat_delta_t, metrics.HEAT_DELTA_T_SQL),
    ("iaq_hourly_stats", metrics.iaq_hourly_stats, metrics.IAQ_HOURLY_STATS_SQL),
    ("iaq_exceedances", metrics.iaq_exceedances, metrics.IAQ_EXCEEDANCES_SQL),
    ("late_readings", metrics.late_readings, metrics.LATE_READINGS_SQL),
    ("clock_skew_readings", metrics.clock_skew_readings, metrics.CLOCK_SKEW_READINGS_SQL),
    ("unparseable_times", metrics.unparseable_times, metrics.UNPARSEABLE_TIMES_SQL),
    ("point_activity_daily", metrics.point_activity_daily, metrics.POINT_ACTIVITY_DAILY_SQL),
    ("building_daily_summary", metrics.building_daily_summary, metrics.BUILDING_DAILY_SUMMARY_SQL),
    ("reading_gaps", metrics.reading_gaps, metrics.READING_GAPS_SQL),
    ("gems_hourly_energy", metrics.gems_hourly_energy, metrics.GEMS_HOURLY_ENERGY_SQL),
    ("heat_daily_energy", metrics.heat_daily_energy, metrics.HEAT_DAILY_ENERGY_SQL),
    ("duplicate_readings", metrics.duplicate_readings, metrics.DUPLICATE_READINGS_SQL),
    ("gas_daily_consumption", metrics.gas_daily_consumption, metrics.GAS_DAILY_CONSUMPTION_SQL),
    ("time_format_profile", metrics.time_format_profile, metrics.TIME_FORMAT_PROFILE_SQL),
    ("hourly_counter_interpolation", metrics.hourly_counter_interpolation,
     metrics.HOURLY_COUNTER_INTERPOLATION_SQL),
    ("merge_gems_readings", lambda r: metrics.merge_gems_readings(r).drop("sent_at", "receipt_handle", "pos"),
     metrics.MERGE_GEMS_READINGS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def typed(spark, data_root, tmp_path_factory, request):
    rows = accepted_readings(read_table(spark, f"{data_root}/{request.param}", "queue_messages")).cache()
    out = tmp_path_factory.mktemp(f"typed-{request.param}")
    rows.drop("pos").write.parquet(str(out / "readings"))
    for t in KNOWN_TYPES:
        as_table(rows, t, "sensor_type").write.parquet(str(out / t))
    as_table(rows, "gems", "sent_at", "receipt_handle", "pos").write.parquet(str(out / "gems_keyed"))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("readings", "gems_keyed", *KNOWN_TYPES):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{out / name}/*.parquet')")
    yield rows, con
    rows.unpersist()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    return v.isoformat() if hasattr(v, "isoformat") else v


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=lambda r: tuple(str(x) for x in r))


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(typed, name, build, sql):
    rows, con = typed
    got = _rows(build(rows).collect())
    want = _rows(con.execute(sql).fetchall())
    assert got == want
