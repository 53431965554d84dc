"""Alarms from a stream equal a plain computation over all readings, whatever the order of arrival."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from meterflow.operators.outcomes import accepted_readings
from meterflow.plans import runs
from meterflow.plans.store import TableStore
from meterflow.sources import read_table
from meterflow.streaming.air_alarms import air_alarms, start_air_alarms
from meterflow.streaming.queue_stream import usable_air_readings

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def expected(readings, least=2):
    """(building, point, first, last, times, peak) of each alarm; readings are (building, point, micros, value)."""
    highest, found = {}, []
    for building, point, at, value in readings:
        of_point = highest.setdefault((building, point), {})
        of_point[at] = max(value, of_point.get(at, value))
    for key, of_point in highest.items():
        run = []
        for at in [*sorted(of_point), None]:
            if run and (at is None or of_point[at] <= 1000 or at - run[-1] > 3_600_000_000):
                if len(run) >= least:
                    found.append((*key, run[0], run[-1], len(run), max(of_point[t] for t in run)))
                run = []
            if at is not None and of_point[at] > 1000:
                run.append(at)
    return sorted(found)


def got(alarms):
    rows = alarms.select("building_id", "measurement_point_id", F.unix_micros("started_at"), F.unix_micros("ended_at"), "readings", "peak")
    return sorted(map(tuple, rows.collect()))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_alarms_of_a_folder(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = accepted_readings(read_table(spark, data, "queue_messages")).where("sensor_type = 'iaq'")
    usable = rows.where("""m0 IS NOT NULL AND NOT isnan(m0) AND m0 <> -9999 AND recorded_at >= '2026-01-01T00:00:00Z'
                           AND unix_micros(recorded_at) - unix_micros(sent_at) <= 86400000000""")
    want = expected(map(tuple, usable.select("building_id", "measurement_point_id", F.unix_micros("recorded_at"), "m0").collect()))
    assert got(runs.stream_air_alarms(spark, data)) == want


def test_late_readings_join_and_split_alarms(spark, tmp_path):
    # Readings of two weeks, made up for the test: each arrives up to four days late and some twice.
    r, readings = random.Random(5), []
    for minutes in range(0, 14 * 24 * 60, 30):
        for point in "ab":
            if r.random() < 0.8:
                value = r.choice([400.0, 1000.0, 1200.0, 1500.0, 1800.0, 2000.0])
                readings += [("B", point, START + timedelta(minutes=minutes), value)] * r.choice([1, 1, 2])
    # One sensor stays above the threshold for two weeks, another ends on the first day.
    readings += [("b", "long", START + timedelta(minutes=m), 1001.0) for m in range(0, 14 * 24 * 60, 60)]
    readings += [("", "short", START + timedelta(minutes=m), 3000.0) for m in (0, 60, 121)]
    arrival = sorted(readings, key=lambda x: x[2] + timedelta(minutes=r.randrange(4 * 24 * 60)))
    schema = "building_id string, measurement_point_id string, recorded_at timestamp, value double"
    parts, size = 6, -(-len(arrival) // 6)
    for n in range(parts):
        spark.createDataFrame(arrival[n * size : (n + 1) * size], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    store = TableStore(spark, f"{tmp_path}/tables")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    query = start_air_alarms(stream, store, f"{tmp_path}/checkpoint")
    query.awaitTermination()
    micros = lambda at: (at - START) // timedelta(microseconds=1) + int(START.timestamp()) * 1_000_000
    assert got(air_alarms(store)) == expected([(b, p, micros(at), v) for b, p, at, v in readings])
    # Most alarms were settled on the way, and a sensor that fell silent has left the state.
    assert store.read("air_alarms").where("settled").count() > 10
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3


def test_times_are_only_read_of_air_quality_readings(spark, tmp_path):
    plan = usable_air_readings(spark, str(tmp_path))._jdf.queryExecution().analyzed().toString()
    # Upper steps stand first.
    assert -1 < plan.rindex(">= timestamp_seconds") < plan.index(" = iaq)")
