"""Readings written to files per building come back unchanged."""

import collections
import json
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterflow.operators.outcomes import accepted_readings, as_table
from meterflow.plans import runs
from meterflow.plans.exports import export_building_files, read_building_files, write_building_files
from meterflow.schemas import KNOWN_TYPES
from meterflow.sources import read_table


def counted(rows, sensor_type):
    """Each different row of a type's table and how often it stands there; text keeps NaN, null and -0.0 apart."""
    return collections.Counter(str(tuple(r)) for r in as_table(rows, sensor_type).collect())


def message(spark, sensor_type, readings):
    body = json.dumps({"building_id": "x", "sensor_type": sensor_type, "data": readings})
    return spark.createDataFrame([(1, body)], "message_id long, body string")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_building_gets_its_readings(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = accepted_readings(read_table(spark, data, "queue_messages")).select("building_id", "sensor_type", "recorded_at").collect()
    times = collections.defaultdict(list)
    for r in rows:
        times[r.building_id, r.sensor_type].append(r.recorded_at)
    want = {}
    for key, all_of in times.items():
        known = [t for t in all_of if t is not None]
        want[key] = (len(all_of), len(all_of), len(all_of) - len(known), min(known, default=None), max(known, default=None))
    got = {(r[0], r[1]): tuple(r[2:]) for r in runs.export_building_files(spark, data).collect()}
    assert got == want


def test_files_keep_every_value(spark, tmp_path):
    # Ids and measures made up for the test.
    ids = ["A", "a", "a ", "", "a/b=c", 'q"uo\\te', "line\nfeed\r", "ü\u2028\t\x00", "%20", "x" * 400, 7]
    values = [0.1, -0.0, math.nan, None, 5e-324, 1.7976931348623157e308, 123456789.123456789, 1e22, 3, 9007199254740993]
    times = ["2026-03-01T10:00:00.123456+05:30", "2026", "yesterday", "", "9999-12-31T23:59:59-10:00"]
    readings = [{"building_id": b, "measurement_point_id": ids[-k], "cumulative_flow": v, "temp": values[-k], "recorded_at": times[k % 5]}
                for b in ids for k, v in enumerate(values)]
    readings += readings[:3]
    rows = accepted_readings(message(spark, "gas", readings), keep=()).cache()
    assert rows.count() == len(readings)
    write_building_files(rows, f"{tmp_path}/files")
    # Times are compared as numbers, since Python has no year 10000.
    plain = lambda df: df.withColumn("recorded_at", F.unix_micros("recorded_at"))
    assert counted(plain(read_building_files(spark, f"{tmp_path}/files")), "gas") == counted(plain(rows), "gas")
    for file in Path(tmp_path, "files").rglob("*.txt"):
        assert len({json.loads(line)["building_id"] for line in file.read_text(encoding="utf-8").split("\n") if line}) == 1


def test_all_types_and_changed_files(spark, small_dir, tmp_path, monkeypatch):
    rows = accepted_readings(read_table(spark, small_dir, "queue_messages")).cache()
    write_building_files(rows, f"{tmp_path}/files")
    back = read_building_files(spark, f"{tmp_path}/files").cache()
    for sensor_type in KNOWN_TYPES:
        assert counted(back, sensor_type) == counted(rows, sensor_type)
    monkeypatch.setattr("meterflow.plans.exports.read_building_files", lambda *_: back.withColumn("m0", F.col("m0") + 1))
    with pytest.raises(ValueError, match="do not give"):
        export_building_files(rows, f"{tmp_path}/again")
