"""The combined air-quality table against a plain Python version."""

import collections
import math

from pyspark.sql import functions as F

from meterflow.operators.air_quality import curated, with_faults
from meterflow.plans import jobs, runs
from meterflow.schemas import KNOWN_TYPES
from meterflow.sources import read_table
from meterflow.plans.store import TableStore

COLUMNS = ("building_id", "measurement_point_id", "recorded_at", "value")


def test_combined_table_holds_the_usable_readings_of_all_sources(spark, odd_dir, tmp_path):
    """Requests and lines are loaded for real here, with a route for every type."""
    store = TableStore(spark, str(tmp_path))
    routes = spark.createDataFrame([(t, t, None) for t in KNOWN_TYPES], "sensor_type string, table_name string, updated_at timestamp")
    parts = {"queue": runs.iaq_readings(spark, odd_dir), "stored": read_table(spark, odd_dir, "iaq_history")}
    for name, load, table in (("api", jobs.ingest_envelopes, "api_requests"), ("file", jobs.load_record_lines, "record_lines")):
        own = TableStore(spark, f"{tmp_path}/{name}")
        load(read_table(spark, odd_dir, table), routes, store, targets=own)
        parts[name] = own.read("iaq")
    groups = collections.defaultdict(list)
    for source, rows in parts.items():
        for building, point, at, value in rows.select(*COLUMNS).collect():
            if at is not None and value is not None and not math.isnan(value) and value != -9999:
                key = (*("".join(c.upper() if c.isascii() else c for c in name.strip(" \t\n\v\f\r")) for name in (building, point)), at)
                groups[key].append((value, source))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in runs.curate_air_quality(spark, odd_dir).collect()}
    assert found == {key: (min(own)[0], len({v for v, _ in own}) > 1, len(own), sorted({s for _, s in own})) for key, own in groups.items()}


def test_unusable_readings_name_their_fault(spark):
    rows = spark.createDataFrame([(1.0, 1), (None, 1), (float("nan"), 1), (-9999.0, 1), (1.0, None)], "value double, at long")
    rows = rows.select(F.lit("queue").alias("source"), F.lit(" b ").alias("building_id"), F.lit("ß").alias("measurement_point_id"), F.timestamp_seconds("at").alias("recorded_at"), "value")
    judged = with_faults(rows)
    assert [r.fault for r in judged.collect()] == [None, "no_value", "not_a_number", "error_code", "no_time"]
    assert [tuple(r)[:2] for r in curated(judged.where("fault IS NULL")).collect()] == [("B", "ß")]
