"""Loads that report only their own outcome, break off and go on; rejects that leave their set; exact table names."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterflow.operators.envelopes import split_known_types
from meterflow.plans import jobs, runs
from meterflow.plans.recovery import BrokenStore, open_rejects, retry_rejected, unacknowledged
from meterflow.plans.store import NamedTables, SchemaMismatch, TableStore
from meterflow.sources import read_table
from meterflow.sources.tables import SCHEMAS


def _rows(df):
    return sorted(map(repr, df.collect()))


def _sources(spark, folder):
    return (read_table(spark, folder, name) for name in ("queue_messages", "api_requests", "record_lines", "sensor_routes"))


def test_each_call_returns_its_own_outcomes(spark, small_dir, tmp_path):
    _, requests, lines, routes = _sources(spark, small_dir)
    store = TableStore(spark, str(tmp_path))
    halves = [requests.where("request_id % 2 = 0"), requests.where("request_id % 2 = 1")]
    for half in halves:
        out = jobs.ingest_envelopes(half, routes, store, part_bytes=20_000)
        assert sorted(r[0] for r in out.select("request_id").collect()) == sorted(r[0] for r in half.select("request_id").collect())
    first, second = (_rows(jobs.ingest_records(lines, routes, store, "iaq")) for _ in range(2))
    assert first == second and len(first) == lines.where("sensor_type = 'iaq' AND NOT trim(line) = ''").count()
    assert store.read(jobs.LINES_TABLE).count() == 2 * len(first)


@pytest.mark.parametrize("source", ["queue", "api", "file"])
def test_a_load_that_broke_off_stores_every_reading_once(spark, small_dir, tmp_path, source):
    messages, requests, lines, routes = _sources(spark, small_dir)
    rows, load, last, size = {
        "queue": (messages, jobs.backfill_queue, jobs.LEDGER_TABLE, F.octet_length("body")),
        "api": (requests, jobs.ingest_envelopes, jobs.REQUESTS_TABLE, F.octet_length("context_text")),
        "file": (lines, jobs.load_record_lines, jobs.LINES_TABLE, F.octet_length("line")),
    }[source]
    part = rows.agg(F.sum(size)).first()[0] // 2 + 1
    plain, store = (TableStore(spark, str(tmp_path / name)) for name in ("plain", "resumed"))
    want = _rows(load(rows, routes, plain))
    with pytest.raises(RuntimeError, match="planned"):
        load(rows, routes, BrokenStore(store, last), run="night", part_bytes=part)
    for _ in range(2):
        assert _rows(load(rows, routes, store, run="night", part_bytes=part)) == want
    tables = {r.table_name for r in routes.where("table_name <> ''").collect()}
    stored = [t for t in tables if plain.exists(t)]
    assert stored and all(_rows(plain.read(t)) == _rows(store.read(t)) for t in stored)


def test_runs_add_what_they_report(spark, small_dir, tmp_path):
    """One week and one sensor type, so that each source has one run."""
    messages, requests, lines, routes = _sources(spark, small_dir)
    week = "{0} >= '2026-03-09' AND {0} < '2026-03-16'"
    tables = {"queue_messages": messages.where(week.format("received_at")), "api_requests": requests.where(week.format("submitted_at")), "record_lines": lines.where("sensor_type = 'iaq'"), "sensor_routes": routes}
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = runs.resumable_loads(spark, str(tmp_path)).collect()
    assert [(r.source, r.run) for r in rows] == [("queue", "2026-03-09"), ("api", "2026-03-09"), ("file", "iaq")]
    assert all(r.rows_written == r.rows_added > 0 for r in rows)
    assert [r.accepted + r.rejected for r in rows[:2]] == [tables["queue_messages"].count(), tables["api_requests"].count()]


def test_a_run_reads_only_its_own_input(spark, tmp_path, monkeypatch):
    """Every run goes over its input several times, so that a filter on the whole table would read it all each time."""
    tables = {
        "queue_messages": [(1, "h", "{}", datetime(2026, 3, 3), datetime(2026, 3, 3), 1, "gw")],
        "api_requests": [(n, datetime(2026, 3, day), None, "{}", None) for n, day in enumerate((3, 4, 10))],
        "record_lines": [(1, "a.jsonl", "iaq", 1, "{}")],
        "sensor_routes": [("iaq", "iaq", datetime(2026, 3, 1))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    plans = {}

    def plan_loads(loads, store, *_):
        plans.update({run: load(store, run) for run, load in loads.items() if run.startswith("api-")})
        return spark.createDataFrame([("api-a", 1, 0)], "run string, accepted long, rejected long").selectExpr("*", "0 AS rows_written", "0 AS rows_added")

    monkeypatch.setattr(runs, "load_in_runs", plan_loads)
    monkeypatch.setattr(jobs, "ingest_envelopes", lambda rows, *_, **__: rows._jdf.queryExecution().executedPlan().toString())
    runs.resumable_loads(spark, str(tmp_path))
    assert set(plans) == {"api-2026-03-02", "api-2026-03-09"}
    for run, plan in plans.items():
        assert re.search(rf"PartitionFilters: \[[^\]]*= {run.removeprefix('api-')}\)", plan)


def test_drained_messages_leave_the_rejects(spark, small_dir, tmp_path):
    messages, _, _, routes = _sources(spark, small_dir)
    store = TableStore(spark, str(tmp_path))
    unset = routes.withColumn("table_name", F.when(F.col("sensor_type") != "iaq", F.col("table_name")))
    jobs.backfill_queue(messages, unset, store)
    before = open_rejects(store)
    waiting = {r.message_id for r in before.where("reason = 'table_unset' AND sensor_type = 'iaq'").select("message_id").collect()}
    for _ in range(2):  # the second retry replays the first
        retry_rejected(messages, routes, store, "retry-1")
        left = {r.message_id for r in open_rejects(store).select("message_id").collect()}
        assert waiting and not waiting & left
        assert left == {r.message_id for r in unacknowledged(messages, store).collect()}


def test_messages_of_other_types_are_set_aside(spark, small_dir, monkeypatch):
    stores, workspace = [], runs._workspace
    monkeypatch.setattr(runs, "_workspace", lambda *a: stores.append(workspace(*a)) or stores[-1])
    known = runs.filter_known_types(spark, small_dir)
    rejects = stores[0][1].read(jobs.REJECTS_TABLE)
    messages = read_table(spark, small_dir, "queue_messages")
    assert known.count() + rejects.count() == messages.count() and rejects.count() > 0
    assert rejects.where("parse_status = 'ok' AND sensor_type IN ('gems', 'iaq', 'heat', 'gas', 'test')").count() == 0
    assert _rows(rejects.select("receipt_handle", "body")) == _rows(split_known_types(messages)[1].select("receipt_handle", "body"))
    assert rejects.select("receipt_handle", "body").exceptAll(messages.select("receipt_handle", "body")).count() == 0


def test_names_and_types_of_tables_are_exact(spark, tmp_path):
    spark.sql(f"CREATE DATABASE exact_names_test LOCATION '{tmp_path}'")
    tables = NamedTables(spark, "exact_names_test", create=False)
    row = spark.createDataFrame([("a", 1.0)], "id string, value double")
    tables.create("Site.Readings", [("id", "string"), ("value", "double")])
    tables.create("short", [("id", "varchar(3)"), ("value", "double")])
    assert [tables.exists(t) for t in ("Site.Readings", "site.readings", "site_readings", tables.name_of("Site.Readings").split(".")[1])] == [True, False, False, False]
    tables.append(row, "Site.Readings", "k")
    for table in ("site.readings", "site_readings", "short"):
        with pytest.raises(SchemaMismatch):
            tables.append(row, table, "k")
    assert tables.read("Site.Readings").count() == 1
    spark.sql("DROP DATABASE exact_names_test CASCADE")
