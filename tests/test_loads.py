"""Loads into named tables, repairs, backfills and the checks around them."""

import duckdb
import pytest
from pyspark.sql import functions as F

from meterflow.operators import metrics
from meterflow.operators.outcomes import accepted_readings
from meterflow.plans import repair, runs
from meterflow.plans.jobs import process_queue_batch
from meterflow.plans.recovery import unacknowledged, write_by_group
from meterflow.plans.store import NamedTables, SchemaMismatch, TableStore
from meterflow.sources import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _routes(spark, **tables):
    return spark.createDataFrame(
        [(t, n, None) for t, n in tables.items()], "sensor_type string, table_name string, updated_at timestamp"
    )


def _messages(spark, *bodies):
    """Made-up deliveries, one message per body."""
    rows = [(i, f"h{i}", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "message_id long, receipt_handle string, body string").select(
        "*", F.lit("2026-03-02 10:00:00").cast("timestamp").alias("sent_at"),
        F.lit("2026-03-02 10:00:05").cast("timestamp").alias("received_at"),
        F.lit(1).alias("receive_count"), F.lit("gw").alias("sender_id"),
    )


def _reading(value="1", point="P", time="2026-03-02T09:00:00"):
    return f'{{"building_id":"B","measurement_point_id":"{point}","value":{value},"recorded_at":"{time}"}}'


def _envelope(sensor_type, *readings):
    return f'{{"sensor_type":"{sensor_type}","building_id":"B","data":[{",".join(readings)}]}}'


def test_stuck_runs_equal_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        db.execute(f"CREATE VIEW iaq_history AS SELECT * REPLACE (recorded_at::TIMESTAMP AS recorded_at) FROM '{folder}/iaq_history.parquet'")
        want = sorted(db.execute(metrics.STUCK_RUNS_SQL).fetchall(), key=repr)
    assert _rows(runs.stuck_sensors_check(spark, folder)) == want and want


def test_named_tables_keep_batches_and_refuse_other_columns(spark, tmp_path):
    spark.sql(f"CREATE DATABASE named_tables_test LOCATION '{tmp_path}'")
    tables = NamedTables(spark, "named_tables_test", create=False)
    row = spark.createDataFrame([("a", 1.0)], "id string, value double")
    with pytest.raises(SchemaMismatch):
        tables.append(row, "x.readings", "k1")
    tables.create("x.readings", [("VALUE", "double"), ("id", "string")])
    for key in ("k1", "k2", "k2"):
        tables.append(row, "x.readings", key)
    assert _rows(tables.read("x.readings")) == [(1.0, "a")] * 2
    with pytest.raises(SchemaMismatch):
        tables.append(row.withColumn("value", F.lit("text")), "x.readings", "k3")
    spark.sql("DROP DATABASE named_tables_test CASCADE")


def test_all_sources_add_up(spark, small_dir):
    rows = runs.load_all_sources(spark, small_dir).collect()
    assert rows and all(r["rows"] == r["queue_rows"] + r["api_rows"] + r["file_rows"] for r in rows)
    assert all(sum(r[c] for r in rows) > 0 for c in ("queue_rows", "api_rows", "file_rows"))


def test_sound_tables_are_written_though_others_refuse(spark, small_dir):
    plain = runs.ingest_stream(spark, small_dir)
    broken = runs.write_failed_isolation(spark, small_dir)
    failed = {r[0] for r in broken.where("reason = 'write_failed'").select("sensor_type").distinct().collect()}
    assert failed
    sound = ~F.coalesce(F.col("sensor_type").isin(*failed), F.lit(False))
    assert _rows(broken.where(sound)) == _rows(plain.where(sound))
    assert broken.where(F.col("sensor_type").isin(*failed) & (F.col("rows_written") > 0)).count() == 0


def test_repair_stores_once_what_can_be_read(spark, tmp_path):
    messages = _messages(
        spark,
        _envelope(" IAQ ", _reading()),
        _envelope("iaq", _reading('"1.5"'), _reading('"1,5"', "Q"), _reading("true", "R")),
        _envelope("iaq", _reading('"x"')),
        _envelope("iaq", _reading("2", "S")),
        "{",
    )
    routes, store = _routes(spark, iaq="iaq_table"), TableStore(spark, str(tmp_path))
    process_queue_batch(messages, {"iaq": "iaq_table"}, store, "b1")
    assert _rows(repair.repair_rejects(messages, routes, store)) == [
        (0, "unknown_sensor_type", "repaired", 1, 0),
        (1, "bad_record", "repaired", 1, 2),
        (2, "bad_record", "unrepaired", 0, 0),
        (4, "malformed_json", "unrepaired", 0, 0),
    ]
    assert _rows(store.read("iaq_table").select("measurement_point_id", "value")) == [("P", 1.0), ("P", 1.5), ("S", 2.0)]
    aside = store.read(repair.SET_ASIDE_TABLE)
    assert _rows(aside.select("pos", "fault")) == [(1, "bad_record"), (2, "bad_record")]
    assert aside.where(F.col("reading").contains("1,5")).count() == 1
    again = repair.repair_rejects(messages, routes, store)
    assert {r["status"] for r in again.collect()} == {"unrepaired"} and store.read("iaq_table").count() == 3
    assert {r["message_id"] for r in unacknowledged(messages, store).collect()} == {2, 4}


def test_backfill_adds_missing_readings_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    repair.store_live_readings(_messages(spark, _envelope("iaq", _reading(), _reading())), store)
    texts = [_reading("9"), _reading("7", "new"), _reading("8", "new"), _reading("1", "late", "never"), "{", ""]
    lines = spark.createDataFrame(
        [(i, "f", "iaq", i, t) for i, t in enumerate(texts)],
        "line_id long, file_path string, sensor_type string, line_no int, line string",
    )
    assert [r["line_id"] for r in repair.backfill_missing_readings(lines, store).collect()] == [1]
    assert _rows(store.read("iaq").select("measurement_point_id", "value")) == [("P", 1.0), ("P", 1.0), ("new", 7.0)]
    assert _rows(store.read(repair.QUARANTINE_TABLE).select("line_id", "reason")) == [(3, "unreadable_time"), (4, "malformed_json")]
    assert repair.backfill_missing_readings(lines, store).count() == 0


def test_a_group_is_written_as_a_whole(spark, tmp_path):
    messages = _messages(
        spark, _envelope("iaq", _reading()), _envelope("iaq", _reading("true")), _envelope("test", _reading())
    )
    store = TableStore(spark, str(tmp_path))
    groups = write_by_group(messages, _routes(spark, iaq="i", test="t"), store).drop("batch_start")
    assert _rows(groups) == [("iaq", 2, 1, "held", 0), ("test", 1, 0, "written", 1)]
    assert store.read("t").count() == 1
    assert not store.exists("i") or store.read("i").count() == 0
    assert _rows(store.read("held_groups").select("message_id", "reason")) == [(0, "held_by_group"), (1, "bad_record")]


def test_overdue_deliveries_equal_a_plain_join(spark, data_root):
    folder = f"{data_root}/sf0.01"
    read_table(spark, folder, "queue_messages").createOrReplaceTempView("deliveries")
    read_table(spark, folder, "ack_log").createOrReplaceTempView("acks")
    want = spark.sql("""
        SELECT DISTINCT receipt_handle, message_id, sender_id, received_at, received_at + INTERVAL 10 SECONDS
        FROM deliveries d WHERE NOT EXISTS (
            SELECT 1 FROM acks a WHERE a.receipt_handle = d.receipt_handle AND a.outcome = 'deleted'
            AND a.acked_at BETWEEN d.received_at AND d.received_at + INTERVAL 10 SECONDS)""")
    assert _rows(runs.stream_unacked_deliveries(spark, folder)) == _rows(want)


def test_cutover_check_equals_ledger(spark, data_root):
    folder = f"{data_root}/sf0.01"
    stored, rejected, deleted = {}, set(), set()
    handles = {}
    for r in runs.ingest_stream(spark, folder).collect():
        handles.setdefault(r["receipt_handle"], r["message_id"])
        if r["status"] == "acknowledged":
            stored.setdefault(r["message_id"], set()).add(r["rows_written"])
        else:
            rejected.add(r["message_id"])
    for r in read_table(spark, folder, "ack_log").where("outcome = 'deleted'").collect():
        deleted.add(handles.get(r["receipt_handle"]))
    got = {r["message_id"]: r for r in runs.consumer_cutover_check(spark, folder).collect()}
    lost = (rejected - set(stored)) & deleted
    assert {m for m, r in got.items() if r["verdict"] == "lost"} == lost and lost
    assert {m for m, r in got.items() if r["verdict"] == "left_over"} == set(stored) - deleted
    assert all(r["rows_at_stake"] in stored[m] for m, r in got.items() if r["verdict"] == "left_over")
    assert all(r["reason"] and r["deleted_at"] for r in got.values() if r["verdict"] == "lost")


def test_weekly_report_adds_up_the_daily_ones(spark, small_dir):
    rows = accepted_readings(read_table(spark, small_dir, "queue_messages")).cache()
    want = {}
    parts = [
        ("electricity", metrics.gems_hourly_energy(rows), "hour", "energy_kwh"),
        ("heat", metrics.heat_daily_energy(rows), "day", "heat"),
        ("gas", metrics.gas_daily_consumption(rows), "day", "volume"),
    ]
    for name, df, at, amount in parts:
        week = F.date_trunc("week", F.col(at)).cast("date").alias("week")
        for r in df.groupBy("building_id", week).agg(F.sum(amount).alias("n")).collect():
            want[r["building_id"], r["week"], name] = r["n"]
    report = metrics.weekly_utility_report(rows).collect()
    got = {(r["building_id"], r["week"], u): r[u] for r in report for u in metrics.UTILITIES if r[u] is not None}
    assert got == pytest.approx(want) and want


def test_implied_energy_of_a_steady_meter(spark):
    """Made-up meter: 1,000 W over half an hour is 0.5 kWh; a fall and a long pause do not count."""
    times = ["10:00", "10:30", "10:45", "12:00"]
    columns = [f"m{i}" for i in range(18)]
    power, counter = metrics.SENSOR_MEASURES["gems"].index("total_w"), metrics.SENSOR_MEASURES["gems"].index("kwh_sum")
    rows = []
    for time, kwh in zip(times, [5.0, 6.0, 1.0, 2.0]):
        slots = [None] * 18
        slots[power], slots[counter] = 1000.0, kwh
        rows.append(("gems", "B", "P", f"2026-03-02 {time}:00", *slots))
    schema = "sensor_type string, building_id string, measurement_point_id string, recorded_at string, "
    df = spark.createDataFrame(rows, schema + ", ".join(f"{c} double" for c in columns))
    df = df.withColumn("recorded_at", F.col("recorded_at").cast("timestamp"))
    assert _rows(metrics.power_vs_counter_energy(df)) == [("B", "P", 1, 1.0, 0.5, 0.5)]
