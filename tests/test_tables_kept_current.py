"""Tables that later batches add to or change: chunks of a backfill, keyed rows, deduplicated readings."""

from datetime import datetime

from pyspark.sql import functions as F

from meterflow.operators import metrics
from meterflow.operators.outcomes import accepted_readings, typed_readings
from meterflow.plans import jobs, runs
from meterflow.plans.keyed import merge_into, read_keyed
from meterflow.plans.store import BATCH_COLUMN, TableStore
from meterflow.sources import read_table
from meterflow.streaming import queue_stream


def _rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_chunks_of_a_backfill_give_what_one_batch_gives(spark, odd_dir, tmp_path):
    messages, routes = read_table(spark, odd_dir, "queue_messages"), read_table(spark, odd_dir, "sensor_routes")
    size = messages.agg(F.sum(F.octet_length("body"))).first()[0]
    one, many = (TableStore(spark, str(tmp_path / name)) for name in ("one", "many"))
    ledger = jobs.backfill_queue(messages, routes, one)
    assert _rows(ledger) == _rows(jobs.backfill_queue(messages, routes, many, part_bytes=size // 3))
    assert many.read_batches(jobs.LEDGER_TABLE).select(BATCH_COLUMN).distinct().count() >= 3
    tables = {r.table_name for r in routes.where("sensor_type <> 'water' AND table_name <> ''").collect()}
    for table in (*tables, jobs.REJECTS_TABLE):
        assert one.exists(table) == many.exists(table)
        if one.exists(table):
            assert _rows(one.read(table)) == _rows(many.read(table))


def test_a_merge_writes_only_the_days_it_touches(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    schema = "point string, recorded_at timestamp, value int, sent int"
    day = lambda n: datetime(2026, 3, n, 12)
    merge = lambda rows, version: merge_into(store, "t", spark.createDataFrame(rows, schema), ["point", "recorded_at"], ["sent"], version)
    merge([("a", day(1), 1, 1), ("a", day(2), 2, 5), ("b", day(2), 3, 1)], 1)
    merge([("a", day(2), 9, 4), ("b", day(2), 8, 2), ("c", day(3), 7, 1)], 2)
    found = {(r.point, r.recorded_at.day): r.value for r in read_keyed(store, "t").collect()}
    assert found == {("a", 1): 1, ("a", 2): 2, ("b", 2): 8, ("c", 3): 7}
    second = store.read_batches("t").where(F.col(BATCH_COLUMN) == "v0000000002")
    assert {r.recorded_at.day for r in second.collect()} == {2, 3}


def test_merging_the_same_readings_twice_changes_nothing(spark, small_dir):
    got = runs.merge_gems_readings(spark, small_dir)
    want = metrics.merge_gems_readings(accepted_readings(read_table(spark, small_dir, "queue_messages")))
    want = want.drop("sent_at", "receipt_handle", "pos")
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


def test_deduplicated_readings_are_written_once_with_their_measures(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    inbox = runs._inbox(spark, small_dir, str(tmp_path))
    queue_stream.start_dedupe_readings(spark, inbox, store, str(tmp_path / "checkpoint"), runs._files_per_batch(spark)).awaitTermination()
    stored = store.read("deduped_iaq")
    keys = ["building_id", "measurement_point_id", "recorded_at"]
    assert stored.count() == stored.select(*keys).distinct().count() > 0
    readings = typed_readings(read_table(spark, small_dir, "queue_messages"), "iaq")
    assert stored.drop("first_received_at").exceptAll(readings).count() == 0
    assert stored.where("value IS NOT NULL").count() > 0


def test_point_state_is_one_row_per_point_after_every_batch(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    inbox = runs._inbox(spark, small_dir, str(tmp_path))
    queue_stream.start_latest_per_point(spark, inbox, store, str(tmp_path / "checkpoint"), runs._files_per_batch(spark)).awaitTermination()
    keys = ["sensor_type", "building_id", "measurement_point_id"]
    for copy in ("point_state_0", "point_state_1"):
        state = store.read(copy)
        assert state.count() == state.select(*keys).distinct().count()
        assert state.select("version").distinct().count() == 1
    points = accepted_readings(read_table(spark, small_dir, "queue_messages")).where("recorded_at IS NOT NULL").select(*keys).distinct()
    assert queue_stream.latest_per_point_result(store).count() == points.count()
