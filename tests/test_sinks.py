"""Sink failures: a broken table rejects its own type only, and a retry after repair drains it."""

from pyspark.sql import functions as F

from meterflow.operators.outcomes import load_routes, queue_outcomes
from meterflow.plans.jobs import LEDGER_TABLE, REJECTS_TABLE, process_queue_batch
from meterflow.plans.recovery import RETRY_LEDGER, retry_rejected, unacknowledged
from meterflow.plans.store import SchemaMismatch, TableStore
from meterflow.sources import read_table


def test_mismatched_table_fails_its_type_only(spark, small_dir, tmp_path):
    messages = read_table(spark, small_dir, "queue_messages")
    route_map = load_routes(read_table(spark, small_dir, "sensor_routes"))
    store = TableStore(spark, str(tmp_path / "tables"))
    # A gems table that already exists with another schema refuses the append.
    store.append(spark.createDataFrame([("x",)], "other string"), route_map["gems"], "seed")

    written = process_queue_batch(messages, route_map, store, "b0001")
    assert written["gems"] == 0 and written["iaq"] > 0
    rejects = store.read(REJECTS_TABLE)
    gems_failed = rejects.where((F.col("sensor_type") == "gems") & (F.col("reason") == "write_failed"))
    assert gems_failed.count() > 0
    assert gems_failed.where(F.col("category") != "ANALYSIS").count() == 0
    ledger = store.read(LEDGER_TABLE)
    assert ledger.where((F.col("sensor_type") == "iaq") & (F.col("status") == "acknowledged")).count() > 0
    # Of the gems messages, exactly those without readings had nothing to write and are acknowledged.
    acknowledged = ledger.where((F.col("sensor_type") == "gems") & (F.col("status") == "acknowledged"))
    empty = queue_outcomes(messages, read_table(spark, small_dir, "sensor_routes")).where(
        (F.col("sensor_type") == "gems") & F.col("reason").isNull() & (F.size("_recs") == 0)
    )
    assert sorted(r["receipt_handle"] for r in acknowledged.collect()) == sorted(
        r["receipt_handle"] for r in empty.collect()
    )

    # Repair: route gems to a fresh table and retry the rejected messages once each.
    repaired = dict(route_map, gems="telemetry.gems_repaired")
    routes = spark.createDataFrame(
        [(t, n, None) for t, n in repaired.items()], "sensor_type string, table_name string, updated_at timestamp"
    )
    before = unacknowledged(messages, store).count()
    retry_rejected(messages, routes, store, "retry-0001")
    after = unacknowledged(messages, store)
    assert after.count() < before
    assert after.where(F.col("reason") == "write_failed").count() == 0
    drained = store.read(RETRY_LEDGER).where(F.col("status") == "acknowledged")
    assert drained.where(F.col("sensor_type") == "gems").count() == gems_failed.select("message_id").distinct().count()


def test_schema_check_refuses_mismatch(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    store.append(spark.createDataFrame([(1.0,)], "value double"), "a", "k1")
    try:
        store.append(spark.createDataFrame([("x",)], "value string"), "a", "k2")
    except SchemaMismatch:
        pass
    else:
        raise AssertionError("mismatched append was accepted")
    assert store.read("a").count() == 1


def test_group_scope_holds_back_whole_type(spark, small_dir, tmp_path):
    messages = read_table(spark, small_dir, "queue_messages")
    routes = read_table(spark, small_dir, "sensor_routes")
    route_map = load_routes(routes)
    failing = {
        r["sensor_type"] for r in queue_outcomes(messages, routes).where(
            F.col("reason").isin("bad_record", "null_required", "missing_field", "table_unset")
            & F.col("sensor_type").isin("gems", "iaq", "heat", "gas", "test")
        ).select("sensor_type").distinct().collect()
    }
    store = TableStore(spark, str(tmp_path / "tables"))
    written = process_queue_batch(messages, route_map, store, "b0001", scope="group")
    ledger = store.read(LEDGER_TABLE)
    for t, n in written.items():
        acked = ledger.where((F.col("sensor_type") == t) & (F.col("status") == "acknowledged")).count()
        if t in failing:
            assert n == 0 and acked == 0, t
            held = ledger.where((F.col("sensor_type") == t) & (F.col("reason") == "held_by_group")).count()
            assert held > 0, t
        else:
            assert acked > 0, t
    assert failing, "the small tables hold failing deliveries of some type"
