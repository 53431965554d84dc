"""Laws of the written tables: appends never replace rows, each delivery has exactly one fate."""

import math
from collections import Counter

from pyspark.sql import functions as F

from meterflow.operators.outcomes import typed_readings
from meterflow.plans import runs
from meterflow.plans.jobs import LEDGER_TABLE, REJECTS_TABLE, backfill_queue
from meterflow.plans.store import TableStore
from meterflow.sources import read_table


def _key(r):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)


def test_two_appends_hold_every_row_twice(spark, small_dir):
    table = runs.append_readings(spark, small_dir)
    once = Counter(_key(r) for r in typed_readings(read_table(spark, small_dir, "queue_messages"), "gems").collect())
    twice = Counter(_key(r) for r in table.collect())
    assert twice == Counter({k: 2 * n for k, n in once.items()})


def test_each_handle_acknowledged_or_rejected(spark, odd_dir, tmp_path):
    messages = read_table(spark, odd_dir, "queue_messages")
    store = TableStore(spark, str(tmp_path / "t"))
    backfill_queue(messages, read_table(spark, odd_dir, "sensor_routes"), store)
    acked = {r[0] for r in store.read(LEDGER_TABLE).where(F.col("status") == "acknowledged")
             .select("receipt_handle").collect()}
    rejected = {r[0] for r in store.read(REJECTS_TABLE).select("receipt_handle").collect()}
    handles = {r[0] for r in messages.select("receipt_handle").distinct().collect()}
    assert acked.isdisjoint(rejected)
    assert acked | rejected == handles
    assert store.read(LEDGER_TABLE).count() == messages.count()


def test_unacknowledged_matches_model(spark, odd_dir, tmp_path):
    from brute_force import judge
    from meterflow.operators.outcomes import load_routes
    from meterflow.plans.recovery import unacknowledged

    messages = read_table(spark, odd_dir, "queue_messages")
    routes = read_table(spark, odd_dir, "sensor_routes")
    route_map = load_routes(routes)
    store = TableStore(spark, str(tmp_path / "t"))
    backfill_queue(messages, routes, store)
    per = {}
    for r in messages.select("message_id", "receipt_handle", "received_at", "body").collect():
        reason = judge(r["body"], route_map)[0]
        per.setdefault(r["message_id"], []).append((r["received_at"], r["receipt_handle"], reason))
    want = {}
    for mid, rows in per.items():
        if any(x[2] is None for x in rows) or not any(x[2] is not None for x in rows):
            continue
        latest = max(rows, key=lambda x: (x[0], x[1]))
        want[mid] = (len(rows), latest[1], latest[2])
    got = {r["message_id"]: (r["deliveries"], r["receipt_handle"], r["reason"])
           for r in unacknowledged(messages, store).collect()}
    assert got == want
