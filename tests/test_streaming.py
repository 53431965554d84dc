"""The ingest stream: restart after crashes ends with the tables of one bounded run."""

from collections import Counter

from pyspark.sql import functions as F

from meterflow.plans.jobs import LEDGER_TABLE, REJECTS_TABLE, backfill_queue
from meterflow.plans.recovery import crash_and_resume
from meterflow.plans.store import TableStore
from meterflow.sources import read_table, stage_inbox


def test_crash_and_resume_matches_one_run(spark, small_dir, tmp_path):
    messages = read_table(spark, small_dir, "queue_messages")
    routes = read_table(spark, small_dir, "sensor_routes")
    inbox = str(tmp_path / "inbox")
    assert stage_inbox(messages, inbox, 4) == 4

    streamed = TableStore(spark, str(tmp_path / "streamed"))
    counts = {r["target"]: r["rows"] for r in crash_and_resume(
        spark, inbox, routes, streamed, str(tmp_path / "ckpt"), stop_before_batch=1, crash_after_appends_of=2
    ).collect()}

    bounded = TableStore(spark, str(tmp_path / "bounded"))
    ledger = backfill_queue(messages, routes, bounded)
    for table, n in counts.items():
        assert n == bounded.read(table).count(), table
    assert counts[LEDGER_TABLE] == messages.count()
    assert REJECTS_TABLE in counts

    def rows(df):
        return Counter(tuple(r) for r in df.select(
            "message_id", "receipt_handle", "status", "reason", "rows_written").collect())

    assert rows(streamed.read(LEDGER_TABLE)) == rows(ledger)
    acked = ledger.where(F.col("status") == "acknowledged").agg(F.sum("rows_written")).first()[0]
    routed = sum(n for t, n in counts.items() if t not in (LEDGER_TABLE, REJECTS_TABLE))
    assert acked == routed


def test_inbox_stream_returns_every_row_once_for_any_limit(spark, odd_dir, tmp_path):
    from meterflow.sources import read_inbox_stream

    messages = read_table(spark, odd_dir, "queue_messages")
    inbox = str(tmp_path / "inbox")
    stage_inbox(messages, inbox, 3, files_per_slice=2)
    want = Counter(tuple(r) for r in messages.collect())
    for limit in (1, 5):
        out = TableStore(spark, str(tmp_path / f"copy{limit}"))
        q = (
            read_inbox_stream(spark, inbox, limit).writeStream
            .foreachBatch(lambda b, i, out=out: out.append(b, "copy", f"m{i:06d}"))
            .option("checkpointLocation", str(tmp_path / f"ckpt{limit}"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        got = Counter(tuple(r) for r in out.read("copy").select(*messages.columns).collect())
        assert got == want, limit
