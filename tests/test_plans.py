"""Plan shape: the validation path stays in the JVM and never shuffles."""

from meterflow.operators.outcomes import apply_routes, assess_messages, reading_rows
from meterflow.sources import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_and_fit_have_no_exchange_and_no_python(spark, small_dir):
    # Enough input partitions that no spreading is needed: the path must not shuffle.
    messages = read_table(spark, small_dir, "queue_messages").repartition(spark.sparkContext.defaultParallelism)
    judged = apply_routes(assess_messages(messages), {"gems": "g", "iaq": "i", "heat": "h", "gas": "s", "test": None})
    rows = reading_rows(judged)
    for df in (judged, rows):
        plan = _plan(df)
        assert plan.count("Exchange") == 1 and "RoundRobinPartitioning" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    messages = read_table(spark, small_dir, "queue_messages")
    plan = _plan(messages.groupBy("message_id").count())
    assert "ReadSchema: struct<message_id:bigint>" in plan


def test_coarse_input_is_spread_once(spark, small_dir):
    messages = read_table(spark, small_dir, "queue_messages").coalesce(1)
    plan = _plan(reading_rows(apply_routes(assess_messages(messages), {"gems": "g"})))
    assert plan.count("Exchange") == 1 and "hashpartitioning" not in plan
