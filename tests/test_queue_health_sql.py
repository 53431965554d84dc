"""Queue-health queries against their reference SQL, run by DuckDB on the same tables."""

from datetime import timezone

import duckdb
import pytest

from meterflow.operators import profiles
from meterflow.operators import queue_health as qh
from meterflow.sources import read_table

TABLES = ("queue_messages", "ack_log", "sensor_routes")


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()),
                  key=lambda r: tuple(str(x) for x in r))


CASES = [
    ("redelivery_report", lambda s, d: qh.redelivery_report(read_table(s, d, "queue_messages")), qh.REDELIVERY_REPORT_SQL),
    ("duplicate_deliveries_landed", lambda s, d: qh.duplicate_deliveries_landed(read_table(s, d, "queue_messages")),
     qh.DUPLICATE_DELIVERIES_LANDED_SQL),
    ("pending_messages", lambda s, d: qh.pending_messages(read_table(s, d, "queue_messages"), read_table(s, d, "ack_log")),
     qh.PENDING_MESSAGES_SQL),
    ("ack_failures", lambda s, d: qh.ack_failures(read_table(s, d, "ack_log"), read_table(s, d, "queue_messages")),
     qh.ACK_FAILURES_SQL),
    ("acked_then_redelivered",
     lambda s, d: qh.acked_then_redelivered(read_table(s, d, "queue_messages"), read_table(s, d, "ack_log")),
     qh.ACKED_THEN_REDELIVERED_SQL),
    ("resent_bodies", lambda s, d: qh.resent_bodies(read_table(s, d, "queue_messages")), qh.RESENT_BODIES_SQL),
    ("route_config_check", lambda s, d: profiles.route_config_check(s, read_table(s, d, "sensor_routes")),
     profiles.ROUTE_CONFIG_CHECK_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, which, name, build, sql):
    data_dir = request.getfixturevalue(which)
    got = sorted((tuple(_norm(v) for v in row) for row in build(spark, data_dir).collect()),
                 key=lambda r: tuple(str(x) for x in r))
    assert got == _duck(data_dir, sql)
