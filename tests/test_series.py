"""Series operators (increments, resets, runs) against a brute-force Python walk."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brute_force import MEASURES, judge, parse_time
from meterflow.operators import metrics
from meterflow.operators.outcomes import accepted_readings
from meterflow.sources import read_table


def _series(spark, data_dir, sensor_type, column, agg, drop_sentinel=True):
    routes = {t: "x" for t in MEASURES}
    idx = MEASURES[sensor_type].index(column)
    out = defaultdict(dict)
    for (body,) in read_table(spark, data_dir, "queue_messages").select("body").collect():
        reason, st, fitted = judge(body, routes)
        if reason is not None or st != sensor_type:
            continue
        for _, b, p, t, ms in fitted:
            ts, v = parse_time(t), ms[idx]
            if ts is None or v is None or math.isnan(v) or (drop_sentinel and v == -9999):
                continue
            out[(b, p)][ts] = agg(out[(b, p)].get(ts, v), v)
    return {k: sorted(s.items()) for k, s in out.items()}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_counter_resets_and_energy(spark, request, which):
    data_dir = request.getfixturevalue(which)
    series = _series(spark, data_dir, "gems", "kwh_sum", max)
    want_resets = sorted((b, p, t, a, c) for (b, p), s in series.items()
                         for (_, a), (t, c) in zip(s, s[1:]) if c < a)
    rows = accepted_readings(read_table(spark, data_dir, "queue_messages"))
    got = metrics.counter_resets(rows).where("sensor_type = 'gems' and column = 'kwh_sum'").collect()
    got_resets = sorted((r["building_id"], r["measurement_point_id"], r["recorded_at"].timestamp(),
                         r["before"], r["after"]) for r in got)
    assert got_resets == [(b, p, t.timestamp(), a, c) for b, p, t, a, c in want_resets]

    energy = defaultdict(float)
    for (b, p), s in series.items():
        for (_, a), (t, c) in zip(s, s[1:]):
            hour = int(t.timestamp()) // 3600 * 3600
            energy[(b, p, hour)] += max(c - a, 0.0)
    got_e = {(r["building_id"], r["measurement_point_id"], int(r["hour"].timestamp())): r["energy_kwh"]
             for r in metrics.gems_hourly_energy(rows).collect()}
    assert set(got_e) == set(energy)
    for k, v in energy.items():
        assert got_e[k] == pytest.approx(v, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stuck_runs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    series = _series(spark, data_dir, "iaq", "value", min, drop_sentinel=False)
    want = []
    for (b, p), s in series.items():
        start = 0
        for i in range(1, len(s) + 1):
            if i == len(s) or s[i][1] != s[start][1]:
                if i - start >= 2:
                    want.append((b, p, s[start][0].timestamp(), s[i - 1][0].timestamp(), i - start))
                start = i
    rows = accepted_readings(read_table(spark, data_dir, "queue_messages"))
    got = [(r["building_id"], r["measurement_point_id"], r["run_start"].timestamp(), r["run_end"].timestamp(),
            r["run_length"]) for r in metrics.stuck_sensors(rows, min_run=2).collect()]
    assert sorted(got) == sorted(want)


def test_one_long_series_split_over_many_pieces(spark):
    """A single hot series cut into many pieces keeps exact neighbours and runs."""
    from meterflow.operators.series import with_previous, with_run_id

    n = 3000
    # Made-up series: one point with n readings, values repeating in runs of 7.
    data = [("hot", i * 60, float(i // 7)) for i in range(n)] + [("cold", i * 60, 1.0) for i in range(5)]
    df = spark.createDataFrame(data, "k string, s long, v double").withColumn("t", F.timestamp_seconds("s"))
    prev = with_previous(df, ["k"], "t", ["v"], piece_seconds=600).collect()
    by = {(r["k"], r["s"]): r for r in prev}
    for k, count in (("hot", n), ("cold", 5)):
        assert by[(k, 0)]["prev_t"] is None
        for i in range(1, count):
            r = by[(k, i * 60)]
            assert int(r["prev_t"].timestamp()) == (i - 1) * 60
    starts = df.withColumn("_start", (F.col("s") / 60 % 7) == 0)
    runs = with_run_id(starts, ["k"], "t", "_start", piece_seconds=600)
    sizes = runs.where(F.col("k") == "hot").groupBy("run_id").count().collect()
    assert len(sizes) == math.ceil(n / 7)
    assert sorted(r["count"] for r in sizes)[1:] == [7] * (len(sizes) - 1)
