"""Laws of the approximate and model queries, checked against exact computations."""

import math

import pytest
from pyspark.sql import functions as F

from meterflow.operators import metrics, modeling
from meterflow.operators.outcomes import accepted_readings, as_table
from meterflow.sources import read_table


@pytest.fixture(scope="module")
def rows_mid(spark, data_root):
    rows = accepted_readings(read_table(spark, f"{data_root}/sf0.1", "queue_messages")).cache()
    yield rows
    rows.unpersist()


@pytest.fixture(scope="module")
def hourly_mid(rows_mid):
    h = metrics.gems_hourly_energy(rows_mid).cache()
    yield h
    h.unpersist()


def test_forecast_beats_seasonal_naive(hourly_mid):
    fc = modeling.forecast_building_load(hourly_mid)
    assert fc.where(F.col("forecast_kwh") < 0).count() == 0
    load = hourly_mid.groupBy("building_id", "hour").agg(F.sum("energy_kwh").alias("kwh"))
    week_before = load.select(
        "building_id", (F.col("hour") + F.expr("INTERVAL 7 DAYS")).alias("hour"), F.col("kwh").alias("naive")
    )
    j = fc.join(load, ["building_id", "hour"]).join(week_before, ["building_id", "hour"])
    r = j.agg(
        F.sum(F.abs(F.col("forecast_kwh") - F.col("kwh"))).alias("ours"),
        F.sum(F.abs(F.col("naive") - F.col("kwh"))).alias("naive"),
    ).first()
    assert r["ours"] is not None and r["ours"] <= r["naive"]


def test_approx_distinct_points_within_bounds(rows_mid):
    est = metrics.approx_distinct_points(rows_mid)
    exact = rows_mid.where(F.col("recorded_at").isNotNull()).groupBy(
        "building_id", F.to_date(F.col("recorded_at")).alias("day")
    ).agg(F.count_distinct("sensor_type", "measurement_point_id").alias("n"))
    j = est.join(exact, ["building_id", "day"], "full_outer").collect()
    for r in j:
        assert r["est_points"] is not None and r["n"] is not None
        allowed = 1 if r["n"] < 20 else 0.05 * r["n"]
        assert abs(r["est_points"] - r["n"]) <= allowed


def test_approx_iaq_percentiles_rank_band(rows_mid):
    got = {r["building_id"]: r for r in metrics.approx_iaq_percentiles(rows_mid).collect()}
    values = {}
    for r in as_table(rows_mid, "iaq").select("building_id", "value").collect():
        v = r["value"]
        if v is not None and not math.isnan(v) and v != -9999:
            values.setdefault(r["building_id"], []).append(v)
    assert set(got) == set(values)
    for b, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[b][col]]
            assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks), (b, col)


def test_kmeans_fixed_point(hourly_mid):
    clusters = modeling.cluster_load_profiles(hourly_mid, k=4)
    per_hod = hourly_mid.groupBy(
        "building_id", "measurement_point_id", (F.floor(F.unix_seconds("hour") / 3600) % 24).alias("h")
    ).agg(F.avg("energy_kwh").alias("e")).collect()
    prof = {}
    for r in per_hod:
        prof.setdefault((r["building_id"], r["measurement_point_id"]), {})[int(r["h"])] = r["e"]
    members = {}
    for r in clusters.collect():
        p = prof[(r["building_id"], r["measurement_point_id"])]
        total = sum(p.values())
        members.setdefault(r["cluster"], []).append([p[h] / total for h in range(24)])
    centres = {c: [sum(x[h] for x in ms) / len(ms) for h in range(24)] for c, ms in members.items()}
    for c, ms in members.items():
        for x in ms:
            d = {k: sum((a - b) ** 2 for a, b in zip(x, centre)) for k, centre in centres.items()}
            assert d[c] <= min(d.values()) + 1e-9


def test_power_anomalies_match_rule(rows_mid):
    import statistics

    g = as_table(rows_mid, "gems").select("building_id", "measurement_point_id", "recorded_at", "total_w").collect()
    pts = [r for r in g if r["recorded_at"] is not None and r["total_w"] is not None
           and not math.isnan(r["total_w"]) and r["total_w"] != -9999]
    groups = {1: {}, 2: {}, 3: {}}
    for r in pts:
        ts = int(r["recorded_at"].timestamp())
        hod, dow = (ts // 3600) % 24, (ts // 86400 + 3) % 7
        m = (r["building_id"], r["measurement_point_id"])
        for lvl, key in ((1, (m, hod, dow)), (2, (m, hod)), (3, m)):
            groups[lvl].setdefault(key, []).append(r["total_w"])
    want = set()
    for r in pts:
        ts = int(r["recorded_at"].timestamp())
        hod, dow = (ts // 3600) % 24, (ts // 86400 + 3) % 7
        m = (r["building_id"], r["measurement_point_id"])
        for lvl, key in ((1, (m, hod, dow)), (2, (m, hod)), (3, m)):
            vals = groups[lvl][key]
            if len(vals) >= 8:
                sd = statistics.stdev(vals)
                if sd > 0 and abs(r["total_w"] - statistics.fmean(vals)) / sd > 3.5:
                    want.add((m, ts))
                break
    got = {((r["building_id"], r["measurement_point_id"]), int(r["recorded_at"].timestamp()))
           for r in modeling.detect_power_anomalies(rows_mid).collect()}
    assert got == want


@pytest.mark.parametrize("model", [modeling.cluster_load_profiles, modeling.forecast_building_load])
def test_hourly_energy_is_worked_out_once(spark, model):
    """Hourly energy comes from decoding every message, so a model must not ask for it again and again."""
    seen, hours = spark.sparkContext.accumulator(0), 3 * 20 * 24
    noted = F.udf(lambda kwh: seen.add(1) or kwh, "double").asNondeterministic()
    hour, building = F.floor(F.col("id") / 3), F.col("id") % 3
    hourly = spark.range(hours).select(
        building.cast("string").alias("building_id"), F.lit("E1").alias("measurement_point_id"),
        F.timestamp_seconds(1772323200 + 3600 * hour).alias("hour"), noted((1 + (hour % 24) * building).cast("double")).alias("energy_kwh"),
    )
    assert len(model(hourly).collect()) in (3, 3 * 7 * 24)
    assert seen.value == hours
