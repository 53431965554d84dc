"""Hard negatives against all pairs, on made-up vectors."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import hard_negatives
from meterflow.llm.hard_negatives import best, blocks_to_read, bounds, hilbert_places

SCHEMA = "vec_id long, label int, embedding array<float>, place string, windows string"


def all_pairs(rows, is_anchor, positives=5, negatives=10):
    rows = {i: (label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, label, vector in rows}
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][1], rows[b][1]))
    found = []
    for a in filter(is_anchor, rows):
        ranked = sorted((-score(a, b), b) for b in rows if b != a)
        for s, p in [x for x in ranked if rows[x[1]][0] == rows[a][0]][:positives]:
            near = [(n, t) for t, n in ranked if rows[n][0] != rows[a][0] and 30 * -s <= 100 * -t <= 90 * -s]
            found += [(a, p, k + 1, n, -s, -t) for k, (n, t) in enumerate(near[:negatives])]
    return found


@pytest.fixture(params=[(512, 1024), (7, 3)])
def sizes(request, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", request.param[0])
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", request.param[1])
    monkeypatch.setattr(hard_negatives, "BLOCKS_TOGETHER", 4)


def test_negatives_equal_all_pairs(spark, sizes):
    r = np.random.default_rng(3)
    centres = r.normal(size=(6, 5))
    rows = [(n, int(n % 3 if n % 5 else 0), (centres[n % 6] + 0.4 * r.normal(size=5)).round(1).tolist()) for n in range(240)]
    table = spark.createDataFrame([(*row, "p", "w") for row in rows], SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("id") % 9 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(all_pairs(rows, lambda i: i % 9 == 0)) and len(found) > 500


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.5]), (3, 2, [0.5, 0.0]), (4, 3, [])]
    left_out = [(5, None, [1.0, 0.0]), (6, 2, None), (7, 2, [0.5, None]), (8, 2, [0.5, nan]), (9, 2, [inf, 0.0]), (None, 2, [0.5, 0.0])]
    table = spark.createDataFrame([(*row, None, None) for row in rows + rows[:3] + left_out], SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 3, 65536, 32768)]
    assert hard_negatives.hard_negatives(table.limit(0), F.col("id") == 0).count() == 0
    assert hard_negatives.hard_negatives(table, F.col("id") == 99).count() == 0


def test_blocks_out_of_reach_are_not_read(spark):
    """Two far groups of vectors: windows reach only the blocks of one."""
    r = np.random.default_rng(5)
    vectors = [(n, [1.0, 0.0] if n % 2 else [0.0, 1.0]) for n in range(4000)]
    table = spark.createDataFrame([(n, n % 4 // 2, [x + float(r.uniform(0, 0.05)) for x in v]) for n, v in vectors], "vec_id long, label int, embedding array<float>")
    rows, width = hard_negatives._placed(hard_negatives._vectors(table, 256))
    blocks = hard_negatives.stored(hard_negatives._packs(rows, 100, width), "blocks")
    groups = hard_negatives.stored(hard_negatives._packs(rows.where("id = 1"), 100, width), "anchors")
    window = F.array(F.struct(*(F.lit(v).cast("long").alias(k) for k, v in {"anchor": 1, "positive": 3, "score": 70000, "low": 40000, "high": 90000}.items())))
    read = blocks_to_read(groups.withColumn("windows", window), blocks, width).count()
    assert 8 <= read <= 14 and blocks.count() >= 40


def test_curve_visits_every_cell_in_single_steps():
    for axes, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        place = hilbert_places(cells, bits)
        assert sorted(place.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_and_ties():
    r = np.random.default_rng(1)
    vectors, block = r.integers(-9, 9, (20, 6)), r.integers(-9, 9, (30, 6))
    least, most = bounds(vectors, block.min(axis=0)[None], block.max(axis=0)[None])
    scores = vectors @ block.T
    assert (scores >= least).all() and (scores <= most).all()
    assert best(np.array([5, 7, 5, 5, 9]), np.array([4, 1, 2, 3, 0]), 0, 8, 3).tolist() == [1, 2, 3]
    large = np.array([[2**31 - 1, 5]])
    assert hard_negatives.product(large, large)[0, 0] == (2**31 - 1) ** 2 + 25
