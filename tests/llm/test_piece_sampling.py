"""Sampled cuts against all cuts of short texts."""

import collections
import itertools
import math
import os

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm import piece_sampling


@pytest.fixture(scope="module")
def cuts():
    return piece_sampling.Lattice(os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.VOCABULARY))


def all_cuts(cuts, word):
    """Every way to cut a word, as ids, with its weight."""
    if not word:
        return {(): 1.0}
    found = {}
    for size in range(1, len(word) + 1):
        if word[:size] in cuts.pieces or size == 1:
            ids, weight = [[cuts.pieces[word[:size]][0]], cuts.pieces[word[:size]][1]] if word[:size] in cuts.pieces else (
                [cuts.bytes[b] for b in word[:1].encode()], cuts.rare * len(word[:1].encode()))
            for rest, w in all_cuts(cuts, word[size:]).items():
                found[(*ids, *rest)] = found.get((*ids, *rest), 0) + math.exp(weight) * w
    return found


def drawn(cuts, text, keys, samples):
    nodes, offsets = cuts.words(pa.array([text] * len(keys)))
    return [[(tuple(cuts.ids(path).tolist()), p, chance) for path, p, chance in own] for own in piece_sampling.draw(cuts, nodes, offsets, np.array(keys, np.uint64), samples)]


@pytest.mark.parametrize("text", ["thing", "a\n, the", "中b", "in"])
def test_all_cuts_are_drawn_with_their_chances(cuts, text):
    words = ["▁" + text] if text != "a\n, the" else ["▁a", "\n,", "▁the"]
    every = {}
    for parts in itertools.product(*(all_cuts(cuts, word).items() for word in words)):
        ids = tuple(i for part, _ in parts for i in part)
        every[ids] = every.get(ids, 0) + math.prod(w for _, w in parts)
    total = sum(every.values())
    chance = {ids: w / total for ids, w in every.items()}
    rows = drawn(cuts, text, piece_sampling.mix(np.arange(6000, dtype=np.uint64)), 2)
    first, seen, weighted = collections.Counter(own[0][0] for own in rows), collections.Counter(), collections.Counter()
    for own in rows:
        assert len({ids for ids, *_ in own}) == len(own) == min(2, len(chance))
        for ids, p, inclusion in own:
            assert p == pytest.approx(math.log(chance[ids])) and 0 < inclusion <= 1
            seen[ids] += 1
            weighted[ids] += 1 / inclusion
    for ids, p in chance.items():
        pair = p + sum(q * p / (1 - q) for other, q in chance.items() if other != ids)
        assert first[ids] / 6000 == pytest.approx(p, abs=0.03) and seen[ids] / 6000 == pytest.approx(pair, abs=0.03)
        if p > 0.05:  # what inclusion is for: 1 / inclusion counts every cut once on average
            assert weighted[ids] / 6000 == pytest.approx(1, abs=0.25)
    whole = drawn(cuts, text, [5], len(chance) + 3)[0]
    assert {ids for ids, *_ in whole} <= set(chance) and sum(math.exp(p) for _, p, _ in whole) == pytest.approx(1, abs=1e-6)


def test_samples_do_not_depend_on_the_other_texts(cuts, monkeypatch):
    alone = drawn(cuts, "sampling without replacement", [3], 4)[0]
    other = piece_sampling.Lattice(os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.VOCABULARY))
    drawn(other, "some words before", [1, 2], 3)
    again = drawn(other, "sampling without replacement", [9, 3, 7], 4)[1]
    assert [ids for ids, *_ in alone] == [ids for ids, *_ in again] and len(set(alone)) == 4


def test_long_words_and_odd_characters_come_back(spark):
    texts = ["x" * 5000, "\U0001f600é\0\x7f" * 50, "a  b\n\n c ", "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = piece_sampling.sample_pieces(table, samples=3, seed=4).collect()
    assert all(r.restored for r in rows) and {r.doc_id for r in rows} == set(range(5))
