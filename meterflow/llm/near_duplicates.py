"""Groups documents whose sets of word shingles are nearly equal.

1. Every text's shingle set gets a fast similarity sketch: rounds of hashing place its
   elements into bins, and from a certain round on each round serves one bin, so that every
   coordinate is filled whatever the set's size.
2. Equal sets are merged.  Coordinates are read in bands; sets that agree on a whole band
   may be similar.  Bands connect such sets to families.
3. Within a family the full sets are compared, block by block, and only links that hold
   there connect documents.

The number of bands follows from the threshold: a pair at the threshold is missed with a
probability below one in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.components import components
from meterflow.llm.tables import documents, stored
from meterflow.llm.texts import LOWER, mix, runs, word_hashes, words

#: Coordinates of a sketch.
COORDINATES = 192
#: Documents, and shingles of all their sets together, that are compared in one block.
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 2_000_000


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's set of shingles as sorted 64-bit hashes: ``width`` neighbouring words, in lower case.

    A text with fewer words is one shingle, one without words has none.
    """
    for _, data, offsets in runs(column):
        data = LOWER[data]
        begins, ends, first = words(data, offsets)
        hashes = word_hashes(data, begins, ends)
        joined = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for k in range(width):
            joined = mix(joined + hashes[k : len(joined) + k] + np.uint64(k + 1))
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width or a == b:
                yield np.unique(joined[a : max(a, b - width + 1)])
            else:
                whole = np.zeros(1, np.uint64)
                for k in range(a, b):
                    whole = mix(whole + hashes[k])
                yield whole


def similarity_sketch(items: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """A sketch of a non-empty set; two sets agree on a coordinate with the probability of their Jaccard similarity.

    In each of the first ``size`` rounds every element falls into a hashed bin, in each of the next
    ``size`` rounds all fall into one bin, in turn.  A bin keeps the smallest value of its earliest
    round.  Several rounds are computed at once; later ones never change a filled bin.
    """
    sketch, done = np.full(size, np.iinfo(np.uint64).max), 0
    ahead = int(size * (np.log(size) + 3))
    while done < 2 * size and (done == 0 or sketch.max() == np.iinfo(np.uint64).max):
        rounds = np.arange(done, min(2 * size, done + max(1, -(-ahead // len(items)))), dtype=np.uint64)[:, None]
        hashed = mix(items[None, :] + (rounds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        bins = ((hashed >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        bins = np.where(rounds < size, bins, rounds - np.uint64(size) * (rounds >= size))
        np.minimum.at(sketch, bins.ravel().astype(np.int64), ((rounds << np.uint64(32)) | (hashed & np.uint64(0xFFFFFFFF))).ravel())
        done += len(rounds)
    return sketch


def band_rows(threshold: float, size: int = COORDINATES) -> int:
    """Coordinates per band: as many as keep the risk to miss a pair at the threshold under one in a million."""
    return max([1, *(r for r in range(1, size) if (1 - threshold**r) ** (size // r) < 1e-6)])


def _sketched(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """(doc_id, n_shingles, set_id, bands) of each document; without words, the last two are null."""
    rows = band_rows(threshold)
    bands = COORDINATES // rows

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            sizes, ids, keys = [], [], []
            for items in shingle_sets(batch.column(1), width):
                sizes.append(len(items))
                if not len(items):
                    ids.append(None)
                    keys.append(None)
                    continue
                ids.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest())
                values = similarity_sketch(items)[: bands * rows].reshape(bands, rows)
                key = place
                for k in range(rows):
                    key = mix(key + values[:, k])
                keys.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sketched, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def linked_pairs(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links between sets with at least the given Jaccard similarity, as few as connect all that are linked."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), column[b - 1] - low + 1), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    share, common = Fraction(threshold).limit_denominator(10_000), common.astype(np.int64)
    linked = share.denominator * common >= share.numerator * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, False)
    left, found = np.ones(len(sets), bool), []
    for start in range(len(sets)):
        queue = [start] if left[start] else []
        left[start] = False
        while queue:
            k = queue.pop()
            new = np.flatnonzero(linked[k] & left)
            left[new] = False
            found += [(k, int(n)) for n in new]
            queue += new.tolist()
    return found


def near_duplicates(docs: DataFrame, *, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id it is linked to, over any path) and kept.

    Two documents are linked if their sets of distinct ``width``-word shingles have a Jaccard
    similarity of at least ``threshold``.  Documents without words (null, empty, white space) are
    linked with nothing.  ``kept`` marks one id per component.  Rows that repeat an id stand or fall
    together.  A row without an id takes the component of its equals; alone, it has none and is kept.
    Columns other than doc_id and text are not read.
    """
    sketched = stored(_sketched(docs, width, threshold), "sketches")
    sets = stored(sketched.where("set_id is not null and doc_id is not null").groupBy("set_id")
                  .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")), "sets")
    banded = sets.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").drop("last")
    families = stored(components(banded.join(hubs, "band").where("node <> hub").select("node", "hub").distinct()), "families")
    links = _links(docs, sets, families, width, threshold)
    named = sets.select("set_id", "node").join(components(links), "node", "left")
    found = sketched.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.coalesce("component", "node", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _links(docs: DataFrame, sets: DataFrame, families: DataFrame, width: int, threshold: float) -> DataFrame:
    """Pairs of ids that connect all documents linked within the families.

    A family with more rows or shingles than a block takes is dealt to several parts, and every pair
    of parts meets in one block.  Small families share blocks.
    """
    members = families.join(sets.groupBy("node").agg(F.sum("size").alias("size")), "node")
    sizes = members.groupBy(F.col("component").alias("family")).agg(F.count("*").alias("rows"), F.sum("size").alias("all")).select(
        "family", F.ceil(F.greatest(F.col("rows") / (BLOCK_ROWS / 2), F.col("all") / (BLOCK_SHINGLES / 2))).alias("parts"), "all")
    total = sizes.agg(F.sum("all")).first()[0] or 0
    blocks = total // (BLOCK_SHINGLES // 4) + 1
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (members.withColumnRenamed("component", "family").join(sizes, "family")
             .select("node", "family", "parts", part.alias("own"), other.alias("other"))
             .where("parts = 1 or own <> other")
             .select("node", "family", F.when(F.col("parts") == 1, F.array(F.pmod(F.xxhash64("family"), F.lit(blocks)), F.lit(-1), F.lit(-1)))
                     .otherwise(F.array("family", F.least("own", "other"), F.greatest("own", "other"))).alias("block")))

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["family", "node"], kind="stable").reset_index(drop=True)
        sets, nodes = list(shingle_sets(pa.array(rows["text"], pa.string()), width)), rows["node"].to_numpy()
        family = rows["family"].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], family[1:] != family[:-1], [True]]))
        found = [(nodes[a + i], nodes[a + j]) for a, b in zip(edges[:-1], edges[1:]) if b - a > 1 for i, j in linked_pairs(sets[a:b], threshold)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))
    return (texts.join(dealt, "node").select("family", "node", "text", "block").groupBy("block")
            .applyInPandas(compared, "a long, b long"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents of a folder: three-word shingles, similarity of at least 0.85."""
    return near_duplicates(documents(spark, data_dir), width=3, threshold=0.85)
