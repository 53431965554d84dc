"""Mines hard negatives: vectors of another label that are close to an anchor, but not as close as its positives.

1. The vectors of each label are sorted along a Hilbert curve and packed into blocks, which are written as Parquet
   with the least and the greatest value of every dimension.
2. Each anchor finds its positives in the blocks of its own label.  A positive's score sets a window of scores.
3. Interval arithmetic on the blocks' values bounds the scores that an anchor can have in a block.  Only blocks that
   can reach a window of an anchor are read for it, and compared in full.

Anchors are a small part of all rows, which the caller chooses; they are compared in groups, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meterflow.llm.tables import stored

#: Components are rounded down to this part of one.
SCALE = 256
#: Vectors in a block, blocks that one task compares with a group of anchors, and anchors in a group.
BLOCK_ROWS, BLOCKS_TOGETHER, GROUP_ROWS = 512, 32, 1024
#: The curve runs through so many dimensions, each cut into a power of two of steps.
AXES, BITS = 10, 6
#: Scores that are held at once.
SCORES_TOGETHER = 1 << 21

_WINDOWS = "array<struct<anchor:long,positive:long,score:long,low:long,high:long>>"
_PACKED = "ids binary, kind string, matrix binary, low binary, high binary"


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point (a row of whole numbers below 2**bits) on the Hilbert curve through the grid."""
    x = points.T.astype(np.uint64)
    is_set = lambda values, bit: (values >> np.uint64(bit)) & np.uint64(1) == 1
    below = [np.uint64((1 << bit) - 1) for bit in range(bits)]
    for bit in range(bits - 1, 0, -1):
        for k in range(len(x)):
            upper = is_set(x[k], bit)
            swapped = np.where(upper, np.uint64(0), (x[0] ^ x[k]) & below[bit])
            x[0] ^= np.where(upper, below[bit], swapped)
            if k:
                x[k] ^= swapped
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turned = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(is_set(x[-1], bit), below[bit], np.uint64(0))
    x ^= turned
    place = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for k in range(len(x)):
            place = (place << np.uint64(1)) | is_set(x[k], bit)
    return place


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of one width; shorter lists are filled up with zeros."""
    sizes = np.asarray(column.value_lengths(), np.int64)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _bytes(values: np.ndarray) -> tuple[str, bytes]:
    """A matrix in the shortest integers that hold it."""
    most = max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0))))
    kind = next(kind for kind in ("<i2", "<i4", "<i8") if most <= np.iinfo(kind).max)
    return kind, values.astype(kind).tobytes()


def _unpacked(row: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], "<i8")
    return ids, np.frombuffer(row["matrix"], row["kind"]).reshape(len(ids), width).astype(np.int64)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two sets of whole vectors; exact below 2**63."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product that each vector can have with anything between ``low`` and ``high``."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return product(up, low) + product(down, high), product(up, high) + product(down, low)


def best(scores: np.ndarray, ids: np.ndarray, low: int, high: int, most: int) -> np.ndarray:
    """Where the highest scores within a window are, the highest first, ties by smaller id."""
    at = np.flatnonzero((scores >= low) & (scores <= high))
    if len(at) > most:
        at = at[scores[at] >= np.partition(scores[at], len(at) - most)[len(at) - most]]
    return at[np.lexsort((ids[at], -scores[at]))[:most]]


def _packs(rows: DataFrame, size: int, width: int) -> DataFrame:
    """Sorted vectors packed together, at most ``size`` of one label in a row: (pack, label, ids, matrix and its range)."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, now = np.zeros(0, np.int64), np.zeros((0, width), np.int64), None

        def pack(n: int) -> pa.RecordBatch:
            nonlocal ids, vectors
            part, kind_and_data = vectors[:n], _bytes(vectors[:n])
            row = [now, ids[:n].astype("<i8").tobytes(), *kind_and_data, part.min(axis=0).astype("<i8").tobytes(), part.max(axis=0).astype("<i8").tobytes()]
            ids, vectors = ids[n:], vectors[n:]
            return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, [label, pa.binary(), pa.string(), *[pa.binary()] * 3])], names)

        names = ["label", *(column.split()[0] for column in _PACKED.split(", "))]
        for batch in batches:
            label = batch.column(1).type
            labels, own, data = batch.column(1).to_pylist(), batch.column(0).to_numpy(), _matrix(batch.column(2), width)
            edges = [k for k in range(1, len(labels)) if labels[k] != labels[k - 1]]
            for a, b in zip([0, *edges], [*edges, len(labels)]):
                if len(ids) and labels[a] != now:
                    yield pack(len(ids))
                now, ids, vectors = labels[a], np.concatenate([ids, own[a:b]]), np.concatenate([vectors, data[a:b]])
                while len(ids) >= size:
                    yield pack(size)
        if len(ids):
            yield pack(len(ids))

    kind = rows.schema["label"].dataType.simpleString()
    ordered = rows.repartitionByRange("label", "place", "id").sortWithinPartitions("label", "place", "id").select("id", "label", "vector")
    return ordered.mapInArrow(packed, f"label {kind}, {_PACKED}").withColumn("pack", F.monotonically_increasing_id())


def _vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(id, label, vector in whole numbers), one row per id, without rows that take no part."""
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    return (vectors.where(usable).select(F.col("vec_id").cast("long").alias("id"), "label", whole.alias("vector"))
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector"))


def _placed(rows: DataFrame) -> tuple[DataFrame, int]:
    """The rows with their place on the curve, and the number of dimensions."""
    axis = lambda k: F.get("vector", F.lit(k))
    found = rows.agg(F.max(F.size("vector")).alias("width"), F.array(*(F.min(axis(k)) for k in range(AXES))).alias("low"), F.array(*(F.max(axis(k)) for k in range(AXES))).alias("high")).first()
    width, used = found.width or 0, min(AXES, found.width or 0)
    low, high = np.array(found.low[:used], np.float64), np.array(found.high[:used], np.float64)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = (_matrix(batch.column(2), width)[:, :used] - low) / np.maximum(high - low, 1) * (1 << BITS)
            place = hilbert_places(np.clip(steps, 0, (1 << BITS) - 1), BITS) if used else np.zeros(len(batch), np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place.view(np.int64))], [*batch.schema.names, "place"])

    return rows.mapInArrow(placed, StructType([*rows.schema, *_fields("place long")])), width


def _fields(text: str) -> list[StructField]:
    return StructType.fromDDL(text).fields


def _compared(groups: DataFrame, reads: DataFrame, blocks: DataFrame, width: int, most: int) -> DataFrame:
    """For each window of each group's anchors, the best rows of the blocks that the group reads.

    Without windows, each anchor has one that takes any score.
    ``reads`` has (pack, part, block).  What a part's blocks give is bounded; the caller takes the best of all parts.
    """

    def compared(blocks: pa.Table, groups: pa.Table) -> pa.Table:
        group = groups.to_pylist()[0]
        parts = [_unpacked(row, width) for row in blocks.to_pylist()]
        ids, matrix = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        anchors, vectors = _unpacked(group, width)
        windows: dict[int, list] = {}
        for window in group["windows"] or ({"anchor": anchor, "positive": anchor, "score": 0, "low": -(2**63), "high": 2**63 - 1} for anchor in anchors.tolist()):
            windows.setdefault(window["anchor"], []).append(window)
        found, step = [], max(1, SCORES_TOGETHER // len(ids))
        for first in range(0, len(anchors), step):
            for anchor, scores in zip(anchors[first : first + step].tolist(), product(vectors[first : first + step], matrix)):
                for window in windows.get(anchor, ()):
                    at = best(scores, ids, window["low"], window["high"], most + 1)
                    at = at[ids[at] != anchor][:most]
                    found.append((np.full(len(at), anchor), np.full(len(at), window["positive"]), np.full(len(at), window["score"]), ids[at], scores[at]))
        columns = [np.concatenate(column) for column in zip(*found)] if found else [np.zeros(0, np.int64)] * 5
        return pa.table([pa.array(column, pa.int64()) for column in [np.full(len(columns[0]), group["asking_pack"]), *columns]], ["pack", "anchor", "positive", "score", "id", "own_score"])

    wanted = reads.join(blocks.select(F.col("pack").alias("block"), "ids", "kind", "matrix"), "block")
    asking = reads.select("pack", "part").distinct().join(groups.select("pack", "ids", "kind", "matrix", "windows"), "pack")
    asking = asking.select(*(F.col(name).alias(f"asking_{name}" if name in ("pack", "part") else name) for name in asking.columns))
    return wanted.groupBy("pack", "part").cogroup(asking.groupBy("asking_pack", "asking_part")).applyInArrow(compared, "pack long, anchor long, positive long, score long, id long, own_score long")


def blocks_to_read(groups: DataFrame, blocks: DataFrame, width: int) -> DataFrame:
    """(pack, part, block): the blocks of other labels in which a group's anchors can find a score within a window."""
    parts = -(-blocks.count() // BLOCKS_TOGETHER) or 1
    part = F.pmod(F.xxhash64("pack"), F.lit(parts))
    zones = blocks.groupBy(part.alias("part")).agg(F.collect_list(F.struct(F.col("pack").alias("block"), F.col("label").cast("string").alias("label"), "low", "high")).alias("zones"))
    asking = groups.select("pack", F.col("label").cast("string").alias("label"), "ids", "kind", "matrix", "windows", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                zones = [zone for zone in row["zones"] if zone["label"] != row["label"]]
                anchors, vectors = _unpacked(row, width)
                place = {anchor: k for k, anchor in enumerate(anchors.tolist())}
                if zones and row["windows"]:
                    least, most = bounds(vectors, *(np.array([np.frombuffer(zone[side], "<i8") for zone in zones]) for side in ("low", "high")))
                    at, low, high = (np.array(column) for column in zip(*((place[w["anchor"]], w["low"], w["high"]) for w in row["windows"])))
                    reached = ((most[at] >= low[:, None]) & (least[at] <= high[:, None])).any(axis=0)
                    out += [(row["pack"], row["part"], zones[k]["block"]) for k in np.flatnonzero(reached)]
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in out], pa.int64()) for k in range(3)], ["pack", "part", "block"])

    return asking.join(zones, "part").mapInArrow(chosen, "pack long, part long, block long")


def hard_negatives(vectors: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = SCALE) -> DataFrame:
    """For each anchor and positive up to ``negatives`` rows: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label and embedding; ``anchors`` is a condition on ``id``.  A score is the inner
    product of two vectors whose components were multiplied by ``scale`` and rounded down.  An anchor's positives are
    the other rows of its label with the highest scores.  Negatives have another label and a score of
    ``window`` hundredths of the positive's, both ends included; the highest come first.  Ties go by smaller id.

    Rows with a null id, label, vector or component, or one that is not finite, take no part.  Of rows that repeat
    an id, the one with the smallest label and vector counts.  Shorter vectors are filled up with zeros.  An anchor
    without positives, or a positive without negatives, has no rows.  Other columns are not read.
    """
    rows, width = _placed(_vectors(vectors, scale))
    blocks = stored(_packs(rows, BLOCK_ROWS, width), "blocks")
    groups = stored(_packs(rows.where(anchors), GROUP_ROWS, width), "anchors")

    part = F.floor(F.row_number().over(Window.partitionBy("label").orderBy("pack")) / BLOCKS_TOGETHER)
    same = groups.select("pack", "label").join(blocks.select("label", F.col("pack").alias("block"), part.alias("part")), "label").select("pack", "part", "block")
    near = _compared(groups.withColumn("windows", F.lit(None).cast(_WINDOWS)), same, blocks, width, positives)
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("own_score"), "id"))).where(F.col("place") <= positives)

    down = lambda hundredths: F.call_function("div", hundredths - F.pmod(hundredths, F.lit(100)), F.lit(100))
    low, high = -down(-window[0] * F.col("own_score")), down(window[1] * F.col("own_score"))
    wanted = near.groupBy("pack").agg(F.collect_list(F.struct("anchor", F.col("id").alias("positive"), F.col("own_score").alias("score"), low.alias("low"), high.alias("high"))).alias("windows"))
    groups = stored(groups.join(wanted, "pack"), "windows")
    found = _compared(groups, stored(blocks_to_read(groups, blocks, width), "reads"), blocks, width, negatives)
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("own_score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("positive_score"), F.col("own_score").alias("negative_score"))
