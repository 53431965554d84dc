"""Samples different ways to cut a text into the pieces of a SentencePiece vocabulary, and joins them again.

All cuts of a text form a lattice.  Pieces never reach over a space, so the lattice is a chain of words, and
sums over all cuts of the rest of a word give each next piece its chance.  A* search draws from the lattice
without replacement: each set of cuts has a Gumbel-perturbed score that bounds all cuts in it, the best set is opened
first, and what is left of it is split at the first piece that is another one.  The best scores are then a
sample without replacement, and the score after the last gives each drawn cut its chance of inclusion.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterflow.llm.tables import documents
from meterflow.llm.texts import WordMemory, gathered, mix, slices, text_bytes

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
SAMPLES = 2
#: Words whose lattices a worker remembers.
REMEMBERED = 250_000
#: A line feed starts a new word too; this mark before it tells that no space stood there.
_LINE = "\0\n"

_STEP, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Lattice:
    """The vocabulary's pieces with their probabilities, and the lattices of the words met.

    The vocabulary ranks its pieces but has no probabilities; they are taken to follow Zipf's law.
    A character that is no piece is written as its bytes, together one step in the lattice.

    A node is a place in a word.  The steps to take from it lie side by side from ``first`` on, the longest piece first:
    ``upto`` is the running sum of their chances, ``log`` the chance, ``after`` the next node (-1 at the word's end)
    and ``piece`` the id (or, for a character without one, -1 minus its code).
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        usable = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) and model.id_to_piece(i).strip(SPACE)]
        spread = 10 + np.arange(len(usable))
        weight = -np.log(spread) - np.log((1 / spread).sum())
        order = sorted(usable, key=lambda i: -model.get_score(i))
        self.pieces = {model.id_to_piece(i): (i, w) for i, w in zip(order, weight.tolist())}
        self.pieces[SPACE] = self.pieces.get(SPACE, (model.piece_to_id(SPACE), float(weight[0])))
        self.rare = float(weight[-1])
        for b in range(128):
            self.pieces.setdefault(chr(b), (self.bytes[b], self.rare))
        self.longest = max(map(len, self.pieces))
        hashes = np.array([reduce(lambda h, c: (h * int(_STEP) + ord(c) + 1) % (1 << 64), piece, 0) for piece in self.pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.hashed = hashes[order], np.array(list(self.pieces.values()))[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.hashes * _SPREAD) >> np.uint64(44)] = True
        of = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in self.pieces.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        parts = [of.get(i, b"") for i in range(size)]
        self.letters, self.letter_offsets = np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        self.memory = WordMemory(most=REMEMBERED)

    def forget(self) -> None:
        self.starts, self.first, self.after, self.piece = (np.zeros(0, np.int32) for _ in range(4))
        self.upto, self.log = np.zeros(0, np.float32), np.zeros(0, np.float32)

    def steps(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All pieces that stand in words: start, length, id and log weight.

        ``codes`` are the words' characters in a row, ``left`` how many of its word each starts.
        """
        found, hashes = [], np.zeros(len(codes), np.uint64)
        for size in range(1, min(self.longest, int(left.max(initial=0))) + 1):
            fits = len(codes) - size + 1
            hashes = hashes[:fits] * _STEP + codes[size - 1 :].astype(np.uint64) + np.uint64(1)
            at = np.flatnonzero(self.maybe[(hashes * _SPREAD) >> np.uint64(44)] & (left[:fits] >= size))
            place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
            hit = self.hashes[place] == hashes[at]
            at, place = at[hit], place[hit]
            found.append((at, np.full(len(at), size), self.hashed[place, 0].astype(np.int64), self.hashed[place, 1]))
            if size == 1:
                other = np.ones(len(codes), bool)
                other[at] = False
                other = np.flatnonzero(other)
                width = 2 + (codes[other] > 0x7FF).astype(np.int64) + (codes[other] > 0xFFFF)
                found.append((other, np.ones(len(other), np.int64), -1 - codes[other].astype(np.int64), self.rare * width))
        return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 4

    def learn(self, words: list[str]) -> None:
        """Adds the lattices of new words."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum(sizes)
        left = np.repeat(ends, sizes) - np.arange(len(codes))
        start, size, piece, weight = self.steps(codes, left)
        # From the words' ends back: a node's sum needs those of the nodes behind it.
        order = np.argsort(left[start] << 40 | start << 8 | 255 - size)
        start, size, piece, weight = start[order], size[order], piece[order], weight[order]
        first = np.flatnonzero(np.diff(start, prepend=-1))
        levels = np.searchsorted(left[start[first]], np.arange(1, int(left.max(initial=0)) + 2))
        behind = np.where(left[start] == size, len(codes), start + size)
        stop, total = np.append(first, len(start)), np.zeros(len(codes) + 1)
        for a, b in zip(levels[:-1], levels[1:]):
            low, high = stop[a], stop[b]
            total[start[first[a:b]]] = np.logaddexp.reduceat(weight[low:high] + total[behind[low:high]], first[a:b] - low)
        log = weight + total[behind] - total[start]
        upto = np.cumsum(np.exp(log))
        upto -= np.repeat(np.concatenate([[0], upto[stop[1:-1] - 1]])[: len(first)], np.diff(stop))
        upto[stop[1:] - 1] = 2  # above any random number, whatever the rounding
        place, nodes, steps = np.zeros(len(codes), np.int32), len(self.first), len(self.log)
        place[start[first]] = first + steps
        added = (nodes + ends - sizes, place, np.where(behind == len(codes), -1, nodes + behind), piece, upto, log)
        names = ("starts", "first", "after", "piece", "upto", "log")
        for name, new in zip(names, added):
            old = getattr(self, name)
            setattr(self, name, np.concatenate([old, new.astype(old.dtype)]))

    def words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The first node of each word of all texts in a row, and the offset at which each text's start."""
        texts = pc.fill_null(column.cast(pa.large_string()), "")
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " " + _LINE), " ")
        coded = words.flatten().dictionary_encode()
        places, new, anew = self.memory.place(coded.dictionary)
        if anew:
            self.forget()
        self.learn([word[1:] if word.startswith(_LINE) else SPACE + word for word in new])
        ends = np.asarray(words.offsets, np.int64)
        return self.starts[places[coded.indices.to_numpy()]], ends - ends[0]

    def walk(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draws pieces from each node to the end of its word: the steps in a row, and each node's offset.

        ``keys`` are random numbers, one per node; -1 as a node has no steps.
        """
        taken, active, size = [], np.flatnonzero(nodes >= 0), np.zeros(len(nodes), np.int64)
        now, keys = nodes[active], keys[active]
        while len(active):
            keys = mix(keys + _STEP)
            step, random = self.first[now], _uniform(keys)
            later = np.flatnonzero(self.upto[step] <= random)
            while len(later):
                step[later] += 1
                later = later[self.upto[step[later]] <= random[later]]
            taken.append((active, step))
            size[active] += 1
            now = self.after[step]
            on = now >= 0
            active, now, keys = active[on], now[on], keys[on]
        ends = np.concatenate([[0], np.cumsum(size)])
        steps = np.zeros(ends[-1], np.int64)
        for k, (nodes_of_step, step) in enumerate(taken):
            steps[ends[nodes_of_step] + k] = step
        return steps, ends

    def others(self, node: int, without: tuple[int, ...]) -> tuple[int, np.ndarray]:
        """The first step from a node, and the chance of each, 0 for the given ones."""
        first = int(self.first[node])
        size = 1 + int(np.argmax(self.upto[first : first + self.longest + 1] == 2))
        chance = np.exp(self.log[first : first + size].astype(np.float64))
        chance[np.array(without) - first] = 0
        return first, chance

    def ids(self, steps: np.ndarray) -> np.ndarray:
        """The piece ids of drawn steps."""
        ids = self.piece[steps]
        if (ids >= 0).all():
            return ids
        return np.array([i for own in ids.tolist() for i in ([own] if own >= 0 else [self.bytes[b] for b in chr(-1 - own).encode("utf-8", "surrogatepass")])], np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text, in UTF-8, that a cut came from."""
        return gathered(self.letters, self.letter_offsets, ids)[0].tobytes()[1:]


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, both excluded."""
    return ((keys >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


@lru_cache(maxsize=2)
def lattice(path: str) -> Lattice:
    return Lattice(path)


class Draws:
    """The search over one text's cuts.

    An open set holds all cuts that start with some steps and then have none of certain next ones.  Its heap
    entry is (minus the perturbed score, turn, the path it was split from, length of the common start, next steps
    left out).
    """

    def __init__(self, cuts: Lattice, nodes: np.ndarray, key: np.uint64, samples: int):
        self.cuts, self.nodes, self.samples = cuts, nodes, samples
        self.key, self.turn = key, 0
        self.found: list[tuple[np.ndarray, float]] = []
        self.bound = float(np.log(-np.log1p(-_uniform(mix(np.array([key]))))[0]))
        self.open: list[tuple] = []
        self.path, self.size, self.without = np.zeros(0, np.int64), 0, ()

    def wanted(self) -> np.ndarray:
        """The nodes from which the next path has to be drawn; those of words that stay as they are are left out."""
        self.begin = self.path[: self.size]
        if not self.without:
            return self.nodes
        self.turn += 1
        finished = int((self.cuts.after[self.begin] < 0).sum())
        before = self.cuts.after[self.begin[-1:]]
        self.node = int(before[0]) if len(before) and before[0] >= 0 else int(self.nodes[finished])
        first, chance = self.cuts.others(self.node, self.without)
        upto = np.cumsum(chance)
        step = int(np.searchsorted(upto, _uniform(mix(np.array([self.key ^ np.uint64(self.turn)])))[0] * upto[-1], "right"))
        step = first + min(step, int(np.flatnonzero(chance)[-1]))
        self.begin = np.append(self.begin, step)
        finished += self.cuts.after[step] < 0
        rest = self.nodes[finished:].copy()
        if self.cuts.after[step] >= 0:
            rest[0] = self.cuts.after[step]
        return rest

    def take(self, steps: np.ndarray) -> bool:
        """Adds the drawn path and splits what is left of its set; whether another path is wanted."""
        path = np.concatenate([self.begin, steps])
        own = self.cuts.log[path].astype(np.float64)
        self.found.append((path, float(own.sum())))
        at = self.size
        rest = -np.expm1(np.minimum(own[at:], 0.0))
        if self.without:
            rest[0] = self.cuts.others(self.node, (*self.without, int(path[at])))[1].sum()
        rest[rest < 1e-12] = 0
        self.turn += 1
        noise = -np.log1p(-_uniform(mix(np.arange(len(rest), dtype=np.uint64) * _SPREAD + mix(np.array([self.key ^ np.uint64(self.turn)])))))
        with np.errstate(divide="ignore", over="ignore"):
            mass = np.cumsum(own)[at:] - own[at:] + np.log(rest)
            score = mass - np.log(np.exp(mass + self.bound) + noise)
        most = self.samples - len(self.found) + 1
        for k in np.argpartition(-score, most - 1)[:most] if len(score) > most else range(len(score)):
            if np.isfinite(mass[k]):
                self.turn += 1
                heapq.heappush(self.open, (-float(score[k]), self.turn, path, at + int(k), (int(path[at + k]), *(self.without if k == 0 else ()))))
        if not self.open:
            self.bound = None
            return False
        self.bound, _, self.path, self.size, self.without = heapq.heappop(self.open)
        return len(self.found) < self.samples

    def results(self) -> list[tuple[np.ndarray, float, float]]:
        """(steps, log probability, chance of inclusion) of each path; if there are no others, the chance is 1."""
        chance = lambda p: 1.0 if self.bound is None else float(-np.expm1(-np.exp(min(p + self.bound, 700.0))))
        return [(path, p, chance(p)) for path, p in self.found]


def draw(cuts: Lattice, nodes: np.ndarray, offsets: np.ndarray, keys: np.ndarray, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """Different paths through each text's lattice, drawn without replacement, for many texts at once.

    ``nodes`` are the first nodes of the texts' words in a row, ``keys`` a random number per text.
    """
    texts = [Draws(cuts, nodes[a:b], key, samples) for a, b, key in zip(offsets[:-1], offsets[1:], keys)]
    active, turn = texts, 0
    while active:
        wanted = [text.wanted() for text in active]
        sizes = np.array([len(own) for own in wanted])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        turn += 1
        place = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
        random = mix(np.repeat(mix(np.array([text.key for text in active], np.uint64) ^ np.uint64(turn)), sizes) + place.astype(np.uint64) * _STEP)
        steps, at = cuts.walk(np.concatenate(wanted), random)
        active = [text for text, a, b in zip(active, ends[:-1], ends[1:]) if text.take(steps[at[a] : at[b]])]
    return [text.results() for text in texts]


def sample_pieces(docs: DataFrame, *, vocabulary: str | None = None, samples: int = SAMPLES, seed: int = 0) -> DataFrame:
    """``samples`` rows per document, fewer if its text has fewer cuts: different ways to cut the whole text.

    doc_id; sample (from 0, in the order drawn); n_pieces; log_probability; inclusion (the chance to be among
    the samples); restored (whether the pieces give back the text); piece_ids (little-endian 32-bit
    integers).  Equal ids and seeds give equal samples.  A null text counts as empty; an empty one is a single
    space mark.  ``vocabulary`` is a model file that every executor can read, by default that in the folder
    TOKENIZER_DIR.  Columns other than doc_id and text are not read.
    """

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = lattice(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        for batch in slices(batches, 500):
            nodes, first = cuts.words(batch.column(1))
            data, at = text_bytes(batch.column(1))
            ids_of_rows = batch.column(0).to_pylist()
            keys = mix(np.array([(key or 0) % (1 << 64) for key in ids_of_rows], np.uint64) + np.array([2 * seed + (key is None) for key in ids_of_rows], np.uint64) * _SPREAD)
            rows = []
            for k, (key, paths) in enumerate(zip(ids_of_rows, draw(cuts, nodes, first, keys, samples))):
                text = data[at[k] : at[k + 1]].tobytes()
                for n, (path, probability, chance) in enumerate(paths):
                    ids = cuts.ids(path)
                    rows.append((key, n, len(ids), probability, chance, cuts.decode(ids) == text, ids.astype("<i4").tobytes()))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, kinds)],
                                             ["doc_id", "sample", "n_pieces", "log_probability", "inclusion", "restored", "piece_ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sampled, "doc_id long, sample int, n_pieces long, log_probability double, inclusion double, restored boolean, piece_ids binary")


def sampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two different cuts of every document of a folder; a checksum stands for each cut's ids."""
    return sample_pieces(documents(spark, data_dir)).withColumn("piece_ids", F.crc32("piece_ids")).withColumnRenamed("piece_ids", "ids_crc32")
