"""Packs documents into token sequences of one length, in order, with few bad cuts.

The documents of a partition form one stream of tokens.  Dynamic programming chooses where to
cut it: a sequence costs its padding, plus a penalty if it ends inside a document, which is
higher inside a sentence.  The best previous cut is the minimum over a sliding window, which a
monotone queue keeps at hand, so the time is linear in the number of possible cuts.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm.tables import documents
from meterflow.llm.texts import WordMemory, gathered, slices

LENGTH = 4096
END_OF_DOCUMENT = 2
VOCABULARY = "word_bpe_49k.json"
#: In tokens of padding: what a cut between two sentences, or within one, may save at least.
SENTENCE_CUT, WORD_CUT = 4, 16
#: Within long sentences, a cut is possible after every so many tokens.
STEP = 32
#: Tokens that are cut at a time.
STREAM = 64 * LENGTH

#: Words in these letters are a single unit of the vocabulary's own splitting, also before punctuation.
_PLAIN = re.compile(r"([a-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([.,;:!?]*)")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in plain)}


class WordTokenizer:
    """Token ids of whole text columns; a word met before is looked up instead of encoded again.

    The vocabulary splits at white space first, so a text's ids are those of its words in a row.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        ends = [t for t in self.tokenizer.get_vocab() if re.fullmatch(r"[.!?]+(</w>)?", t)]
        self.sentence_end = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.sentence_end[[self.tokenizer.token_to_id(t) for t in ends]] = True
        self.memory = WordMemory()

    def _encode(self, word: str) -> list[int]:
        plain = _PLAIN.fullmatch(word)
        if not plain:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        units = (plain[1].lower().encode().decode("latin-1").translate(self.letters), plain[2])
        return [token.id for unit in units if unit for token in self.tokenizer.model.tokenize(unit)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the offset at which each text's start; null counts as empty."""
        texts = pc.fill_null(column.cast(pa.large_string()), "")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # lower case could turn a text into a special token
            texts = pc.ascii_lower(texts)
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        places, new, anew = self.memory.place(coded.dictionary)
        if anew:
            self.ids, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        ids = [self._encode(word) for word in new]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids = np.concatenate([self.ids, np.fromiter((i for word in ids for i in word), np.uint32, int(lengths.sum()))])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])
        ids, ends = gathered(self.ids, self.offsets, places[coded.indices.to_numpy()])
        texts_end = np.asarray(words.offsets, np.int64)
        return ids, ends[texts_end - texts_end[0]]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Chooses from sorted places where sequences end, so that padding plus penalties are least.

    The stream starts at 0; the last place is its end, always chosen and at no cost, since the last
    sequence is still open.  No two neighbouring places may be further apart than ``length``.
    """
    places, penalties = places.tolist(), penalties.tolist()
    # (cost plus place, place, index), both costs and places rising from left to right.
    queue, back = deque([(0, 0, -1)]), []
    for k, (place, penalty) in enumerate(zip(places, penalties)):
        while queue[0][1] < place - length:
            queue.popleft()
        best, _, before = queue[0]
        back.append(before)
        cost = best + length + penalty
        if k < len(places) - 1:
            while queue and queue[-1][0] >= cost:
                queue.pop()
            queue.append((cost, place, k))
    back[-1] = min(queue, key=lambda way: way[0] - way[1])[2]
    cuts, k = [], len(places) - 1
    while k >= 0:
        cuts.append(places[k])
        k = back[k]
    return cuts[::-1]


def _cuts(ids: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray, length: int) -> np.ndarray:
    penalties = np.full(len(ids) + 1, WORD_CUT)
    possible = np.zeros(len(ids) + 1, bool)
    possible[STEP::STEP] = True
    stops = np.flatnonzero(sentence_end[ids]) + 1
    possible[stops], penalties[stops] = True, SENTENCE_CUT
    possible[ends], penalties[ends] = True, 0
    possible[0], possible[-1] = False, True
    places = np.flatnonzero(possible)
    return np.array([0, *best_cuts(places, penalties[places], length)])


def pack(docs: DataFrame, *, vocabulary: str | None = None, length: int = LENGTH) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, doc_tokens, sequence_id, offset and token_ids.

    A document is its text's ids and a closing one; a null or empty text has only that.  ``start`` counts
    the document's ids before the piece, ``offset`` those before it in its sequence, and ``token_ids``
    holds the piece's ids as little-endian 32-bit integers.  Sequences follow the order of the rows in
    each partition.  What remains at the end of a partition goes into sequences whose lengths are powers
    of two, which need no padding.  ``vocabulary`` is a tokenizer file that every executor can read,
    by default that in the folder TOKENIZER_DIR.  Columns other than doc_id and text are not read.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        sequence = TaskContext.get().partitionId() << 32
        ids, size, at, key = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64), []

        def pieces(cuts: np.ndarray) -> pa.RecordBatch:
            """The pieces up to the last cut; what comes after it stays in the stream."""
            nonlocal ids, size, at, key, sequence
            ends = np.cumsum(size - at)
            bounds = np.union1d(cuts, ends[ends < cuts[-1]])
            first, last = bounds[:-1], bounds[1:]
            doc, row = np.searchsorted(ends, first, "right"), np.searchsorted(cuts, first, "right") - 1
            start = first - (ends - size)[doc]
            tokens = pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(first, last)], pa.binary())
            out = pa.RecordBatch.from_arrays(
                [pa.array([key[k] for k in doc], pa.int64()), *map(pa.array, (start, last - first, size[doc], row + sequence, first - cuts[row])), tokens],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])
            sequence += len(cuts) - 1
            left = int(np.searchsorted(ends, cuts[-1], "right"))
            at = np.maximum(at, cuts[-1] - (ends - size))[left:]
            ids, size, key = ids[cuts[-1] :], size[left:], key[left:]
            return out

        def cut() -> np.ndarray:
            return _cuts(ids, np.cumsum(size - at), tokenizer.sentence_end, length)

        for batch in slices(batches):
            found, offsets = tokenizer.encode(batch.column(1))
            docs_of_batch, first = batch.column(0).to_pylist(), 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + STREAM, "right")) - 1)
                own = offsets[first : last + 1] - offsets[first]
                ids = np.concatenate([ids, np.insert(found[offsets[first] : offsets[last]], own[1:], END_OF_DOCUMENT)])
                size, at = np.concatenate([size, np.diff(own) + 1]), np.concatenate([at, np.zeros(last - first, np.int64)])
                key += docs_of_batch[first:last]
                first = last
                if len(ids) >= STREAM:
                    yield pieces(cut()[:-1])
        if len(ids):
            cuts = cut()
            rest = int(cuts[-1] - cuts[-2])
            steps = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
            yield pieces(np.concatenate([cuts[:-1], cuts[-2] + np.cumsum(steps)]))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        packed, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents of a folder; a checksum stands for each piece's ids."""
    return pack(documents(spark, data_dir)).select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
