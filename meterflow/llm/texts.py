"""Whole Arrow text columns as NumPy arrays: bytes, words and their hashes.

Everything here works on the UTF-8 bytes of many texts at once, so that the cost
per text is small; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in runs of about this many bytes, which bounds the memory of a task.
RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = b" \t\n\x0b\x0c\r"

IN_WORD = np.ones(256, bool)
IN_WORD[list(SPACES)] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, and the offsets at which each text starts (one more offset ends the last)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work that needs much memory per row.

    Rows are copied: some of Arrow's text functions give wrong offsets for a view into a longer array.
    """
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.take(pa.array(np.arange(first, min(len(batch), first + rows))))


def runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column in runs of whole texts: (index of the first text, bytes, offsets)."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(way: str, base: int, n: int) -> np.ndarray:
    if len(_powers[way]) < n:
        steps = np.full(max(n, RUN_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[way] = np.multiply.accumulate(steps)
    return _powers[way][:n]


def words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends in the bytes, and the index of each text's first word.

    A word is a longest run of bytes marked in ``in_word`` within one text.
    """
    inside = in_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(ends) + 1, np.searchsorted(begins, offsets)


def word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, from one running sum over all bytes."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", _BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[begins]) * _power("down", _BASE_INVERSE, n + 1)[begins])


class WordMemory:
    """Numbers the words that a worker has met, so that each is worked out once.

    Only a bounded number is remembered; beyond it the memory starts anew, which ``place`` tells its
    caller by numbering from 0 again.
    """

    def __init__(self, most: int = 400_000):
        self.most = most
        self.words = pa.array([], pa.large_string())

    def place(self, distinct: pa.Array) -> tuple[np.ndarray, list[str], bool]:
        """Each word's number, the new words in the order of their numbers, and whether all is new."""
        found = pc.index_in(distinct, value_set=self.words)
        if found.null_count and len(self.words) > self.most:
            self.words = self.words[:0]
            found = pa.nulls(len(distinct), pa.int32())
        new = distinct.filter(found.is_null())
        anew = not len(self.words)
        places = pc.fill_null(found, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        places[places < 0] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        return places, new.to_pylist(), anew


def gathered(values: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists at some places of a list column in a row, and the offsets at which each starts."""
    sizes = offsets[places + 1] - offsets[places]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(ends[-1]) + np.repeat(offsets[places] - ends[:-1], sizes)], ends
