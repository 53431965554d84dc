"""Byte-pair encoding of whole text columns, and decoding.

The words of many texts are encoded together.  An index maps each pair of neighbouring symbols to
all places where it occurs.  The pair that the vocabulary merges first is merged at all of its places at
once, which changes the pairs around them and so the lists of those pairs; then the next one follows,
until no pair is left.  Every different word is worked out once.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from meterflow.llm.tables import documents
from meterflow.llm.texts import WordMemory, gathered, slices

VOCABULARY = "word_bpe_49k.json"
#: Characters of new words that are encoded together.
RUN_CHARACTERS = 1 << 20
#: Words whose ids a worker remembers.
REMEMBERED = 1_000_000

#: Such a word is in normal form already, and consists of one unit.
_PLAIN = re.compile(r"[a-z\xdf-\xf6\xf8-\xff]+|[.,;:!?]+")


def _letters() -> dict[int, str]:
    """The character that a byte-level vocabulary writes for each byte that has no printable one of its own."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: chr(256 + k) for k, byte in enumerate(b for b in range(256) if b not in printable)}


class TokenTexts:
    """The texts of a vocabulary's tokens."""

    def __init__(self, path: str):
        with open(path) as file:
            settings = json.load(file)
        tokens = settings["model"]["vocab"] | {token["content"]: token["id"] for token in settings["added_tokens"]}
        parts = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            parts[i] = token.encode() + b" "
        self.letters, self.offsets = np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens with single spaces between them, in UTF-8."""
        return gathered(self.letters, self.offsets, ids.astype(np.int64))[0].tobytes()[:-1]


class PairMerger:
    """A vocabulary file whose words end in a mark, so that white space has no tokens of its own.

    Normal form and words are those of the file's own settings; the merges are done here.
    """

    def __init__(self, path: str):
        with open(path) as file:
            settings = json.load(file)
        model = settings["model"]
        self.end = model["end_of_word_suffix"]
        if not self.end or settings["decoder"]:
            raise ValueError(f"{path} is no vocabulary of whole words")
        self.tokenizer = Tokenizer.from_file(path)
        self.ids = model["vocab"]
        #: By pair of ids: place among the merges, and the merged id.
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self.ids[left], self.ids[right]] = (rank, self.ids[left + right])
        self.pairs = list(self.merges)
        made = {merged: rank for rank, merged in self.merges.values()}
        if any(made.get(part, -1) > rank for pair, (rank, _) in self.merges.items() for part in pair):
            raise ValueError(f"{path} merges a pair before its parts")
        special = {token["content"]: [token["id"]] for token in settings["added_tokens"]}
        self.special, self.split = special, re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.bytes = _letters()
        self.memory = WordMemory(most=REMEMBERED)

    def merged(self, units: list[str]) -> list[list[int]]:
        """The ids of units, each of which starts as its single characters."""
        symbols: list[int] = []
        for unit in units:
            symbols += [self.ids[c] for c in unit[:-1]]
            symbols += (self.ids[unit[-1] + self.end], -1)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        places: dict[tuple[int, int], list[int]] = {}
        merges = self.merges
        for at, pair in enumerate(zip(symbols, symbols[1:])):
            if pair in merges:
                places.setdefault(pair, []).append(at)
        ranks = [merges[pair][0] for pair in places]
        heapq.heapify(ranks)
        while ranks:
            pair = left, right = self.pairs[heapq.heappop(ranks)]
            new = merges[pair][1]
            for at in sorted(places.pop(pair)):
                other = after[at]
                if symbols[at] != left or symbols[other] != right:
                    continue  # an earlier merge took one of them
                symbols[at], symbols[other] = new, -2
                following = after[at] = after[other]
                before[following] = at
                for start, changed in ((before[at], (symbols[before[at]], new)), (at, (new, symbols[following]))):
                    if changed in merges:
                        if changed not in places:
                            places[changed] = []
                            heapq.heappush(ranks, merges[changed][0])
                        places[changed].append(start)
        found: list[list[int]] = [[]]
        for symbol in symbols:
            if symbol >= 0:
                found[-1].append(symbol)
            elif symbol == -1:
                found.append([])
        return found[:-1]

    def _units(self, word: str) -> list[str]:
        """What a word is made of: units to encode, and special tokens."""
        if _PLAIN.fullmatch(word):
            return [word if word.isascii() else word.encode().decode("latin-1").translate(self.bytes)]
        parts = self.split.split(word) if self.split and "<" in word else [word]
        units: list[str] = []
        for part in parts:
            if part in self.special:
                units.append(part)
            elif part:
                units += [unit for unit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(part))]
        return units

    def _encoded(self, words: list[str]) -> Iterator[list[int]]:
        """The ids of each word."""
        first = 0
        while first < len(words):
            last, size = first, 0
            while last < len(words) and (last == first or size + len(words[last]) <= RUN_CHARACTERS):
                size += len(words[last])
                last += 1
            made_of = [self._units(word) for word in words[first:last]]
            units = list({unit: None for own in made_of for unit in own if unit not in self.special})
            ids = self.special | dict(zip(units, self.merged(units)))
            for own in made_of:
                yield [i for unit in own for i in ids[unit]]
            first = last

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the offset at which each text's start; null counts as empty."""
        texts = pc.fill_null(column.cast(pa.large_string()), "")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # lower case could turn a text into a special token
            texts = pc.ascii_lower(texts)
        # Punctuation is a unit of its own anyway; apart from it, there are fewer different words.
        texts = pc.replace_substring_regex(texts, r"([a-z\xdf-\xf6\xf8-\xff])([.,;:!?])", r"\1 \2")
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        places, new, anew = self.memory.place(coded.dictionary)
        if anew:
            self.known, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        ids = list(self._encoded(new))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.known = np.concatenate([self.known, np.fromiter((i for word in ids for i in word), np.uint32, int(lengths.sum()))])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])
        found, ends = gathered(self.known, self.offsets, places[coded.indices.to_numpy()])
        at = np.asarray(words.offsets, np.int64)
        return found, ends[at - at[0]]


@lru_cache(maxsize=2)
def pair_merger(path: str) -> PairMerger:
    return PairMerger(path)


@lru_cache(maxsize=2)
def token_texts(path: str) -> TokenTexts:
    return TokenTexts(path)


def _path(vocabulary: str | None) -> str:
    return vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_texts(docs: DataFrame, *, vocabulary: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_tokens and token_ids, little-endian unsigned 32-bit integers.

    A null text has no tokens, as an empty one.  ``vocabulary`` is a tokenizer file that every executor can read, by
    default that in the folder TOKENIZER_DIR.  Columns other than doc_id and text are not read.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = pair_merger(_path(vocabulary))
        for batch in slices(batches):
            ids, ends = merger.encode(batch.column(1))
            data = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(ends)), pa.array(data, pa.binary())], ["doc_id", "n_tokens", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encoded, "doc_id long, n_tokens long, token_ids binary")


def decode_texts(encoded: DataFrame, *, vocabulary: str | None = None) -> DataFrame:
    """The same rows with ``decoded``: the text that the tokens in ``token_ids`` stand for.

    The vocabulary keeps neither upper case nor white space, so its tokens are put side by side with single
    spaces.  Null ids, and no ids, give an empty text.
    """
    names = [name for name in encoded.columns if name != "decoded"]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_texts(_path(vocabulary))
        for batch in slices(batches):
            ids = batch.column(names.index("token_ids")).to_pylist()
            texts = [tokens.decode(np.frombuffer(own or b"", "<u4")).decode() for own in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, "decoded"])

    rows = encoded.select(*names)
    return rows.mapInArrow(decoded, StructType([*rows.schema, StructField("decoded", StringType())]))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document of a folder; digests stand for ids and texts."""
    return decode_texts(encode_texts(documents(spark, data_dir))).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
