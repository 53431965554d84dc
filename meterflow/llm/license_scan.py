"""Finds short licence notices in texts, also where they are slightly misspelt.

A notice with at most k edits still holds at least one of its k + 1 pieces unchanged.  One
automaton looks for all pieces of all notices; around its hits, approximate regular
expressions find the notice itself and its number of edits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import documents

#: Phrases that must stand in a text word by word, and the licence that each names.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Notices that may have edits, in normal form: lower-case words with single spaces.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "all rights reserved": "all-rights-reserved",
}
#: One edit (a character added, lost or changed) is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 10

_NOT_IN_WORDS = bytes(32 if c < 0x30 or 0x3A <= c < 0x41 or 0x5B <= c < 0x61 or 0x7B <= c < 0x80 else c + 32 if 0x41 <= c < 0x5B else c for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

SPAN = "array<struct<label:string,start:int,end:int,edits:int>>"


def normal_form(text: str) -> tuple[str, int]:
    """The text's words in lower case with single spaces, and their number."""
    found = text.encode().translate(_NOT_IN_WORDS).split()
    return b" ".join(found).decode(), len(found)


@lru_cache
def _search(notices: tuple[str, ...]) -> tuple[ahocorasick.Automaton, list]:
    """The automaton of all pieces, each with (notice, place in it), and the notices' approximate patterns."""
    pieces, patterns = {}, []
    for n, notice in enumerate(notices):
        edits = len(notice) // CHARACTERS_PER_EDIT
        cuts = np.linspace(0, len(notice), edits + 2).astype(int).tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            pieces.setdefault(notice[a:b], []).append((n, a))
        patterns.append((regex.compile(rf"(?e)\b(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits}}}\b"), edits))
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    return automaton, patterns


def find_notices(normal: str, notices: tuple[str, ...]) -> list[tuple[int, int, int, int]]:
    """(notice, start, end, edits) of every notice in a text in normal form, edits included."""
    automaton, patterns = _search(notices)
    near: dict[int, list[list[int]]] = {}
    for last, (length, places) in automaton.iter(normal):
        for n, place in places:
            edits = patterns[n][1]
            start = last + 1 - length - place - edits
            windows = near.setdefault(n, [])
            # Hits come in order of their ends; windows that touch are searched as one.
            if windows and start <= windows[-1][1]:
                windows[-1] = [min(start, windows[-1][0]), max(windows[-1][1], start + len(notices[n]) + 2 * edits)]
            else:
                windows.append([start, start + len(notices[n]) + 2 * edits])
    return [(n, *m.span(), sum(m.fuzzy_counts)) for n, windows in near.items() for a, b in windows for m in patterns[n][0].finditer(normal, max(0, a), min(len(normal), b))]


def scan_licenses(docs: DataFrame, *, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: what it says about its licence.

    n_words; n_base, first_word and last_word: how often the exact phrases occur, and the smallest and
    largest word (from 0) at which one starts, else null; base_labels: their licences; labels: these and
    the licences of notices found with edits; score: 1 minus the share of edited characters in the best
    notice, 0 without any; spans: the notices, with the characters of the text from the first word to
    the last that they touch.  Labels are distinct, sorted and joined by commas.  A null text counts as
    empty.  Columns other than doc_id and text are not read.
    """
    keys = tuple(notices)

    def scan(text: str | None) -> dict:
        normal, n_words = normal_form(text or "")
        found = find_notices(normal, keys)
        padded = f" {normal} "
        places = [(phrase, m.start()) for phrase in phrases if f" {phrase} " in padded for m in re.finditer(f"(?= {re.escape(phrase)} )", padded)]
        row = {"n_words": n_words, "n_base": len(places), "first_word": None, "last_word": None, "base_labels": "", "labels": "", "score": 0.0, "spans": []}
        if not found and not places:
            return row
        spaces = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), np.uint32) == 32)
        if places:
            at = np.searchsorted(spaces, [p for _, p in places])
            row |= {"first_word": int(at.min()), "last_word": int(at.max()), "score": 1.0}
        base = {phrases[p] for p, _ in places}
        row |= {"base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {notices[keys[n]] for n, *_ in found}))}
        if found:
            words = [m.span() for m in _WORD.finditer(text)]
            first, last = np.searchsorted(spaces, [s for _, s, _, _ in found], "left"), np.searchsorted(spaces, [e - 1 for _, _, e, _ in found], "left")
            row["spans"] = sorted(({"label": notices[keys[n]], "start": words[a][0], "end": words[b][1], "edits": edits} for (n, _, _, edits), a, b in zip(found, first, last)), key=lambda s: (s["start"], s["label"]))
            row["score"] = max(row["score"], *(1 - edits / len(keys[n]) for n, _, _, edits in found))
        return row

    kinds = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
                       ("spans", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])))])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([scan(text.as_py()) for text in batch.column(1)], kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *rows.flatten()], ["doc_id", *(f.name for f in kinds)])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        scanned, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans {SPAN}")


def licenses_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans every document of a folder for licence notices."""
    return scan_licenses(documents(spark, data_dir))
