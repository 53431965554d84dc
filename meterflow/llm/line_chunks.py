"""Removes passages that repeat across documents, found as runs of whole lines.

A passage is a run of lines with a least number of words.  From every word on, that many words
are counted, and the lines they reach over are one window.  Where windows lie depends on their own
lines only, so two equal passages have the same windows, and these cover them from the first line
to the last.  Of all windows with the same text, the first one stays and the lines of the others go.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import documents

#: Words that a repeated passage has at least, in one line or several; shorter ones are common phrases.
PASSAGE_WORDS = 50


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def line_windows(docs: DataFrame, *, words: int = PASSAGE_WORDS) -> DataFrame:
    """(doc_id, text_hash, first, last, digest): all windows of ``words`` words, with their first and last line from 1.

    A text of n lines has fewer than 2 n windows.  Lines without words count only between others.
    """
    # The line of every word; a longer line fills a window anyway.
    places = lambda lines: F.flatten(F.transform(lines, lambda line, k: F.array_repeat((k + 1).cast("long"), F.least(F.regexp_count(line, F.lit(r"\S+")), F.lit(words)))))
    # First and last line in one number, because only plain numbers are told apart in linear time.
    spans = lambda at: F.array_distinct(F.zip_with(
        F.slice(at, 1, F.greatest(F.size(at) - words + 1, F.lit(0))), F.slice(at, words, F.greatest(F.size(at) - words + 1, F.lit(0))), lambda a, b: F.shiftleft(a, 32) + b))

    def window(lines: Column, span: Column) -> Column:
        first, last = F.shiftright(span, 32).cast("int"), span.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
        return F.struct(first.alias("first"), last.alias("last"), F.unhex(F.sha2(F.array_join(F.slice(lines, first, last - first + 1), "\n"), 256)).alias("digest"))

    windows = _once(F.split("text", "\n"), lambda lines: F.transform(_once(places(lines), spans), lambda span: window(lines, span)))
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(windows))


def drop_repeated_chunks(docs: DataFrame, *, words: int = PASSAGE_WORDS, drop_emptied: bool = False) -> DataFrame:
    """All documents with all their columns, ``text`` without repeated passages of at least ``words`` words.

    The first copy stays: that with the smallest doc_id (null first), and in a document the topmost; a
    copy that overlaps the first one stays too.  A null text stays null; a text that loses all its lines
    becomes empty, and with ``drop_emptied`` the row of a text that loses all its words goes.  Rows with the
    same id and text count as one document.  SHA-256 digests stand for the windows' bytes.
    """
    windows = line_windows(docs.select("doc_id", F.col("text").cast("string")), words=words)
    at = F.struct("doc_id", "text_hash", "first", "last")
    # One row per different window; those that occur once end here.
    repeated = windows.groupBy("digest").agg(F.min(at).alias("keep"), F.max(at).alias("other")).where("keep <> other").select("digest", "keep")
    overlaps = F.col("doc_id").eqNullSafe(F.col("keep.doc_id")) & (F.col("text_hash") == F.col("keep.text_hash")) & (F.col("first") <= F.col("keep.last"))
    removed = (windows.join(repeated, "digest").where(~overlaps)
               .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("gone")).alias("r"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64(F.col("text").cast("string")).alias("hash")).alias("d")
    joined = rows.join(removed, F.col("d.id").eqNullSafe(F.col("r.doc_id")) & (F.col("d.hash") == F.col("r.text_hash")), "left")
    joined = joined.select("row", "gone", F.when(F.col("gone").isNotNull(), F.split("row.text", "\n")).alias("lines"))
    after = lambda k: F.when(k == 0, 1).otherwise(F.element_at("gone", F.greatest(k, F.lit(1)))["last"] + 1)
    until = lambda k: F.when(k == F.size("gone"), F.size("lines") + 1).otherwise(F.element_at("gone", F.least(k + 1, F.size("gone")))["first"])
    # Windows may overlap, but a later one never ends before an earlier one.
    left = F.flatten(F.transform(F.sequence(F.lit(0), F.size("gone")), lambda k: F.slice("lines", after(k), F.greatest(until(k) - after(k), F.lit(0)))))
    if drop_emptied:
        joined = joined.where(F.col("gone").isNull() | F.array_join(left, "\n").rlike(r"\S"))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of a folder, its text without the passages that stand in an earlier document."""
    return drop_repeated_chunks(documents(spark, data_dir)).select("doc_id", "text", "lang", "source")
