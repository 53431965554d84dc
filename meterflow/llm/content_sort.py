"""Finds equal texts by sorting: equal ones end up side by side and are compared in full.

Rows are dealt to sorted ranges, whose bounds Spark samples, by the text's first characters
and digest.  These keys are short, so that the sampled bounds stay small for any text.  Each
range is sorted on disk where it must, and neighbours in it are compared by their whole bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import documents, stored

#: Rows of one text are spread over so many runs, which are sorted apart and then settled among themselves.
RUNS = 64


def equal_texts(docs: DataFrame, *, normalised: Column | None = None, keep: str = "smallest") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    ``normalised`` is the text to compare (``text`` itself by default); null counts as empty.
    ``keep`` says whether the row with the smallest or the largest doc_id stays.  A row without an id
    stays only if all its equals have none; of rows with the same id, one stays.  Columns other
    than doc_id and those of ``normalised`` are not read.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    order = F.col("doc_id").asc_nulls_last() if keep == "smallest" else F.col("doc_id").desc_nulls_last()
    body = F.coalesce((F.col("text") if normalised is None else normalised).cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), body.alias("body"))
    keys = [F.substring("body", 1, 16).alias("head"), F.sha2("body", 256).alias("digest"), F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)).alias("run")]
    dealt = rows.select("*", *keys).repartitionByRange("head", "digest", "run")
    # The window sorts each range by its whole texts, and ends a group where neighbours differ.
    own = Window.partitionBy("head", "digest", "run", "body")
    runs = stored(dealt.select("doc_id", "digest", "run", F.row_number().over(own.orderBy(order)).alias("place"), F.count("*").over(own).alias("size")), "sorted")
    # A text has at most RUNS first rows; each run then learns the best id and the size of all.
    every = Window.partitionBy("digest")
    settled = runs.where("place = 1").select(
        "digest", "run", best("doc_id").over(every).alias("keep_id"), F.sum("size").over(every).alias("group_size"),
        (F.row_number().over(every.orderBy(order, "run")) == 1).alias("first"))
    return runs.join(settled, ["digest", "run"]).select("doc_id", "keep_id", "group_size", (F.col("first") & (F.col("place") == 1)).alias("kept"), F.col("digest").alias("text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts among all documents of a folder; the one with the largest id stays."""
    return equal_texts(documents(spark, data_dir), keep="largest")
