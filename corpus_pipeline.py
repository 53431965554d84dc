"""Turns a folder's documents into training sequences, stage by stage.

Every stage takes what the one before it kept.  Its result is written as Parquet and read
again, so a stage that fails can be repeated from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.line_chunks import drop_repeated_chunks
from meterflow.llm.near_duplicates import near_duplicates
from meterflow.llm.packing import pack
from meterflow.llm.quality_classifier import good_documents, train_quality
from meterflow.llm.secret_scan import blank_secrets
from meterflow.llm.tables import documents, stored


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date, where the table has it."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a classifier, trained on the folder's labels, rejects."""
    return good_documents(docs, train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out passages that stand in an earlier document; documents made of nothing else go."""
    return _recounted(drop_repeated_chunks(docs, drop_emptied=True))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares at least four fifths of its five-word shingles."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces passwords, keys and tokens by a fixed mark."""
    return _recounted(blank_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lays out the documents' tokens in sequences of one length."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("secret scan", blank_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
