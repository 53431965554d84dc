"""Scores texts for quality with learned word and character n-gram vectors.

The model averages a text's hashed vectors and ends in a softmax; see
:mod:`meterflow.llm.embeddings` for how it is trained.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.embeddings import Classifier, Features, fit, sampled
from meterflow.llm.tables import documents

#: Rows that the model learns from, about; more labelled rows are sampled down by a hash of their id.
TRAINING_ROWS = 3000
#: From this score on, a text counts as good.
GOOD_FROM = 0.7

FEATURES = Features(ngrams=(2, 4), words=True)


def for_training(doc_id: Column) -> Column:
    """Three quarters of all ids: those on which a model may learn, the rest measure it."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) != 2


def train_quality(docs: DataFrame, labels: DataFrame, *, rows: int = TRAINING_ROWS) -> Classifier:
    """Learns from labels (doc_id, quality 0 or 1) of training documents.

    Rows without an id, a quality or a document are left out.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & for_training(F.col("doc_id"))).select("doc_id", "quality")
    chosen = sampled(known, "doc_id", "quality", rows)
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "text", "quality", FEATURES)


def _scores(model: Classifier, texts: pa.Array) -> np.ndarray:
    if 1 in model.labels:
        return np.round(model.probabilities(texts)[:, model.labels.index(1)], 6)
    return np.full(len(texts), 0.0 if model.labels else 0.5)


def score_quality(docs: DataFrame, model: Classifier) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher is better) and predicted (1 from 0.7 on).

    Null and empty texts get the score of a text about which nothing is known.  A model that has
    seen only one label, or none, gives that label's value or 0.5.  Other columns are not read.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = _scores(model, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= GOOD_FROM).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, "doc_id long, score double, predicted int")


def good_documents(docs: DataFrame, model: Classifier) -> DataFrame:
    """The documents that the model predicts to be good, with all their columns; all of them if it has no labels."""
    text = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column(text)) >= GOOD_FROM))

    return docs.mapInArrow(kept, docs.schema) if model.labels else docs


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document of a folder; ``held_out`` marks those that training never uses."""
    docs = documents(spark, data_dir)
    model = train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model).select("doc_id", F.coalesce(~for_training(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")
