"""Predicts a text's language from averaged hashed subword vectors, and says when it is unsure."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.embeddings import Classifier, Features, fit, sampled
from meterflow.llm.quality_classifier import for_training
from meterflow.llm.tables import documents

#: Rows that the model learns from, about, dealt evenly to the languages; more are sampled down by a hash of their id.
TRAINING_ROWS = 3000
UNKNOWN = "und"

# Letters in lower case; digits, punctuation and white space all read as one separator.
_LETTERS = bytes(c + 32 if 65 <= c < 91 else c if 97 <= c < 123 or c >= 128 else 32 for c in range(256))
FEATURES = Features(ngrams=(2, 3), alphabet=_LETTERS)


def train_language(docs: DataFrame, *, rows: int = TRAINING_ROWS) -> Classifier:
    """Learns from documents (doc_id, text, lang); those with a null in any of them are left out."""
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").isNotNull() & for_training(F.col("doc_id")))
    return fit(sampled(known.select("doc_id", "text", "lang"), "doc_id", "lang", rows), "text", "lang", FEATURES)


def predict_language(docs: DataFrame, model: Classifier) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (0 to 1) and accepted.

    A null text and one without any letter give ``und`` with score 0, as does a model that knows no
    language.  ``accepted`` is false for them, and where the score is below the confidence from
    which the model was right on 99 percent of its validation texts.  Other columns are not read.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if model.labels:
                chances = model.probabilities(batch.column(1))
                best, score = np.array(model.labels, object)[chances.argmax(axis=1)], np.round(chances.max(axis=1), 6)
            else:
                best, score, known = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch)), np.zeros(len(batch), bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.where(known, best, UNKNOWN), pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(known & (score >= model.accept))],
                ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predicted, "doc_id long, lang_pred string, score double, accepted boolean")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts the language of every document of a folder; ``held_out`` marks those that training never uses."""
    docs = documents(spark, data_dir)
    return predict_language(docs, train_language(docs)).select("doc_id", F.coalesce(~for_training(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")
