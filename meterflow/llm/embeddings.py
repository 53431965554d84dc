"""A text classifier: the average of learned subword vectors, then a linear softmax.

Texts are cut into features (byte n-grams, and optionally words), each of which is
hashed to one of a fixed number of vectors.  Vectors and softmax weights are learned
together by stochastic gradient descent in NumPy, on a sample of bounded size.  The
fitted model folds both into one score per feature and label, so that scoring a whole
text is one table lookup per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.texts import IN_WORD, mix, runs, word_hashes, words


#: Different features of one training text that reach the driver, the most frequent first.
TEXT_FEATURES = 8192


@dataclass(frozen=True)
class Features:
    """What a text is cut into.

    ``ngrams``: lengths of byte n-grams.  ``alphabet``: the byte that each byte is read as
    (for example lower case).  ``words``: also whole words and pairs of neighbouring words;
    a pair's hash is the difference of its words' hashes, so all immediate repetitions share
    one vector.
    """

    ngrams: tuple[int, ...] = (2, 3)
    alphabet: bytes = bytes(range(256))
    words: bool = False
    buckets: int = 1 << 16

    def of(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each kind of feature: the buckets, and each text's first and last position in them."""
        shift = np.uint64(64 - self.buckets.bit_length() + 1)
        data = np.frombuffer(self.alphabet, np.uint8)[data]
        code = data.astype(np.uint64)
        for n in self.ngrams:
            if len(data) >= n:
                gram = np.full(len(data) - n + 1, n, np.uint64)
                for k in range(n):
                    gram = (gram << np.uint64(8)) | code[k : len(data) - n + 1 + k]
                first = np.minimum(offsets[:-1], len(gram))
                yield (gram * np.uint64(0x9E3779B97F4A7C15)) >> shift, first, np.maximum(first, offsets[1:] - n + 1)
        if self.words:
            begins, ends, at = words(data, offsets, IN_WORD)
            hashes = word_hashes(data, begins, ends)
            yield hashes >> shift, at[:-1], at[1:]
            if len(hashes) > 1:
                first = np.minimum(at[:-1], len(hashes) - 1)
                yield mix(hashes[1:] - hashes[:-1] + np.uint64(1)) >> shift, first, np.maximum(first, at[1:] - 1)


@dataclass
class Classifier:
    """A fitted model: labels, one score per feature and label, and the labels' own weights."""

    features: Features
    labels: list
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    #: Confidence from which validation texts were right at the wanted rate.
    accept: float = 0.0
    extra: dict = field(default_factory=dict)

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """One row per text, one column per label; a text without features gets the labels' own weights."""
        out = np.zeros((len(column), len(self.labels)))
        for start, data, offsets in runs(column):
            count, total = np.zeros(len(offsets) - 1), np.zeros((len(offsets) - 1, len(self.labels)))
            for found, first, last in self.features.of(data, offsets):
                count += last - first
                for k in range(len(self.labels)):
                    sums = np.zeros(len(found) + 1)
                    np.cumsum(self.scores[k][found], out=sums[1:])
                    total[:, k] += sums[last] - sums[first]
            out[start : start + len(count)] = total / np.maximum(count, 1)[:, None] + self.bias
        return softmax(out / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def most_frequent(found: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` most frequent values, in order, and their counts; of equally frequent ones the smaller."""
    values, counts = np.unique(found, return_counts=True)
    kept = np.sort(np.argsort(-counts, kind="stable")[:most])
    return values[kept], counts[kept]


def sampled(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` of the rows, dealt evenly to the labels and chosen by a hash of the key.

    A label with fewer rows than its part keeps them all, so that rare ones are learned from any number of rows.
    At most twice as many come back, whatever the keys are, and at most ``most`` labels, the largest.
    """
    sizes = rows.groupBy(F.col(label).alias("_label")).agg(F.count(F.lit(1)).alias("_size")).orderBy(F.desc("_size"), "_label").limit(most)
    part = most / max(1, sizes.count())
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30))
    # The sizes are few, so the rows stay where they are until they are chosen.
    return (rows.join(F.broadcast(sizes), F.col(label) == F.col("_label")).where(place * F.col("_size") < F.lit(part * (1 << 30)))
            .drop("_label", "_size").limit(2 * most))


def fit(texts: DataFrame, text: str, label: str, features: Features, *, size: int = 16, epochs: int = 6,
        rate: float = 0.6, right: float = 0.99, seed: int = 7) -> Classifier:
    """Learns from rows of (text, label), which the caller has bounded.

    The executors turn each text into its feature counts, so the driver never holds texts; of a very
    long text it gets the ``TEXT_FEATURES`` most frequent ones, 64 KB at most.  A
    fifth of the rows are kept out of the descent; they set the temperature of the softmax and
    the confidence from which at least ``right`` of the predictions are right.  Rows with a null
    label are left out.  Without any row, the model knows no label.
    """
    kind = texts.schema[label].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = [], []
            for _, data, offsets in runs(batch.column(0)):
                kinds = list(features.of(data, offsets))
                for k in range(len(offsets) - 1):
                    own = np.concatenate([found[a[k] : b[k]] for found, a, b in kinds] or [np.zeros(0, np.uint64)])
                    found, n = most_frequent(own, TEXT_FEATURES)
                    ids.append(found.astype(np.int32).tobytes())
                    counts.append((n / max(1, n.sum())).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(ids, pa.binary()), pa.array(counts, pa.binary())], ["label", "ids", "weights"])

    rows = (texts.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).alias("label"))
            .mapInArrow(counted, f"label {kind}, ids binary, weights binary").collect())
    rows = sorted(rows, key=lambda r: (str(r.label), bytes(r.ids), bytes(r.weights)))
    labels = sorted({r.label for r in rows})
    docs = [(np.frombuffer(r.ids, np.int32), np.frombuffer(r.weights, np.float32), labels.index(r.label)) for r in rows]
    random = np.random.default_rng(seed)
    random.shuffle(docs)
    held = len(docs) // 5
    vectors = random.uniform(-1, 1, (features.buckets, size)).astype(np.float32) / size
    weights, bias = np.zeros((len(labels), size), np.float32), np.zeros(len(labels), np.float32)
    steps, step = max(1, epochs * (len(docs) - held)), 0
    for _ in range(epochs):
        for k in random.permutation(np.arange(held, len(docs))):
            ids, share, y = docs[k]
            now = rate * (1 - step / steps)
            step += 1
            mean = share @ vectors[ids]
            wrong = softmax(weights @ mean + bias)
            wrong[y] -= 1
            back = wrong @ weights
            weights -= now * np.outer(wrong, mean)
            bias -= 0.1 * now * wrong
            # A feature's vector moves by its share of the text; the factor makes up for the average.
            vectors[ids] -= np.minimum(now * share * 20, now)[:, None] * back
    model = Classifier(features, labels, (weights @ vectors.T).astype(np.float64), bias.astype(np.float64))
    if held:
        raw = np.array([model.scores[:, ids] @ share + model.bias for ids, share, _ in docs[:held]])
        truth = np.array([y for _, _, y in docs[:held]])
        loss = lambda t: -np.log(softmax(raw / t)[np.arange(held), truth] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.25, 8, 31), key=loss))
        sure = softmax(raw / model.temperature)
        hit, sure = sure.argmax(axis=1) == truth, sure.max(axis=1)
        order = np.argsort(-sure)
        good = np.flatnonzero(np.cumsum(hit[order]) / np.arange(1, held + 1) >= right)
        model.accept = float(sure[order][good[-1]]) if len(good) else 1.0
    return model
