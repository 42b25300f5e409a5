"""Score how toxic a text is with a sparse linear model over hashed words.

Features are single words, neighbouring pairs and pairs with one word between,
hashed to ``2 ** BITS`` places; each counts once per text. Letters A-Z are
lowered and punctuation around a word is dropped. The model is logistic
regression fitted by FTRL-proximal steps: every weight has its own learning
rate, and the L1 penalty leaves most at exactly zero, so that what the tasks get
is small.

The model is fitted on at most ``max_rows`` labelled texts, those of smallest
hashed doc_id; everything else covers all rows. A null or empty text has no
features and gets the score of the bias alone. Null labels are not learned from.
Without any labelled text nothing is known to be toxic, and every score is 0.
Repeated rows are scored each, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BITS = 20
MAX_ROWS = 12_000
EPOCHS = 5
ALPHA, BETA, L1, L2 = 0.5, 1.0, 8.0, 1.0
PUNCTUATION = b".,;:!?\"'()[]{}*-_"
THRESHOLD = 0.3
NEVER = -500.0              # a bias that outweighs everything


def features(text: str | None) -> np.ndarray:
    """Places of a text's features, with repeats."""
    words = np.array([crc32(w.strip(PUNCTUATION)) for w in (text or "").encode().lower().split()], dtype=np.uint64)
    mixed = [words * np.uint64(0x9E3779B97F4A7C15)]
    for gap, factor in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9)):
        mixed.append((words[:-gap] * np.uint64(factor)) ^ (words[gap:] * np.uint64(0x27D4EB2F165667C5)))
    return (np.concatenate(mixed) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - BITS)).astype(np.int64)


def fit(rows: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """FTRL-proximal over the rows, in order; the last weight is the bias."""
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        zs = z[at]
        w = -(zs - np.sign(zs) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where(np.abs(zs) <= L1, 0.0, w)

    for _ in range(EPOCHS):
        for at, label in rows:
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            sigma = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA
            z[at] += g - sigma * w
            n[at] += g * g
    return weights(np.arange(size))


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> np.ndarray:
    """Weights learned from ``labels(doc_id, toxic)`` and the texts they name."""
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            rows += [(np.append(np.unique(features(t.as_py())), 1 << BITS).astype(np.int32), y)
                     for t, y in zip(batch.column("text"), batch.column("label").to_pylist())]
        w = fit(rows)
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], names=["at", "weight"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")       # max_rows ids at most
    one = texts.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").select("text", "label")
    model = np.zeros((1 << BITS) + 1)
    learned = one.mapInArrow(learn, "at long, weight double").collect()             # a row per place at most
    for r in learned or [{"at": -1, "weight": NEVER}]:
        model[r["at"]] = r["weight"]
    return model


def scores(texts: pa.Array, model: np.ndarray) -> np.ndarray:
    out = np.empty(len(texts))
    for i, t in enumerate(texts):
        at = features(t.as_py())
        out[i] = model[np.unique(at[model[at] != 0])].sum() + model[-1]
    return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def with_scores(spark: SparkSession, docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``doc_id, score``: 0 to 1, higher where toxic is likelier."""
    sent = spark.sparkContext.broadcast(model.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores(batch.column("text"), sent.value))],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(spark: SparkSession, docs: DataFrame, model: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    sent = spark.sparkContext.broadcast(model.astype(np.float32))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column("text"), sent.value) < threshold))

    return docs.mapInArrow(clean, docs.schema)
