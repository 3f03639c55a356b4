"""Quality classifier: logistic regression on hashed word n-grams.

The weights are learned by follow-the-regularised-leader updates, which keep
the weights of uninformative n-grams at exactly zero, from a bounded sample of
labelled documents.  Every document is then scored as a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents
from .hashing import MARKS, WordHasher, mixed, pairs

BITS = 18


def ngrams(text: str | None, hasher: WordHasher) -> np.ndarray:
    """Slots of the distinct words and word pairs of a text; runs of marks are words of their own."""
    words = hasher((text or "").encode("utf-8", "surrogatepass"))
    repeats = np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0.0  # a word said again and again, whichever it is
    both = np.concatenate([words, pairs(words[:-1], words[1:]), mixed(np.arange(int(repeats * 10), dtype=np.uint64))])
    return np.unique(both >> np.uint64(64 - BITS)).astype(np.int32)


class Learner:
    """Follow-the-regularised-leader for logistic loss."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.3, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)  # the last slot is the constant

    def weights(self, at) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def update(self, slots: np.ndarray, label: int) -> None:
        at, x = np.append(slots, 1 << BITS), np.append(np.full(len(slots), scale(slots)), 1.0)
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += g * g


def scale(slots: np.ndarray) -> float:
    return 4 / np.sqrt(max(1, len(slots)))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, passes: int = 3) -> np.ndarray:
    """Weights from documents (``id``, ``text``) and labels (``id``, ``label``).

    At most ``max_rows`` documents, chosen by a hash of their id, are used: the
    updates follow one another in a single task, whose input is bounded so.
    They are chosen by ids alone, and only their texts are read.
    Rows without a label are left out; without any rows all weights are zero.
    """
    order = lambda *more: (F.xxhash64("id"), "id", *more)
    known = labels.where("label is not null").select("id", F.col("label").cast("int").alias("label")).join(docs.select("id"), "id", "left_semi")
    chosen = F.broadcast(known.orderBy(*order("label")).limit(max_rows).distinct())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(MARKS)
        for batch in batches:
            slots = [ngrams(t.as_py(), hasher).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(slots, pa.binary())], ["id", "label", "slots"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(s.as_py(), np.int32), y.as_py()) for b in batches for s, y in zip(b.column("slots"), b.column("label"))]
        learner = Learner()
        for _ in range(passes):
            for slots, label in rows:
                learner.update(slots, label)
        weights = learner.weights(slice(None)).astype(np.float32).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([weights], pa.binary())], ["weights"])

    kind = docs.schema["id"].dataType.simpleString()
    sample = docs.select("id", "text").join(chosen, "id").select("id", "text", "label").mapInArrow(features, f"id {kind}, label int, slots binary")
    bounded = sample.orderBy(*order("slots")).limit(max_rows)  # an id can have several rows
    rows = bounded.repartition(1).sortWithinPartitions(*order("slots")).mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(rows[0].weights, np.float32) if rows else np.zeros((1 << BITS) + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every row; NULL counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)  # a fixed size: 2 ** BITS + 1 numbers
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, hasher = sent.value, WordHasher(MARKS)
        for batch in batches:
            found = (ngrams(t.as_py(), hasher) for t in batch.column("text"))
            sums = np.array([float(w[s].sum()) * scale(s) + float(w[-1]) for s in found])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))), pa.float64())], ["id", "score"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, score double")
            .select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def remainder(id_col: str, parts: int) -> Column:
    """Part of a document by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of a folder; a third of the documents is held out from training."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    known = docs.where(remainder("doc_id", 3) != 1).withColumnRenamed("doc_id", "id")
    weights = train(known, labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))
    return score(docs, weights).select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
