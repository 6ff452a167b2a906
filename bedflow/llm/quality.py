"""Text quality by logistic regression on hashed word n-grams, trained with FTRL-proximal updates.

A text's features are its distinct words and pairs of neighbouring words, hashed
into a fixed number of buckets and scaled to unit length.  Training visits a
bounded sample of labelled texts once, one at a time; scoring is a sparse dot
product in every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bedflow.llm.wordhash import groups, hash_runs, hash_words

BITS = 18
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.1


def features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct buckets of each text's words and word pairs; bucket 0 is the constant."""
    shift = np.uint64(64 - BITS)
    for start, end in groups(texts):
        words, offsets = hash_words(texts[start:end])
        single, double = (words >> shift).astype(np.int64), (hash_runs(words, 2) >> shift).astype(np.int64)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            seen = np.zeros(1 << BITS, dtype=bool) if b - a > 20_000 else None
            both = np.concatenate([[0], single[a:b], double[a : max(a, b - 1)]])
            if seen is None:
                yield np.unique(both)
            else:
                seen[both] = True
                yield np.flatnonzero(seen)


class Ftrl:
    """Weights of a logistic regression under follow-the-regularised-leader updates."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(self.n[at])) / ALPHA + L2)

    def learn(self, at: np.ndarray, label: int) -> None:
        value, w = len(at) ** -0.5, self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(w.sum() * value, -35, 35))) - label) * value
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / ALPHA * w
        self.n[at] = n + slope * slope


def train(documents: DataFrame, labels: DataFrame, most: int = 20_000) -> np.ndarray:
    """Weights learnt from at most ``most`` labelled documents, drawn by a hash of their ids.

    ``labels`` needs ``doc_id`` and ``label`` (0 or 1); NULL labels are ignored.  One
    task learns from the sample, text by text, in the order of a hash of the text.
    """
    sample = labels.filter("label in (0, 1) and doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Ftrl()
        for batch in batches:
            for at, label in zip(features(batch.column("text").to_pylist()), batch.column("label").to_pylist()):
                model.learn(at, label)
        weights = model.weights(slice(None))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["bucket", "weight"])

    learnt = texts.select("text", "label", F.xxhash64("text").alias("place")).repartition(1).sortWithinPartitions(
        "place", "label").mapInArrow(run, "bucket long, weight double").toArrow()
    weights = np.zeros(1 << BITS, dtype=np.float32)
    weights[learnt["bucket"].to_numpy()] = learnt["weight"].to_numpy()
    return weights


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the estimated chance of label 1, to every row; a column of that name is replaced.

    Only ``text`` is used.  NULL and empty texts get the score of a text without words.
    """
    documents = documents.drop("score")
    names = documents.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([weights[at].sum() / len(at) ** 0.5 for at in features(batch.column("text").to_pylist())], dtype=float)
            scores = 1 / (1 + np.exp(-np.clip(sums, -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*names, "score"])

    return documents.mapInArrow(run, StructType(list(documents.schema)).add("score", "double"))
