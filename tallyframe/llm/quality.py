"""Text quality by voting of the nearest labelled documents in a latent-semantic space.

The terms are short patterns of letters, capitals, digits, spaces and punctuation, and words
or word pairs that repeat at once. They tell prose from tables, symbol noise, shouting and
repetition in any language. A singular value decomposition of the labelled documents'
weighted terms gives the space. Labelled vectors go to every task; each document is compared
with all of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .features import fold, labelled_sample

TERMS = 2048
REPEATS = 8  # terms for shares of repeated words and word pairs
DIMENSIONS = 24
NEIGHBOURS = 15
TIE = 1e-9  # cosines that differ by less are equal
SAMPLE_ROWS = 2000  # labelled documents of each class, at most
SAMPLE_CHARS = 20_000  # and their length
BLOCK_ROWS = 1024  # documents compared at once
BLOCK_BYTES = 1 << 20  # of a text whose patterns are counted at once

# A byte's kind: white space, lower-case letter or part of one, capital, digit, or itself.
KINDS = np.arange(256, dtype=np.uint32)
KINDS[[9, 10, 11, 12, 13, 32]] = 1
KINDS[[*range(97, 123), *range(128, 256)]] = 2
KINDS[65:91] = 3
KINDS[48:58] = 4


def terms(text: str) -> np.ndarray:
    """How often each term occurs, damped: the logarithm of one more than its share in 1,000."""
    data = text.encode()
    counts = np.zeros(TERMS + REPEATS)
    if not data:
        return counts
    for at in range(0, len(data), BLOCK_BYTES):
        kinds = KINDS[np.frombuffer(data[at:at + BLOCK_BYTES + 3], np.uint8)]
        if len(kinds) < 4:
            kinds = np.pad(kinds, (0, 4 - len(kinds)), constant_values=1)
        grams = kinds[:-3] | kinds[1:-2] << 8 | kinds[2:-1] << 16 | kinds[3:] << 24
        counts[:TERMS] += np.bincount(grams * np.uint32(2654435761) >> 21, minlength=TERMS)
    counts[:TERMS] *= 1000 / counts[:TERMS].sum()
    words = data.lower().split()
    for back in (1, 2):
        repeats = sum(map(eq, words, words[back:])) / max(1, len(words) - back)
        counts[TERMS + (back - 1) * REPEATS // 2:][:REPEATS // 2] = 1000 * repeats
    return np.log1p(counts)


@dataclass
class Neighbours:
    """Labelled documents as unit vectors, and how to bring other texts among them."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @property
    def telling(self) -> bool:
        """Whether both labels occur, so that scores tell texts apart."""
        return len(set(self.labels.tolist())) == 2

    def place(self, texts: list[str]) -> np.ndarray:
        found = np.array([terms(text) for text in texts]) * self.weights @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def score(self, texts: list[str]) -> np.ndarray:
        """Labels of the nearest vectors, each weighted by its cosine. All that are as near as the
        last of them vote too. Texts that resemble none get the labels' mean."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosines = self.place(texts) @ self.vectors.T
        last = max(0, len(self.labels) - NEIGHBOURS)
        least = np.partition(cosines, last, axis=1)[:, last:last + 1]
        weight = np.where(cosines >= least - TIE, np.maximum(cosines, 0), 0)
        total = weight.sum(axis=1)
        return np.where(total > 0, weight @ self.labels / np.maximum(total, 1e-12), self.labels.mean())


def train(rows: list[tuple[str, int]]) -> Neighbours:
    """Fit the space to the labelled rows and place them in it."""
    if not rows:
        return Neighbours(np.ones(TERMS + REPEATS), np.zeros((TERMS + REPEATS, 1)), np.empty((0, 1)), np.empty(0))
    found = np.array([terms(text) for text, _ in rows])
    weights = np.log((1 + len(rows)) / (1 + (found > 0).sum(axis=0))) + 1
    weighted = found * weights
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    model = Neighbours(weights, axes[:, ::-1][:, :DIMENSIONS].copy(), np.empty(0), np.array([y for _, y in rows], float))
    placed = weighted @ model.axes
    model.vectors = placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-12)
    return model


def quality(model: Neighbours):
    """Column function: the score of each text, 0 to 1; null counts as empty."""
    @F.arrow_udf(T.DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(at, BLOCK_ROWS).to_pylist() for at in range(0, len(texts), BLOCK_ROWS))
        found = np.concatenate([np.empty(0), *(model.score([x or "" for x in part]) for part in parts)])
        return pa.array(np.clip(found, 0, 1))

    return scores


def learn(docs: DataFrame, labels: DataFrame) -> Neighbours:
    """The neighbours that documents with a ``labels.quality`` make."""
    return train(labelled_sample(docs, labels, "quality", SAMPLE_ROWS, SAMPLE_CHARS))


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``. A quarter of the ids is held out: their labels are unused."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = fold("doc_id", 4) == 2
    score = quality(learn(docs, labels.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))
