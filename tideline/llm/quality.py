"""A text quality classifier: learned embeddings of hashed words and character n-grams.

A document is the mean of its words' vectors plus the mean of its character
4-grams' vectors, and a softmax layer turns that into two class shares.  A
word that repeats the one before it counts as one special word, whatever it
is.  Vectors and layer are learned together by stochastic gradient descent.
Because a document's vector is a mean, scoring needs one number per feature:
the layer's answer to its vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.hashing import RangeHasher, Stretch, stretches, word_ranges
from tideline.llm.labelled import labelled_sample
from tideline.llm.tables import map_columns, release_memory, slices
from tideline.session import ship_package

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
REPEATED = 2 * BUCKETS
GRAM_BYTES = 4
DIMENSIONS = 8
EPOCHS = 6
RATE = 1.0
SAMPLE_OF_EACH = 3_000


def _features(part: Stretch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word features with their piece numbers, and the 4-gram at every byte with a mask of the valid ones."""
    starts, ends = word_ranges(part.data)
    hashes = RangeHasher(part.data).hash(starts, ends)
    piece = np.searchsorted(part.bounds, starts, side="right") - 1
    words = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) + BUCKETS
    words[1:][(hashes[1:] == hashes[:-1]) & (piece[1:] == piece[:-1])] = REPEATED
    padded = np.concatenate((part.data, np.zeros(GRAM_BYTES - 1, np.uint8))).astype(np.uint32)
    grams = np.zeros(len(part.data), np.uint32)
    for i in range(GRAM_BYTES):
        grams |= padded[i: i + len(part.data)] << np.uint32(8 * i)
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    valid = np.ones(len(grams), bool)
    for i in range(1, GRAM_BYTES + 1):
        valid[np.maximum(part.bounds[1:] - i, part.bounds[:-1])] = False
    return words, piece, grams, valid


@dataclass
class QualityModel:
    """Score of every feature, and the constant part."""

    weights: np.ndarray
    constant: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The share of class 1 for each text; an empty text gets that of the constant part."""
        sums, counts = np.zeros((2, len(texts))), np.zeros((2, len(texts)))
        for part in stretches(texts):
            words, piece, grams, valid = _features(part)
            np.add.at(sums[0], part.owners[piece], self.weights[words])
            np.add.at(counts[0], part.owners[piece], 1)
            np.add.at(sums[1], part.owners, np.add.reduceat(self.weights[grams] * valid, part.bounds[:-1]))
            np.add.at(counts[1], part.owners, np.add.reduceat(valid.astype(np.int64), part.bounds[:-1]))
        return 1 / (1 + np.exp(-self.constant - (sums / np.maximum(counts, 1)).sum(axis=0)))


def train_quality(texts: list[str], labels: list[int], seed: int = 0) -> QualityModel:
    """Learn from texts with labels 0 and 1; without any, every text scores one half."""
    documents = []
    for text, label in zip(texts, labels):
        words, grams = [], []
        for part in stretches([text]):
            found, _, all_grams, valid = _features(part)
            words.append(found)
            grams.append(all_grams[valid])
        if words:
            both = [np.unique(np.concatenate(kind), return_counts=True) for kind in (words, grams)]
            ids = np.concatenate([ids for ids, _ in both]).astype(np.int32)
            share = np.concatenate([counts / max(counts.sum(), 1) for _, counts in both]).astype(np.float32)
            documents.append((ids, share, label))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-0.5, 0.5, (2 * BUCKETS + 1, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, constant = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * len(documents)
    for step, at in enumerate(i for _ in range(EPOCHS) for i in random.permutation(len(documents))):
        ids, share, label = documents[at]
        rate = RATE * (1 - step / steps)
        rows = vectors[ids]
        hidden = share @ rows
        error = np.exp(hidden @ layer + constant)
        error /= error.sum()
        error[label] -= 1
        vectors[ids] = rows - (rate * share)[:, None] * (layer @ error)
        layer -= rate * 0.1 * np.outer(hidden, error)
        constant -= rate * 0.01 * error
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(constant[1] - constant[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, train: Column) -> QualityModel:
    """Learn ``quality`` from at most ``SAMPLE_OF_EACH`` labelled documents of either class."""
    return train_quality(*labelled_sample(docs, labels, "quality", train, SAMPLE_OF_EACH))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from the threshold on) of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(columns: dict[str, list]) -> dict[str, list]:
        scores = shared.value.scores(columns["text"])
        return {"doc_id": columns["doc_id"], "score": scores.tolist(), "predicted": (scores >= threshold).astype(int).tolist()}

    return map_columns(docs.select("doc_id", "text"), score, "doc_id long, score double, predicted int")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that the model does not reject, with all their columns, without a shuffle."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text in texts:
            yield pa.array(np.concatenate([np.zeros(0), *(shared.value.scores(part.to_pylist()) for part in slices(text))]))
        release_memory()

    packed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return packed.where(score("text") >= threshold).select("row.*")
