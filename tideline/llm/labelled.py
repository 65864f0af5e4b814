"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, train: Column,
                    most_of_each: int) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels, at most ``most_of_each`` of either label, picked by a hash of the id.

    ``train`` is a condition on ``doc_id`` that a row must meet.  Rows without
    a label or a text are left out.
    """
    known = labels.where(train & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label")).where("label IN (0, 1)")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    zeros, ones = (known.where(F.col("label") == value).dropDuplicates(["doc_id"]).orderBy(*order).limit(most_of_each)
                   for value in (0, 1))
    chosen = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(zeros.unionByName(ones)), "doc_id")
    rows = sorted(chosen.select("doc_id", "label", "text").toPandas().itertuples(index=False))
    return [r.text for r in rows], [int(r.label) for r in rows]
