"""A training corpus from raw documents, in five stages.

Low-quality documents go first, then exact copies and near copies.  The rest
is mixed to target weights per source, and every chosen document is cut into
subword pieces.  Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.exact_copies import drop_copies
from tideline.llm.mixture import draw_mixture
from tideline.llm.near_copies import drop_near_copies
from tideline.llm.quality import fit_quality, keep_good
from tideline.llm.segmentation import sample_segmentations
from tideline.llm.tables import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the labelled documents among these."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return keep_good(docs, fit_quality(docs, labels, F.lit(True)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80% shingle similarity."""
    return drop_near_copies(docs, percent=80)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each source at its target share of words: a document comes as often as the mix takes it."""
    return draw_mixture(docs)


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Subword pieces of every document that the mix holds."""
    return sample_segmentations(docs)


STAGES = [
    ("quality", keep_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", keep_one_of_near_copies),
    ("mixture", mix_to_weights),
    ("segmentation", segment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
