"""The corpus operators bound to a folder of tables: query(spark, base_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.exact_copies import copy_groups
from tideline.llm.labelled import fold
from tideline.llm.licenses import scan_licenses
from tideline.llm.main_text import extract_main_text
from tideline.llm.mixture import mix_sources
from tideline.llm.near_copies import near_copy_groups
from tideline.llm.neighbours import nearest_neighbours
from tideline.llm.personal_data import find_personal_data
from tideline.llm.quality import fit_quality, score_quality
from tideline.llm.segmentation import sample_segmentations
from tideline.llm.shards import assign_shards
from tideline.llm.toxicity import fit_toxicity, score_toxicity

SHARDS = 24


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity; a third of the labelled documents is held out of training."""
    docs, held_out = _read(spark, base_dir, "documents"), fold(F.col("doc_id"), 3) == 1
    model = fit_toxicity(docs, _read(spark, base_dir, "labels"), ~held_out)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "spans")


def exact_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents with equal texts and name the one of each group that stays."""
    return copy_groups(_read(spark, base_dir, "documents"))


def sampled_segmentations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two distinct subword segmentations of every document, for training with varied tokenization."""
    return sample_segmentations(_read(spark, base_dir, "documents"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(_read(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where documents hold mail and IP addresses, card and phone numbers, links and account identifiers."""
    return find_personal_data(_read(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose five-word shingles overlap in at least 85% of their union."""
    return near_copy_groups(_read(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for quality; a fifth of the labelled documents is held out of training."""
    docs, held_out = _read(spark, base_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    model = fit_quality(docs, _read(spark, base_dir, "labels"), ~held_out)
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def license_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which licences documents name or carry notices of, and where."""
    return scan_licenses(_read(spark, base_dir, "documents"))


def shard_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into 24 shards of equal row counts that share one mixture of sources."""
    return assign_shards(_read(spark, base_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Choose documents, some more than once, so that every source reaches its target share of words."""
    return mix_sources(_read(spark, base_dir, "documents"))


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return extract_main_text(_read(spark, base_dir, "pages"))
