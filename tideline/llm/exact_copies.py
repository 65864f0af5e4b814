"""Exact duplicates by two passes over text fingerprints and a Bloom filter.

The first pass marks the filter positions that two or more rows fall on.  In
the second, a row with an unmarked position has a text that occurs once and
goes straight to the result.  Only the other rows are shuffled and grouped by
fingerprint, so a false alarm of the filter costs one shuffled row and never
changes the result.

Texts are equal when they are the same after lower-casing A-Z; null counts as
empty.  Of equal texts the row with the largest ``doc_id`` stays, and a null
id stays only where no row of the group has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.bloom import KeyFilter
from tideline.llm.tables import lower_ascii, materialize


def _fingerprint(text: Column) -> Column:
    return F.sha2(lower_ascii(text), 256)


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` names the row of the group that stays and ``kept`` tells
    whether this is it.  Rows that repeat an id with the same text are rows of
    one group like any others, and share the same ``kept``.
    """
    prints = materialize(docs.select("doc_id", _fingerprint(F.col("text")).alias("text_sha256")), "fingerprints")
    flagged = KeyFilter(prints, "text_sha256", repeated=True).flag(prints, "text_sha256", "repeated")
    single = flagged.where(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    repeated = flagged.where("repeated")
    groups = materialize(repeated.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copy-groups")
    grouped = repeated.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")
    return single.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, one row for each distinct text.

    Rows whose text occurs once are never shuffled.  Columns of any name pass
    unchanged, and an empty table stays empty.
    """
    packed = docs.select(F.struct("*").alias("row"), "doc_id", _fingerprint(F.col("text")).alias("text_sha256"))
    prints = materialize(packed.select("doc_id", "text_sha256"), "fingerprints")
    copies = KeyFilter(prints, "text_sha256", repeated=True)
    keepers = (copies.flag(prints, "text_sha256", "repeated").where("repeated")
               .groupBy(F.col("text_sha256").alias("sha")).agg(F.max("doc_id").alias("keep_id")))
    flagged = copies.flag(packed, "text_sha256", "repeated")
    chosen = flagged.where("repeated").join(
        materialize(keepers, "keepers"),
        (F.col("text_sha256") == F.col("sha")) & F.col("doc_id").eqNullSafe(F.col("keep_id")), "left_semi")
    return (flagged.where(~F.col("repeated")).select("row")
            .unionByName(chosen.dropDuplicates(["text_sha256"]).select("row")).select("row.*"))
