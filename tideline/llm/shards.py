"""Deal a corpus into shards that all carry the same mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked there.  The
rank divided by the source's size places each row on a line from 0 to 1, on
which every source is spread evenly.  The line, cut into equal row counts,
gives the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.ranks import add_rank, unit
from tideline.llm.tables import count_rows, materialize, shared_size, stratum

OVERHEAD_BYTES = 8
ROWS_PER_RUN = 100_000


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, source, shard, slot.

    Shard sizes differ by one row at most, and slots number a shard's rows
    from 0.  ``size`` is the text's UTF-8 bytes plus 8 for the record; a null
    text has none.  A null source is a source of its own.  Rows that repeat an
    id are dealt like any others.  The same rows and seed give the same shards
    whatever their order and partitions.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), "source", stratum(F.col("source")).alias("stratum"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("draw")), "shard-rows")
    total = count_rows(rows)
    runs = shared_size(docs.sparkSession, total, ROWS_PER_RUN)
    order = [F.col(c) for c in ("draw", "doc_id", "text_crc32", "size")]
    ranked = add_rank(rows, ["stratum"], unit(F.col("draw")), order, runs)
    members = rows.groupBy("stratum").agg(F.count(F.lit(1)).alias("members"))
    spread = materialize(ranked.join(members, "stratum").withColumn(
        "place", (F.col("rank") + 0.5) / F.col("members")).drop("rank", "members"), "shard-places")
    lined = add_rank(spread, [], F.col("place"), [F.col("place"), *order, F.col("stratum")], runs, "position")
    shard = F.floor(F.col("position") * shards / F.lit(max(total, 1)))
    return (lined.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("position") - F.ceil(F.col("shard") * F.lit(max(total, 1)) / shards))
            .select("doc_id", "size", "text_crc32", "source", "shard", "slot"))


def write_shards(docs: DataFrame, folder: str, shards: int, seed: int = 0) -> None:
    """Write the documents as one folder of Parquet files per shard (``shard=N``), with their slots.

    Expects unique, non-null ids.
    """
    places = assign_shards(docs, shards, seed).select(F.col("doc_id").alias("id"), "shard", "slot")
    (docs.select(F.struct("*").alias("document")).join(places, F.col("document.doc_id") == F.col("id")).drop("id")
     .repartition("shard", F.floor(F.col("slot") / ROWS_PER_RUN))
     .write.partitionBy("shard").parquet(folder))
