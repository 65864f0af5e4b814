"""Trending terms of English posts as a continuous job.

The stream parses each arriving message once, drops redelivered copies,
tags the tokens against the lexicon (a static table)
and counts nouns and adjectives per 30-second window.  Two variants:

* ``run_trending_terms`` counts every row whatever its arrival order.  The
  only streaming state is the set of message ids seen (for deduplication);
  every micro-batch writes its refused messages and its own window counts
  to the noun and adjective tables, one folder per batch attempt, and
  ``trending_tables`` adds the batches up.  Pass ``watermark_delay`` to
  keep message ids only that long.
* ``run_trending_terms_closed`` closes each window when the watermark
  passes its end, appends it once, and drops posts arriving after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from tideline.functions.text import fold_lower, is_noise_noun
from tideline.functions.time import interval, wall_time, window_start
from tideline.operators.posts import classify_posts, tag_tokens
from tideline.plans.terms import first_windows, sliding_counts
from tideline.sinks.tables import path_exists
from tideline.sources import read_stream
from tideline.streaming.runner import (DEDUP_HORIZON, few_state_partitions, file_sink, finish, read_batches, run,
                                       write_batch_folder)

SEOUL = "Asia/Seoul"
NOUN_SCHEMA = StructType([StructField("date", TimestampNTZType()), StructField("noun", StringType()),
                          StructField("count", LongType()), StructField("batch_id", LongType()),
                          StructField("attempt", StringType())])
ADJ_SCHEMA = StructType([StructField("date", TimestampNTZType()), StructField("adj", StringType()),
                         StructField("count", LongType()), StructField("batch_id", LongType()),
                         StructField("attempt", StringType())])
RESULT_SCHEMA = "kind string, date timestamp_ntz, term string, count bigint"
REJECT_SCHEMA = StructType([StructField("message_id", LongType()), StructField("reason", StringType()),
                            StructField("payload", StringType())])


def english_terms(english: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Noun and adjective occurrences of (message_id, publish_time, text) rows."""
    toks = tag_tokens(english, lexicon)
    kind = (F.when(F.col("tag") == F.lit("NOUN"), F.lit("noun"))
            .when(F.col("tag") == F.lit("ADJ"), F.lit("adj")))
    keep = (F.col("kind") == F.lit("adj")) | ((F.col("kind") == F.lit("noun")) & ~is_noise_noun(F.col("token")))
    return toks.withColumn("kind", kind).filter(keep).select("publish_time", "kind", F.col("token").alias("term"))


def countable_terms(posts: DataFrame, lexicon: DataFrame, watermark_delay: str | None = None) -> DataFrame:
    """Noun and adjective occurrences of distinct English posts (stream or batch)."""
    english = classify_posts(posts).filter(F.col("reason").isNull()).select(
        "message_id", "publish_time", fold_lower(F.col("text")).alias("text"))
    if watermark_delay:
        english = (english.withWatermark("publish_time", watermark_delay)
                   .dropDuplicatesWithinWatermark(["message_id"]))
    else:
        english = english.dropDuplicates(["message_id"])
    return english_terms(english, lexicon)


def window_counts(terms: DataFrame, seconds: int = 30, zone: str = SEOUL) -> DataFrame:
    counts = terms.groupBy("kind", F.window("publish_time", interval(seconds)).alias("w"), "term").agg(
        F.count(F.lit(1)).alias("count"))
    return counts.select("kind", wall_time(F.col("w.start"), zone).alias("date"), "term", "count")


def _paths(base: str) -> dict[str, str]:
    return {"noun": f"{base}/noun", "adj": f"{base}/adj", "rejects": f"{base}/rejects",
            "checkpoint": f"{base}/_checkpoints/feed"}


def one_text() -> list:
    """What a classified message needs from here on: the payload if it is refused, else the lower-cased text."""
    refused = F.col("reason").isNotNull()
    return ["message_id", "publish_time", "reason", F.when(refused, F.col("payload")).alias("payload"),
            F.when(~refused, fold_lower(F.col("text"))).alias("text")]


def run_trending_terms(spark: SparkSession, base_dir: str, out_dir: str, seconds: int = 30,
                       watermark_delay: str | None = DEDUP_HORIZON, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> None:
    """Run the counting stream over the ``posts`` files in ``base_dir``.

    Each message is parsed once and deduplicated by message_id (the only
    streaming state, kept for ``watermark_delay``; None: for ever).  Every micro-batch then writes its refused messages
    to ``out_dir/rejects`` and its noun and adjective counts per window to
    ``out_dir/noun`` and ``out_dir/adj``, one folder per batch attempt;
    ``trending_tables`` adds the batches up.  Counting needs no state, so
    rows count whatever their order within the delay.  Restarting with the
    same ``out_dir`` resumes from the checkpoint.
    """
    paths = _paths(out_dir)
    posts = read_stream(spark, base_dir, "posts", max_files_per_trigger)
    lexicon = spark.read.parquet(f"{base_dir.rstrip('/')}/lexicon.parquet")
    feed = classify_posts(posts).select(*one_text())
    if watermark_delay:
        feed = feed.withWatermark("publish_time", watermark_delay).dropDuplicatesWithinWatermark(["message_id"])
    else:
        feed = feed.dropDuplicates(["message_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch_folder(batch.filter(F.col("reason").isNotNull()).select("message_id", "reason", "payload"),
                               paths["rejects"], batch_id)
            english = batch.filter(F.col("reason").isNull()).select("message_id", "publish_time", "text")
            counts = window_counts(english_terms(english, lexicon), seconds).persist()
            try:
                write_batch_folder(counts.filter(F.col("kind") == "noun")
                                   .select("date", F.col("term").alias("noun"), "count"), paths["noun"], batch_id)
                write_batch_folder(counts.filter(F.col("kind") == "adj")
                                   .select("date", F.col("term").alias("adj"), "count"), paths["adj"], batch_id)
            finally:
                counts.unpersist()
        finally:
            batch.unpersist()

    run(feed.writeStream.outputMode("append").foreachBatch(write)
        .option("checkpointLocation", paths["checkpoint"]), trigger)


def trending_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts from the noun and adjective tables: kind, date, term, count."""
    paths = _paths(out_dir)
    parts = []
    for kind, schema, term in (("noun", NOUN_SCHEMA, "noun"), ("adj", ADJ_SCHEMA, "adj")):
        if path_exists(spark, paths[kind]):
            batches = read_batches(spark, paths[kind], schema)
            current = batches.groupBy("date", term).agg(F.sum("count").alias("count"))
            parts.append(current.select(F.lit(kind).alias("kind"), "date", F.col(term).alias("term"), "count"))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]


def trending_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Refused messages (message_id, reason, payload), one row per message."""
    path = _paths(out_dir)["rejects"]
    if not path_exists(spark, path):
        return spark.createDataFrame([], REJECT_SCHEMA)
    return spark.read.schema(REJECT_SCHEMA).parquet(path).dropDuplicates(["message_id"])


def run_trending_terms_closed(spark: SparkSession, base_dir: str, out_dir: str, seconds: int = 30,
                              watermark_delay: str = "10 seconds", trigger: dict | None = None,
                              max_files_per_trigger: int | None = 1) -> DataFrame:
    """Counting stream that closes windows at the watermark (append mode).

    Each window is written once, when the watermark passes its end; posts
    older than the watermark are dropped.  Returns the closed-window table.
    """
    # One task reads a file; dealt out first, its payloads are parsed by all.
    posts = (read_stream(spark, base_dir, "posts", max_files_per_trigger)
             .select("message_id", "publish_time", "payload").repartition("message_id"))
    lexicon = spark.read.parquet(f"{base_dir.rstrip('/')}/lexicon.parquet")
    terms = countable_terms(posts, lexicon, watermark_delay)
    counts = terms.groupBy("kind", F.window("publish_time", interval(seconds)).alias("w"), "term").agg(
        F.count(F.lit(1)).alias("count"))
    rows = counts.select("kind", wall_time(F.col("w.start"), SEOUL).alias("date"), "term", "count")
    path, checkpoint = f"{out_dir}/closed", f"{out_dir}/_checkpoints/closed"
    with few_state_partitions(spark):
        query = run(file_sink(rows, path, checkpoint), trigger, wait=False)
    finish(query)
    if not path_exists(spark, path):
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(path)


SLIDING_SCHEMA = StructType([StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
                             StructField("noun", StringType()), StructField("count", LongType()),
                             StructField("batch_id", LongType()), StructField("attempt", StringType())])


def _distinct_english(spark: SparkSession, base_dir: str, watermark_delay: str | None,
                      max_files_per_trigger: int | None) -> DataFrame:
    """The feed's distinct English posts as a stream; its only state is the set of message ids seen."""
    posts = read_stream(spark, base_dir, "posts", max_files_per_trigger)
    english = classify_posts(posts).filter(F.col("reason").isNull()).select(
        "message_id", "publish_time", fold_lower(F.col("text")).alias("text"))
    if watermark_delay:
        return english.withWatermark("publish_time", watermark_delay).dropDuplicatesWithinWatermark(["message_id"])
    return english.dropDuplicates(["message_id"])


def _nouns(english: DataFrame, lexicon: DataFrame) -> DataFrame:
    return english_terms(english, lexicon).filter(F.col("kind") == F.lit("noun")).select(
        "publish_time", F.col("term").alias("noun"))


def run_sliding_noun_counts(spark: SparkSession, base_dir: str, out_dir: str, size: str = "5 minutes",
                            slide: str = "30 seconds", watermark_delay: str | None = None,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Noun occurrences per sliding window as a continuously updated stream.

    As in ``run_trending_terms``, the only streaming state is the set of
    message ids seen; every micro-batch writes its own counts per window and
    noun to ``out_dir/counts`` (one folder per batch attempt), and
    ``sliding_noun_table`` adds the batches up into the current counts.
    """
    english = _distinct_english(spark, base_dir, watermark_delay, max_files_per_trigger)
    lexicon = spark.read.parquet(f"{base_dir.rstrip('/')}/lexicon.parquet")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(sliding_counts(_nouns(batch, lexicon), size, slide), f"{out_dir}/counts", batch_id)

    run(english.writeStream.outputMode("append").foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/counts"), trigger)


def sliding_noun_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: window_start, window_end, noun, count."""
    path = f"{out_dir}/counts"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, noun string, count bigint")
    batches = read_batches(spark, path, SLIDING_SCHEMA)
    return batches.groupBy("window_start", "window_end", "noun").agg(F.sum("count").alias("count"))


NEW_NOUN_SCHEMA = StructType([StructField("noun", StringType()), StructField("window_start", TimestampType()),
                              StructField("count", LongType()), StructField("batch_id", LongType()),
                              StructField("attempt", StringType())])


def run_new_nouns(spark: SparkSession, base_dir: str, out_dir: str, seconds: int = 30,
                  watermark_delay: str | None = None, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> None:
    """Watch the feed for new vocabulary.

    Every micro-batch writes each of its nouns once, at the earliest window
    that the batch has of it; ``new_noun_table`` settles these across batches,
    so a late post can still move a noun's first window back.
    """
    english = _distinct_english(spark, base_dir, watermark_delay, max_files_per_trigger)
    lexicon = spark.read.parquet(f"{base_dir.rstrip('/')}/lexicon.parquet")

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = (_nouns(batch, lexicon).groupBy("noun", window_start(F.col("publish_time"), seconds).alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("count")))
        write_batch_folder(first_windows(counts).toDF("noun", "window_start", "count"), f"{out_dir}/first", batch_id)

    run(english.writeStream.outputMode("append").foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/first"), trigger)


def new_noun_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each noun seen so far: noun, first_window, first_count."""
    batches = read_batches(spark, f"{out_dir}/first", NEW_NOUN_SCHEMA)
    return first_windows(batches.groupBy("noun", "window_start").agg(F.sum("count").alias("count")))
