"""Jobs over the post feed that need no text analysis.

Every job counts a message once however often the broker delivered it.
Counting jobs aggregate ``(window, group, message_id)`` first, which both
removes the copies and pre-aggregates before the final shuffle, so a hot
language, author or minute is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions import payload as P
from tideline.functions.time import window_start
from tideline.operators.posts import classify_posts, english_posts, read_payloads, readable_posts
from tideline.operators.sampling import bernoulli_by_key
from tideline.operators.sessions import sessionize


def _distinct_message_counts(df: DataFrame, keys: list[str], out: str = "messages") -> DataFrame:
    """Number of distinct message_ids per ``keys`` (copies counted once)."""
    return (df.select(*keys, "message_id").distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias(out)))


def english_post_texts(posts: DataFrame) -> DataFrame:
    """Lower-cased text of every distinct English post."""
    return english_posts(posts).select("message_id", "publish_time", "text")


def post_rejects(posts: DataFrame) -> DataFrame:
    """Messages that are not readable English posts, with the first failed check."""
    refused = classify_posts(posts).filter(F.col("reason").isNotNull())
    return (refused.select("message_id", "publish_time", "reason", "payload")
            .dropDuplicates(["message_id"]))


def reject_counts_per_window(posts: DataFrame, seconds: int = 60) -> DataFrame:
    """Per minute: distinct messages accepted as English posts and refused per reason."""
    df = classify_posts(posts).select(
        window_start(F.col("publish_time"), seconds).alias("window_start"),
        F.coalesce(F.col("reason"), F.lit("accepted")).alias("reason"), "message_id")
    return _distinct_message_counts(df, ["window_start", "reason"])


def language_mix_per_window(posts: DataFrame, seconds: int = 60) -> DataFrame:
    """Per minute and declared language (as written): distinct messages.

    '<none>' marks objects without a string lang, '<invalid>' unreadable payloads.
    """
    df = classify_posts(posts)
    lang = (F.when(~F.col("readable"), F.lit("<invalid>"))
            .when(F.col("lang").isNull(), F.lit("<none>"))
            .otherwise(F.col("lang")))
    df = df.select(window_start(F.col("publish_time"), seconds).alias("window_start"),
                   lang.alias("lang"), "message_id")
    return _distinct_message_counts(df, ["window_start", "lang"])


def payload_shape_counts(posts: DataFrame, seconds: int = 3600) -> DataFrame:
    """Per hour and payload shape (sorted top-level keys): distinct messages."""
    df = read_payloads(posts)
    keys = P.top_level_keys(F.col("obj"))
    shape = (F.when(~F.col("readable"), F.lit("<invalid>"))
             .when(F.size(keys) == 0, F.lit("{}"))
             .otherwise(F.array_join(keys, ",")))
    df = df.select(window_start(F.col("publish_time"), seconds).alias("window_start"),
                   shape.alias("shape"), "message_id")
    return _distinct_message_counts(df, ["window_start", "shape"])


def author_post_counts(posts: DataFrame, seconds: int = 3600) -> DataFrame:
    """Per hour and author: distinct messages, whatever the payload holds."""
    df = posts.filter(F.col("author_id").isNotNull()).select(
        window_start(F.col("publish_time"), seconds).alias("window_start"), "author_id", "message_id")
    return _distinct_message_counts(df, ["window_start", "author_id"])


def hashtag_counts(posts: DataFrame, seconds: int = 3600) -> DataFrame:
    """Per hour and lower-cased declared hashtag: occurrences and messages."""
    df = readable_posts(posts).select(
        "message_id", window_start(F.col("publish_time"), seconds).alias("window_start"),
        P.string_items(F.col("obj"), "$.entities.hashtags", "$.text").alias("tags"))
    # One row per message first (copies are identical), then one per hashtag.
    per_message = (df.dropDuplicates(["message_id"])
                   .select("window_start", "message_id", F.explode("tags").alias("tag"))
                   .select("window_start", "message_id", F.lower("tag").alias("hashtag")))
    per_message_counts = per_message.groupBy("window_start", "hashtag", "message_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_message_counts.groupBy("window_start", "hashtag").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("messages"))


def approx_post_length_quantiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per declared language: messages, and median and 90th percentile of the
    text length in code points (rank error at most 1/accuracy)."""
    df = (readable_posts(posts)
          .select("message_id", F.coalesce(F.col("lang"), F.lit("<none>")).alias("lang"),
                  F.char_length("text").alias("length"))
          .dropDuplicates(["message_id"]))
    q = F.percentile_approx("length", [0.5, 0.9], accuracy)
    return (df.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("lang", "n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def approx_distinct_authors_per_window(posts: DataFrame, seconds: int = 3600, rsd: float = 0.01) -> DataFrame:
    """Per hour: estimated distinct authors (HyperLogLog++) and exact messages."""
    df = posts.filter(F.col("author_id").isNotNull()).select(
        window_start(F.col("publish_time"), seconds).alias("window_start"), "author_id", "message_id")
    authors = df.groupBy("window_start").agg(
        F.approx_count_distinct("author_id", rsd).cast("double").alias("authors"))
    messages = _distinct_message_counts(df, ["window_start"])
    return authors.join(messages, "window_start").select("window_start", "authors", "messages")


def review_sample(posts: DataFrame, fraction: float = 0.05, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of readable messages for human rating.

    The draw hashes (seed, message_id), so it does not depend on partitioning
    or delivery order, and copies of a message share one decision.
    """
    df = readable_posts(posts)
    chosen = bernoulli_by_key(df, "message_id", fraction, seed)
    return (chosen.select("message_id", F.coalesce(F.col("lang"), F.lit("<none>")).alias("lang"), "text")
            .dropDuplicates(["message_id"]))


def author_sessions(posts: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Activity sessions per author, split by silences longer than the gap."""
    df = (posts.filter(F.col("author_id").isNotNull())
          .select("author_id", "message_id", "publish_time")
          .dropDuplicates(["message_id"]))
    return sessionize(df, "author_id", "publish_time", gap_seconds)


# Post creation time as written by the feed, e.g. 'Mon Mar 02 10:11:12 +0000 2026'.
POST_TIME_PATTERN = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
                     r" [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$")


def parse_post_time(text):
    """'EEE MMM dd HH:mm:ss Z yyyy' (English names) as an instant, else null.

    Spark parses no day-of-week field, so the date is read without it and
    the written day name must match the date's own.
    """
    parsed = F.try_to_timestamp(F.substring(text, 5, 1 << 20), F.lit("MMM dd HH:mm:ss Z yyyy"))
    local_day = F.date_format(
        F.convert_timezone(F.current_timezone(), F.substring(text, 21, 5), parsed.cast("timestamp_ntz")), "EEE")
    return F.when(text.rlike(POST_TIME_PATTERN) & (local_day == F.substring(text, 1, 3)), parsed)


def posts_table(posts: DataFrame) -> DataFrame:
    """Accepted posts in typed form, one row per distinct message_id."""
    return posts_table_rows(posts).dropDuplicates(["message_id"])


def posts_table_rows(posts: DataFrame) -> DataFrame:
    """Accepted posts in typed form, one row per input row (copies kept)."""
    df = readable_posts(posts)
    created = P.string_field(F.col("obj"), "$.created_at")
    tags = P.string_items(F.col("obj"), "$.entities.hashtags", "$.text")
    return (df.select(
        "message_id", "publish_time", "author_id",
        P.bigint_field(F.col("obj"), "$.id").alias("post_id"),
        "text", "lang",
        parse_post_time(created).alias("created_at"),
        tags.alias("hashtags")))


def posts_parsed_rows(posts: DataFrame) -> DataFrame:
    """Every row typed as a post, with ``reason`` (null when accepted, else
    bad_json, no_text or text_not_string) and the payload."""
    df = classify_posts(posts)
    created = P.string_field(F.col("obj"), "$.created_at")
    tags = P.string_items(F.col("obj"), "$.entities.hashtags", "$.text")
    reason = (F.when(~F.col("readable"), F.lit("bad_json"))
              .when(F.col("text_type").isNull() | (F.col("text_type") == F.lit("VOID")), F.lit("no_text"))
              .when(F.col("text_type") != F.lit("STRING"), F.lit("text_not_string")))
    return df.select(
        "message_id", "publish_time", "author_id",
        P.bigint_field(F.col("obj"), "$.id").alias("post_id"),
        "text", "lang", parse_post_time(created).alias("created_at"), tags.alias("hashtags"),
        reason.alias("reason"), "payload")


def posts_quarantine(posts: DataFrame) -> DataFrame:
    """Messages refused by ``posts_table`` with the reason."""
    return posts_quarantine_rows(posts).dropDuplicates(["message_id"])


def posts_quarantine_rows(posts: DataFrame) -> DataFrame:
    """Refused rows with the reason, copies kept."""
    df = classify_posts(posts)
    reason = (F.when(~F.col("readable"), F.lit("bad_json"))
              .when(F.col("text_type").isNull() | (F.col("text_type") == F.lit("VOID")), F.lit("no_text"))
              .when(F.col("text_type") != F.lit("STRING"), F.lit("text_not_string")))
    return (df.select("message_id", "publish_time", reason.alias("reason"), "payload")
            .filter(F.col("reason").isNotNull()))


# Reference statements (DuckDB SQL over the input tables, registered as
# views under their names) that state what some jobs above return.
AUTHOR_POST_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch_us(publish_time) / 3600000000) * 3600) AS window_start, author_id,
       count(DISTINCT message_id) AS messages
FROM posts WHERE author_id IS NOT NULL GROUP BY ALL
"""

AUTHOR_SESSIONS_SQL = """
WITH m AS (SELECT DISTINCT author_id, message_id, publish_time FROM posts WHERE author_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(publish_time) OVER w IS NULL
                       OR publish_time - lag(publish_time) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS s
      FROM m WINDOW w AS (PARTITION BY author_id ORDER BY publish_time, message_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY author_id ORDER BY publish_time, message_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT author_id, min(publish_time) AS session_start, max(publish_time) AS session_end, count(*) AS messages
FROM n GROUP BY author_id, sid
"""
