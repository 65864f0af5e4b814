"""Who and what stands for a trend: the accounts that start it, and the post that sums it up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.time import wall_time, window_start
from tideline.operators.posts import english_posts, post_nouns
from tideline.operators.windows import with_baseline
from tideline.plans.terms import SEOUL
from tideline.session import new_work_dir
from tideline.sinks.tables import store_rows


def trend_starters(posts: DataFrame, lexicon: DataFrame, min_count: int = 20, factor: float = 3.0, history: int = 6,
                   seconds: int = 3600) -> DataFrame:
    """author_id, breakouts, nouns: accounts that mention nouns in the ``history`` windows before these break out.

    A noun breaks out where it occurs at least ``min_count`` times and
    ``factor`` times as often as in the mean of those windows.  ``nouns``
    counts all distinct nouns of the account, to set its breakouts against.
    """
    mentions = post_nouns(posts, lexicon).select(
        "author_id", window_start(F.col("publish_time"), seconds).alias("window_start"), F.explode("nouns").alias("noun"))
    mentions = store_rows(mentions.groupBy("author_id", "window_start", "noun").agg(F.count(F.lit(1)).alias("count")),
                          new_work_dir(posts.sparkSession, "author-nouns"))
    counts = mentions.groupBy("noun", "window_start").agg(F.sum("count").alias("count"))
    breakouts = with_baseline(counts, "noun", "count", history, seconds).where(
        (F.col("count") >= min_count) & (F.col("count") >= F.lit(factor) * F.col("baseline")))
    before = F.explode(F.transform(F.sequence(F.lit(1), F.lit(history)), lambda i: F.timestamp_seconds(
        F.unix_seconds("window_start") - i * seconds)))
    early = breakouts.select("noun", F.col("window_start").alias("breakout"), before.alias("window_start"))
    authors = mentions.where("author_id IS NOT NULL")
    started = (authors.join(early, ["noun", "window_start"]).select("author_id", "noun", "breakout").distinct()
               .groupBy("author_id").agg(F.count(F.lit(1)).alias("breakouts")))
    nouns = authors.select("author_id", "noun").distinct().groupBy("author_id").agg(F.count(F.lit(1)).alias("nouns"))
    return started.join(nouns, "author_id")


def trend_digest(posts: DataFrame, lexicon: DataFrame, k: int = 20, zone: str = SEOUL) -> DataFrame:
    """day, noun, posts, message_id, text, closeness: for the ``k`` leading nouns of each day, the post closest to all others.

    Each post is a vector of its other nouns, the rarer the heavier, with
    length 1.  The mean product of one vector with all is its product with
    their mean, so no two posts are ever compared.
    """
    per_post = store_rows(post_nouns(posts, lexicon).select(
        "message_id", wall_time(F.col("publish_time"), zone).cast("date").alias("day"), "nouns"), new_work_dir(posts.sparkSession, "day-nouns"))
    mentions = per_post.select("day", "message_id", F.explode("nouns").alias("noun")).groupBy("day", "message_id", "noun").agg(F.count(F.lit(1)).alias("n"))
    counts = mentions.groupBy("day", "noun").agg(F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("holding"))
    days = per_post.groupBy("day").agg(F.count(F.lit(1)).alias("posts"))
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.col("mentions").desc(), "noun"))
    leading = counts.withColumn("place", place).where(F.col("place") <= k).select("day", F.col("noun").alias("trend"))
    weights = counts.join(days, "day").select("day", "noun", F.log(F.col("posts") / F.col("holding")).alias("weight"))

    trends = leading.join(mentions.select("day", "message_id", F.col("noun").alias("trend")), ["day", "trend"])
    others = (trends.join(mentions.drop("n"), ["day", "message_id"]).where(F.col("noun") != F.col("trend"))
              .join(weights, ["day", "noun"]).where("weight > 0"))
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("day", "trend", "message_id")))
    vectors = store_rows(others.select("day", "trend", "message_id", "noun", (F.col("weight") / length).alias("weight")),
                         new_work_dir(posts.sparkSession, "trend-vectors"))
    total = vectors.groupBy("day", "trend", "noun").agg(F.sum("weight").alias("total"))
    sizes = vectors.groupBy("day", "trend").agg(F.count_distinct("message_id").alias("posts"))
    products = (vectors.join(total, ["day", "trend", "noun"]).groupBy("day", "trend", "message_id")
                .agg(F.sum(F.col("weight") * F.col("total")).alias("product")))
    best = products.groupBy("day", "trend").agg(F.max(F.struct("product", "message_id")).alias("best"))
    chosen = store_rows(best.join(sizes, ["day", "trend"]).select("day", F.col("trend").alias("noun"), "posts", "best.message_id",
                                                                  (F.col("best.product") / F.col("posts")).alias("closeness")),
                        new_work_dir(posts.sparkSession, "chosen-posts"))
    return with_texts(chosen, posts)


def with_texts(chosen: DataFrame, posts: DataFrame) -> DataFrame:
    """The digest's rows with the texts of their posts.

    Other posts are left out before their payloads are read: Spark takes
    parsed texts for much smaller than they are, and would broadcast them all.
    """
    wanted = posts.join(chosen.select("message_id"), "message_id", "left_semi")
    return chosen.join(english_posts(wanted).select("message_id", "text"), "message_id").select(
        "day", "noun", "posts", "message_id", "text", "closeness")
