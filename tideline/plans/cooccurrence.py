"""Nouns that English posts mention together: leading pairs per hour, and clusters.

A pair is in no more posts than its rarer noun.  So a first count over the most
frequent nouns sets a bar, and only nouns that reach it are paired in the
second, exact count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.time import window_start
from tideline.operators.graph import connected_groups
from tideline.operators.posts import post_nouns
from tideline.session import new_work_dir
from tideline.sinks.tables import store_rows


def _pairs(nouns: Column) -> Column:
    """All pairs of a sorted array without repeats, as (noun_a, noun_b) in order."""
    return F.flatten(F.transform(nouns, lambda a: F.transform(
        F.filter(nouns, lambda b: b > a), lambda b: F.struct(a.alias("noun_a"), b.alias("noun_b")))))


def _count_pairs(mentions: DataFrame, window: list[str]) -> DataFrame:
    """Posts per window and pair, of mentions with one row per post and noun."""
    grouped = mentions.groupBy(*window, "message_id").agg(F.array_sort(F.collect_set("noun")).alias("nouns")).where(F.size("nouns") > 1)
    return (grouped.select(*window, F.explode(_pairs(F.col("nouns"))).alias("pair")).groupBy(*window, "pair.noun_a", "pair.noun_b")
            .agg(F.count(F.lit(1)).alias("posts")))


def _rank(rows: DataFrame, order: list[Column], k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("window_start").orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= k)


def hourly_top_noun_pairs(posts: DataFrame, lexicon: DataFrame, k: int = 20, seconds: int = 3600) -> DataFrame:
    """The k pairs of distinct nouns that most English posts of each window mention together.

    The ``2 * k`` most frequent nouns of a window give a first ranking, whose
    k-th pair sets the bar.  A better pair has two nouns in at least that many
    posts.  Where the bar is a single post, pairs of single posts compete by
    their names alone, and each post offers only its first k of them.
    """
    spark = posts.sparkSession
    per_post = store_rows(post_nouns(posts, lexicon).select(
        "message_id", window_start(F.col("publish_time"), seconds).alias("window_start"),
        F.array_sort(F.array_distinct("nouns")).alias("nouns")), new_work_dir(spark, "post-nouns"))
    mentions = per_post.select("message_id", "window_start", F.explode("nouns").alias("noun"))
    counts = store_rows(mentions.groupBy("window_start", "noun").agg(F.count(F.lit(1)).alias("noun_posts")), new_work_dir(spark, "noun-posts"))

    leading = _rank(counts, [F.col("noun_posts").desc(), F.col("noun")], 2 * k).select("window_start", "noun")
    best = [F.col("posts").desc(), F.col("noun_a"), F.col("noun_b")]
    first = _rank(_count_pairs(mentions.join(leading, ["window_start", "noun"]), ["window_start"]), best, k)
    bars = store_rows(first.where(F.col("rank") == k).select("window_start", F.col("posts").alias("bar")), new_work_dir(spark, "bars"))

    bar = F.coalesce("bar", F.lit(1))
    frequent = counts.join(bars, "window_start", "left").where(F.col("noun_posts") >= F.greatest(bar, F.lit(2))).select("window_start", "noun")
    repeated = _count_pairs(mentions.join(frequent, ["window_start", "noun"]), ["window_start"])
    offered = F.slice(_pairs(F.slice("nouns", 1, k + 1)), 1, k)
    single = (per_post.join(bars, "window_start", "left").where(bar == 1)
              .select("window_start", F.explode(offered).alias("pair"))
              .select("window_start", "pair.*", F.lit(1).cast("long").alias("posts")))
    pairs = repeated.unionByName(single).groupBy("window_start", "noun_a", "noun_b").agg(F.max("posts").alias("posts"))
    return _rank(pairs, best, k).select("window_start", "rank", "noun_a", "noun_b", "posts")


def noun_cooccurrence_components(posts: DataFrame, lexicon: DataFrame, min_posts: int = 20) -> DataFrame:
    """Connected groups of nouns, linked where at least ``min_posts`` English posts hold both.

    Nouns in fewer posts can't have a link and drop out before pairs are formed.
    """
    spark = posts.sparkSession
    mentions = store_rows(post_nouns(posts, lexicon).select("message_id", F.explode(F.array_distinct("nouns")).alias("noun")),
                          new_work_dir(spark, "post-nouns"))
    frequent = mentions.groupBy("noun").agg(F.count(F.lit(1)).alias("noun_posts")).where(F.col("noun_posts") >= min_posts).select("noun")
    linked = _count_pairs(mentions.join(frequent, "noun"), []).where(F.col("posts") >= min_posts)
    groups = connected_groups(linked.select(F.col("noun_a").alias("a"), F.col("noun_b").alias("b")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return groups.join(sizes, "component").select(F.col("node").alias("noun"), "component", "size")
