"""Topics of English posts.

Single posts are too short to show which words belong together, but what people
talk about changes from hour to hour.  So the posts of an hour are pooled, and
hours with the same unusual words are clustered.  A cluster's words, smoothed by
those of the whole feed, are a topic.  A post then gets the topic that best
explains its words, given that its hour's own topic is the likeliest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.text import is_link_or_hash, tokens
from tideline.functions.time import window_start
from tideline.operators.posts import english_posts
from tideline.session import new_work_dir
from tideline.sinks.tables import store_rows

VOCABULARY = 5_000
MIN_POSTS = 5
TITLE_WORDS = 8
# How much of a topic is its own; the rest is the feed's usual mixture of words.
OWN_SHARE = 0.3
# Chance that a post is about its hour's topic, before its words are read.
HOUR_SHARE = 0.8


def post_words(posts: DataFrame, seconds: int = 3600) -> DataFrame:
    """message_id, hour and word: the distinct words of English posts, links left out; a null word if there is none."""
    words = F.array_distinct(F.filter(tokens(F.col("text")), lambda token: ~is_link_or_hash(token)))
    return english_posts(posts).select("message_id", window_start(F.col("publish_time"), seconds).alias("hour"), F.explode_outer(words).alias("word"))


@dataclass
class TopicModel:
    """``words``: each word with its log probability per topic; ``hours``: each hour with its log topic shares."""

    words: DataFrame
    hours: DataFrame
    topics: int

    def log_chances(self, words: DataFrame) -> DataFrame:
        """Per post: the log probability of each topic together with the post's known words (``chances``)."""
        known, zero = words.join(F.broadcast(self.words), "word", "left"), F.lit(0.0)
        sums = known.groupBy("message_id", "hour").agg(
            *(F.coalesce(F.sum(F.col("log_chance")[i]), zero).alias(f"topic{i}") for i in range(self.topics)))
        return sums.join(self.hours, "hour", "left").select("message_id", F.array(
            *(F.col(f"topic{i}") + F.coalesce(F.col("log_share")[i], zero) for i in range(self.topics))).alias("chances"))

    def titles(self) -> DataFrame:
        """Per topic: the words that it holds far more often than the posts at large do."""
        each = self.words.select("word", "share", F.posexplode("log_chance").alias("topic", "log_chance"))
        lift = F.exp("log_chance") * (F.col("log_chance") - F.log("share"))
        ranked = each.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(lift.desc(), "word")))
        return (ranked.where(F.col("rank") <= TITLE_WORDS).groupBy("topic")
                .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda x: x["word"]).alias("topic_words")))


def fit_topics(words: DataFrame, topics: int = 30, seed: int = 1) -> TopicModel:
    """Learn from a table like that of ``post_words``; the ``VOCABULARY`` words in most posts take part.

    What the driver holds is bounded by that number times ``topics``.
    """
    spark = words.sparkSession
    counts = store_rows(words.where("word IS NOT NULL").groupBy("hour", "word").agg(F.count(F.lit(1)).alias("posts")), new_work_dir(spark, "hour-words"))
    leading = counts.groupBy("word").agg(F.sum("posts").alias("posts")).where(F.col("posts") >= MIN_POSTS).orderBy(F.col("posts").desc(), "word")
    vocabulary = leading.limit(VOCABULARY).collect()
    if not vocabulary:
        return TopicModel(spark.createDataFrame([], "word string, share double, log_chance array<double>"),
                          spark.createDataFrame([], "hour timestamp, log_share array<double>"), topics)
    usual = np.array([row["posts"] for row in vocabulary], float)
    usual /= usual.sum()
    places = spark.createDataFrame([(row["word"], i, float(usual[i])) for i, row in enumerate(vocabulary)], "word string, place int, share double")
    known = store_rows(counts.join(F.broadcast(places), "word"), new_work_dir(spark, "known-words"))
    size = len(vocabulary)

    @F.udf(VectorUDT())
    def to_vector(weights):
        return SparseVector(size, dict(weights))

    # Distances between these vectors are chi-square distances between the hours' words.
    weight = F.col("posts") / F.sum("posts").over(Window.partitionBy("hour")) / F.sqrt("share")
    hours = known.withColumn("weight", weight).groupBy("hour").agg(to_vector(F.collect_list(F.struct("place", "weight"))).alias("features"))
    hours = store_rows(hours, new_work_dir(spark, "hour-vectors"))
    clusters = store_rows(KMeans(k=topics, seed=seed, maxIter=30, predictionCol="topic").fit(hours).transform(hours).select("hour", "topic"),
                          new_work_dir(spark, "hour-topics"))
    chances = np.zeros((size, topics))
    for place, topic, posts in known.join(clusters, "hour").groupBy("place", "topic").agg(F.sum("posts")).collect():
        chances[place, topic] = posts
    chances = np.log(OWN_SHARE * chances / np.maximum(chances.sum(axis=0), 1) + (1 - OWN_SHARE) * usual[:, None])
    table = [(row["word"], float(usual[i]), chances[i].tolist()) for i, row in enumerate(vocabulary)]
    shares = F.transform(F.sequence(F.lit(0), F.lit(topics - 1)), lambda i: F.log(
        F.when(i == F.col("topic"), HOUR_SHARE).otherwise((1 - HOUR_SHARE) / max(topics - 1, 1))))
    return TopicModel(spark.createDataFrame(table, "word string, share double, log_chance array<double>"),
                      clusters.select("hour", shares.alias("log_share")), topics)


def post_topics(posts: DataFrame, topics: int = 30) -> DataFrame:
    """One row per English post: message_id, topic, chance and topic_words.

    ``chance`` is the probability of the topic given the post's words and its
    hour; a post without known words has the topic of its hour.
    """
    words = store_rows(post_words(posts), new_work_dir(posts.sparkSession, "post-words"))
    model = fit_topics(words, topics)
    best = F.array_max("chances")
    assigned = model.log_chances(words).select(
        "message_id", (F.array_position("chances", best) - 1).cast("int").alias("topic"),
        (1 / F.aggregate("chances", F.lit(0.0), lambda total, x: total + F.exp(x - best))).alias("chance"))
    return assigned.join(F.broadcast(model.titles()), "topic", "left").select("message_id", "topic", "chance", "topic_words")
