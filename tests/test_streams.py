"""Continuous jobs driven over files appended to a folder, with restarts."""

import datetime as dt
import os
import tempfile

from tideline.streaming import trending
from tests.test_feed_and_text import LEXICON, PAYLOADS

T0 = dt.datetime(2024, 1, 1)


def feed_folder(spark, base, payloads):
    rows = [(mid, T0 + dt.timedelta(seconds=s), 100 + mid, p) for mid, s, p in payloads]
    spark.createDataFrame(rows, "message_id long, publish_time timestamp, author_id long, payload string") \
        .coalesce(1).write.mode("append").parquet(os.path.join(base, "posts.parquet"))


def current(spark, out):
    return {(r.kind, r.date, r.term): r["count"] for r in trending.trending_tables(spark, out).collect()}


def test_trending_stream_counts_every_row_and_restarts_cleanly(spark):
    base = tempfile.mkdtemp(prefix="feed-")
    out = tempfile.mkdtemp(prefix="trending-")
    spark.createDataFrame(LEXICON, "word string, tag string, score double").write.parquet(
        os.path.join(base, "lexicon.parquet"))
    feed_folder(spark, base, PAYLOADS)
    trending.run_trending_terms(spark, base, out)
    nine = dt.datetime(2024, 1, 1, 9)
    expected = {("noun", nine, "spark"): 2, ("noun", nine, "data"): 1,
                ("noun", nine + dt.timedelta(seconds=30), "data"): 1,
                ("adj", nine, "fast"): 2, ("adj", nine + dt.timedelta(seconds=30), "slow"): 1}
    assert current(spark, out) == expected
    folders = sorted(os.listdir(os.path.join(out, "noun")))

    trending.run_trending_terms(spark, base, out)  # restart, nothing new
    assert sorted(os.listdir(os.path.join(out, "noun"))) == folders
    assert current(spark, out) == expected

    # A late post and a redelivered copy arrive in a new file.
    feed_folder(spark, base, [(50, 2, '{"text":"spark again","lang":"en"}'), PAYLOADS[0]])
    trending.run_trending_terms(spark, base, out)
    expected[("noun", nine, "spark")] = 3
    expected[("noun", nine, "again")] = 1
    assert current(spark, out) == expected
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.select("message_id").distinct().count() == 14


def bus_folder(spark, base, rows):
    data = [(mid, T0 + dt.timedelta(seconds=pub), payload,
             None if attrs is None else attrs) for mid, pub, payload, attrs in rows]
    spark.createDataFrame(data, "message_id long, publish_time timestamp, payload string, "
                                "attributes map<string,string>") \
        .coalesce(1).write.mode("append").parquet(os.path.join(base, "bus_messages.parquet"))
