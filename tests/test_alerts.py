"""Alerts, stored posts, and what the stream jobs settle across micro-batches, on small made-up rows."""

import datetime as dt
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from tideline import jobs
from tideline.plans import alerts
from tideline.plans.deletions import StoredPosts
from tideline.session import checkpoint_root
from tideline.sinks.tables import matching_paths
from tideline.streaming import trending

T0 = dt.datetime(2024, 1, 1)
POSTS = "message_id long, publish_time timestamp, author_id long, payload string"


def test_reading_outliers_use_interpolated_quartiles(spark):
    points = [0.1, 0.2, 0.2, 0.35, 0.4, 5.0, -3.0]
    lines = [(i, T0, f"1,{p},a") for i, p in enumerate(points)]
    lines += [(20, T0, "1,NaN,a"), (21, T0, "2,Infinity,a"), (22, T0, "bad"), (23, None, "1,99,a"), (24, T0, "3,7,a"),
              (25, T0, None), (26, T0, ""), (27, T0, ",,2,,-Infinity,b")]
    got = {r.line_no: (r.low, r.high) for r in alerts.reading_outliers(
        spark.createDataFrame(lines, "line_no long, event_time timestamp, line string")).collect()}
    q1, q3 = np.percentile(points, [25, 75])
    assert set(got) == {5, 6, 20, 21, 27} and got[21] == got[27] == (None, None)
    assert np.allclose(got[5], (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)))


def test_stored_posts_honour_notices_in_any_order(spark):
    rows = [(1, T0, 1, '{"text":"a","id":10,"lang":"en"}'), (2, T0, None, '{"delete":{"status":{"id":11}}}'),
            (3, T0, 2, '{"text":"b","id":11}'), (4, T0, 2, '{"text":"c","id":"11"}'),
            (5, T0, None, '{"delete":{"status":{"id":10}}}'), (6, T0, 3, '{"text":"d","id":12}')]
    for order in (rows, rows[::-1]):
        store = StoredPosts(spark, tempfile.mkdtemp(prefix="stored-"))
        for at in (0, 2, 4, 2):
            kept = store.merge(spark.createDataFrame(order[at: at + 2], POSTS))
        assert sorted((r.message_id, r.post_id) for r in kept.collect()) == [(4, None), (6, 12)]


def test_notices_with_escaped_letters_withdraw_posts(spark):
    rows = [(1, T0, 1, '{"text":"a","id":10}'), (2, T0, None, r'{"d\u0065lete":{"status":{"id":10}}}'),
            (3, T0, 2, '{"text":"delete","id":11}'), (4, T0, None, '{"delete":{"status":{"id":"11"}}}'),
            (5, T0, None, None), (6, T0, None, ""), (3, T0, 2, '{"text":"delete","id":11}')]
    store = StoredPosts(spark, tempfile.mkdtemp(prefix="stored-"))
    assert [r.message_id for r in store.merge(spark.createDataFrame(rows, POSTS)).collect()] == [3]


def test_a_first_merge_reads_the_posts_twice(spark):
    read = spark.sparkContext.accumulator(0)

    def count(payload):
        read.add(1)
        return payload

    posts = spark.createDataFrame([(i, T0, 1, '{"text":"a","id":%d}' % i) for i in range(40)], POSTS)
    counted = posts.withColumn("payload", F.udf(count, "string").asNondeterministic()("payload"))
    assert StoredPosts(spark, tempfile.mkdtemp(prefix="stored-")).merge(counted).count() == 40
    assert read.value == 80


def test_a_late_post_moves_a_new_noun_back(spark):
    base, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="nouns-")
    spark.createDataFrame([("fast", "ADJ", 1.0)], "word string, tag string, score double").write.parquet(
        os.path.join(base, "lexicon.parquet"))
    for rows in ([(1, 70, "spark data")], [(2, 65, "data fast data")], [(3, 5, "spark")]):
        data = [(m, T0 + dt.timedelta(seconds=s), 1, '{"text":"%s","lang":"en"}' % text) for m, s, text in rows]
        spark.createDataFrame(data, POSTS).coalesce(1).write.mode("append").parquet(os.path.join(base, "posts.parquet"))
        trending.run_new_nouns(spark, base, out)
    got = {r.noun: ((r.first_window - T0).seconds, r.first_count) for r in trending.new_noun_table(spark, out).collect()}
    assert got == {"spark": (0, 1), "data": (60, 3)}


def test_jobs_log_without_being_asked(spark):
    base = tempfile.mkdtemp(prefix="words-")
    spark.createDataFrame([(1, "a"), (2, "A")], "value_id long, value string").write.parquet(
        os.path.join(base, "word_values.parquet"))
    pattern = f"{checkpoint_root(spark)}/word_count-log-*"
    before = matching_paths(spark, pattern)
    jobs.word_count(spark, base)
    folder, = set(matching_paths(spark, pattern)) - set(before)
    assert [r.value for r in spark.read.text(folder).collect()] == ["A count:2"]
