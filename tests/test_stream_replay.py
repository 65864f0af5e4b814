"""Streams fed one file per micro-batch: redelivery, late rows, watermarks, restarts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tideline.operators.taps import tap
from tideline.streaming import trending

T0 = dt.datetime(2024, 1, 1)


def ms(seconds):
    return str(int((T0 + dt.timedelta(seconds=seconds)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000))


def add_batch(spark, base, rows):
    data = [(mid, T0 + dt.timedelta(seconds=pub), payload, {"myid": myid, "mytimestamp": ms(ev)})
            for mid, myid, ev, pub, payload in rows]
    spark.createDataFrame(data, "message_id long, publish_time timestamp, payload string, "
                                "attributes map<string,string>") \
        .coalesce(1).write.mode("append").parquet(os.path.join(base, "bus_messages.parquet"))


def counts(df):
    return {(int((r.window_start - T0).total_seconds()), r.payload): r["count"] for r in df.collect()}


def test_closed_trending_windows_are_written_once(spark):
    base = tempfile.mkdtemp(prefix="feed-")
    out = tempfile.mkdtemp(prefix="closed-")
    spark.createDataFrame([("fast", "ADJ", 1.0)], "word string, tag string, score double").write.parquet(
        os.path.join(base, "lexicon.parquet"))

    def add(rows):
        data = [(mid, T0 + dt.timedelta(seconds=s), 1, '{"text":"%s","lang":"en"}' % text) for mid, s, text in rows]
        spark.createDataFrame(data, "message_id long, publish_time timestamp, author_id long, payload string") \
            .coalesce(1).write.mode("append").parquet(os.path.join(base, "posts.parquet"))

    add([(1, 1, "fast spark"), (2, 5, "spark")])
    trending.run_trending_terms_closed(spark, base, out)
    add([(3, 100, "data")])
    trending.run_trending_terms_closed(spark, base, out)
    add([(4, 2, "spark late"), (5, 200, "end")])
    got = trending.run_trending_terms_closed(spark, base, out)
    rows = {(r.kind, r.term): r["count"] for r in got.filter(F.col("date") == dt.datetime(2024, 1, 1, 9)).collect()}
    assert rows == {("noun", "spark"): 2, ("adj", "fast"): 1}
    assert got.groupBy("kind", "date", "term").count().filter("count > 1").count() == 0


def test_closed_trending_windows_keep_their_state_in_few_partitions(spark):
    base = tempfile.mkdtemp(prefix="feed-")
    out = tempfile.mkdtemp(prefix="closed-")
    spark.createDataFrame([("fast", "ADJ", 1.0)], "word string, tag string, score double").write.parquet(
        os.path.join(base, "lexicon.parquet"))
    # Posts made up for the test.
    spark.createDataFrame([(1, T0, 1, '{"text":"fast spark","lang":"en"}'),
                           (2, T0 + dt.timedelta(seconds=100), 1, '{"text":"end","lang":"en"}')],
                          "message_id long, publish_time timestamp, author_id long, payload string") \
        .coalesce(1).write.parquet(os.path.join(base, "posts.parquet"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        got = trending.run_trending_terms_closed(spark, base, out)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {(r.kind, r.term): r["count"] for r in got.collect()} == {("noun", "spark"): 1, ("adj", "fast"): 1}
    for step in ("0", "1"):
        partitions = [name for name in os.listdir(f"{out}/_checkpoints/closed/state/{step}") if name.isdigit()]
        assert len(partitions) == 12


def test_tap_counts_rows_in_the_same_pass(spark):
    df, seen = tap(spark.range(10), "rows")
    assert df.filter("id % 2 = 0").count() == 5
    assert seen.get["rows"] == 10
