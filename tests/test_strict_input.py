"""Input that is almost right is refused, and streams read exactly their own table."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tideline.functions import delimited, time
from tideline.operators.intervals import value_runs
from tideline.operators.posts import classify_posts
from tideline.sources.tables import read_stream


@pytest.mark.parametrize("tail,reason", [("", None), (" \n", None), ("]}", "refused"), ("]", "refused"), (' {"a":1}', "refused"),
                                         (',{"a":1}', "refused"), ('] {"b":2}', "refused"), (',"end of wrapped payload"],{}', "refused")])
def test_text_after_the_object_is_refused(spark, tail, reason):
    payload = json.dumps({"text": "x", "lang": "en"}) + tail
    posts = spark.createDataFrame([(1, payload)], "message_id long, payload string").selectExpr(
        "message_id", "timestamp'2026-03-02 00:00:00' AS publish_time", "1L AS author_id", "payload")
    assert (classify_posts(posts, "en").first().reason is None) == (reason is None)


def test_no_wording_makes_a_valid_post_fail(spark):
    # Texts made up to look like the ends of JSON lists.
    texts = ["We reached the end of wrapped payload", '"]', '{"a":1}],"x"]', "]" * 40, "-123456789"]
    posts = spark.createDataFrame([(i, json.dumps({"text": t, "lang": "en"})) for i, t in enumerate(texts)], "message_id long, payload string")
    posts = posts.selectExpr("message_id", "timestamp'2026-03-02 00:00:00' AS publish_time", "1L AS author_id", "payload")
    assert [(r.text, r.reason) for r in classify_posts(posts, "en").orderBy("message_id").collect()] == [(t, None) for t in texts]


def test_a_trailing_line_break_is_no_number_and_no_time(spark):
    row = spark.range(1).select(
        delimited.parse_int32(F.lit("12\n")), delimited.parse_int64(F.lit("12\n")),
        time.parse_epoch_or_iso(F.lit("1704067201000\n")), time.parse_epoch_or_iso(F.lit("2026-03-02T00:00:00Z\n")),
        time.parse_local_datetime_utc(F.lit("2026-03-02 00:00:00\n")), delimited.parse_int32(F.lit("12"))).first()
    assert list(row) == [None] * 5 + [12]


def test_wall_time_is_right_while_the_session_clock_goes_back(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instants = spark.createDataFrame([(1793511000,), (1793514600,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        walls = [r[0] for r in instants.select(time.wall_time(F.col("t"), "Asia/Seoul")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert walls == [dt.datetime(2026, 11, 1, 14, 30), dt.datetime(2026, 11, 1, 15, 30)]


def _drain(spark, base, name, out):
    query = (read_stream(spark, base, name).writeStream.format("parquet").option("path", f"{out}/rows")
             .option("checkpointLocation", f"{out}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out}/rows").count()


def test_streams_read_their_own_table_from_any_path(spark, tmp_path):
    base = tmp_path / "feed"
    spark.range(5).write.parquet(f"{base}/words.parquet")
    spark.range(7).write.parquet(f"{base}/words_archive.parquet")
    assert _drain(spark, str(base), "words", tmp_path / "a") == 5
    assert _drain(spark, f"file://{base}", "words", tmp_path / "b") == 5


def test_streams_over_single_files_skip_tables_with_a_longer_name(spark, tmp_path):
    for name, rows in (("words", 5), ("words-2", 2), ("words_archive", 7)):
        spark.range(rows).toPandas().to_parquet(tmp_path / f"{name}.parquet")
    assert _drain(spark, str(tmp_path), "words", tmp_path / "out") == 7


def test_value_history_of_a_key_with_many_minutes(spark):
    rows = spark.range(30_000).selectExpr("'k' AS key", "string(id div 3) AS value",
                                          "timestamp_seconds(1772409600 + id * 60) AS event_time", "id AS line_no")
    runs = value_runs(rows, "key", "value", "event_time", "line_no")
    assert runs.count() == 10_000
    assert runs.where("valid_to IS NULL").count() == 1
    assert runs.where("valid_to <> valid_from + INTERVAL 3 MINUTES").count() == 0
