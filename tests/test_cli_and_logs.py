"""The command-line runner and the jobs' log and reject outputs."""

import datetime as dt
import os
import tempfile

from tideline import jobs
from tideline.__main__ import available_jobs, main

T0 = dt.datetime(2024, 1, 1)


def test_word_count_via_command_line_with_log(spark):
    base = tempfile.mkdtemp(prefix="words-")
    out = tempfile.mkdtemp(prefix="out-")
    rows = [(1, "Hello"), (2, "World"), (3, "hello"), (4, "boy"), (5, "hello"), (6, "girl")]
    spark.createDataFrame(rows, "value_id long, value string").write.parquet(os.path.join(base, "word_values.parquet"))
    main(["word_count", base, os.path.join(out, "result"), "--log-dir", os.path.join(out, "log")])
    got = {r.word: r["count"] for r in spark.read.parquet(os.path.join(out, "result")).collect()}
    assert got == {"HELLO": 3, "WORLD": 1, "BOY": 1, "GIRL": 1}
    lines = {r.value for r in spark.read.text(os.path.join(out, "log")).collect()}
    assert "HELLO count:3" in lines and len(lines) == 4
    assert "trending_terms" in available_jobs()


def test_window_stats_logs_and_rejects(spark):
    base = tempfile.mkdtemp(prefix="readings-")
    log = tempfile.mkdtemp(prefix="log-")
    rows = [(1, T0, "1,0.5,a"), (2, T0, "x,0.5,a"), (3, None, "1,0.5,a"), (4, T0, "2,0.25,b")]
    spark.createDataFrame(rows, "line_no long, event_time timestamp, line string").write.parquet(
        os.path.join(base, "reading_lines.parquet"))
    result = jobs.window_category_stats(spark, base, log_dir=log)
    assert result.count() == 2
    rejects = {r.line_no: r.reason for r in spark.read.parquet(os.path.join(log, "rejects")).collect()}
    assert rejects == {2: "bad_category", 3: "no_event_time"}
    lines = {r.value for r in spark.read.text(os.path.join(log, "lines")).collect()}
    assert "Key:1(2024,01,01 00:00:00 ~ 2024,01,01 00:00:05) Count:1 Sum:0.5 Avg:0.5" in lines
    assert spark.read.text(os.path.join(log, "passed")).count() == 3


def test_stamped_rows_and_log_agree(spark):
    base = tempfile.mkdtemp(prefix="words-")
    log = tempfile.mkdtemp(prefix="log-") + "/stamps"
    spark.createDataFrame([(1, "a"), (2, None)], "value_id long, value string").write.parquet(
        os.path.join(base, "word_values.parquet"))
    start = dt.datetime.now() - dt.timedelta(seconds=1)
    rows = jobs.stamp_values(spark, base, log_dir=log).collect()
    end = dt.datetime.now() + dt.timedelta(seconds=1)
    assert len(rows) == 2 and all(start <= r.event_time <= end for r in rows)
    assert spark.read.text(log).count() == 4


def test_text_lines_feed_the_line_jobs(spark):
    from tideline.plans import pairs, words
    from tideline.sources import read_text_lines, values_table

    folder = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(folder, "part-0.txt"), "w") as f:
        f.write("key1,Hello\nkey2,World\n\nkey1,hello\na\n")
    lines = read_text_lines(spark, folder)
    parsed = pairs.parse_pairs(lines.withColumn("event_time", lines.line_no.cast("timestamp")))
    got = [(r.key, r.value, r.reason) for r in parsed.orderBy("line_no").collect()]
    assert got == [("key1", "Hello", None), ("key2", "World", None), (None, None, "too_few_fields"),
                   ("key1", "hello", None), (None, None, "too_few_fields")]
    counts = {r.word: r["count"] for r in words.word_count(
        values_table(spark, ["Hello", "World", "hello", "boy", "hello", "girl"])).collect()}
    assert counts == {"HELLO": 3, "WORLD": 1, "BOY": 1, "GIRL": 1}
