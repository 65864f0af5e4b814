"""Typed appends and keyed merges: creation, reruns, splits and refusals."""

import datetime as dt
import glob
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tideline import jobs
from tideline.plans import pairs, summaries
from tideline.sinks.tables import SchemaMismatch, append_rows

LINES = [(1, 1, "2016-08-01 14:18:00,1,-9.3,3,0.3"), (2, 1, "2016-08-01 14:18:00,2,-2.3,1,0.3"),
         (3, 1, "bad"), (4, 2, "2016-08-01 14:18:00,1,-1.0,2,0.5"), (5, 2, "2016-08-02 00:00:00,1,1,1,1")]


def lines_df(spark, rows=LINES):
    return spark.createDataFrame(rows, "line_no long, batch_id long, line string")


def test_load_creates_appends_and_reruns_append_again(spark):
    path = tempfile.mkdtemp(prefix="summary-") + "/table"
    first = summaries.summary_table_load(spark, lines_df(spark).filter("batch_id = 1"), path)
    assert first.count() == 2
    rows = {r.line_no: r for r in first.collect()}
    assert (rows[1].category, rows[1].avg) == ("one", 0.3) and rows[2].category == "other"
    summaries.summary_table_load(spark, lines_df(spark).filter("batch_id = 1"), path)
    assert spark.read.parquet(path).count() == 4
    rejects = spark.read.parquet(path + "_rejects")
    assert {r.reason for r in rejects.collect()} == {"too_few_fields"}


def test_append_refuses_other_columns(spark):
    path = tempfile.mkdtemp(prefix="summary-") + "/table"
    wrong = spark.createDataFrame([(1, "x")], "line_no long, other string")
    with pytest.raises(SchemaMismatch):
        append_rows(wrong, path, summaries.SUMMARY_SCHEMA)


def test_upsert_is_idempotent_and_split_independent(spark):
    base = tempfile.mkdtemp(prefix="upsert-")
    one = summaries.keyed_summaries(spark, base + "/one")
    summaries.merge_summaries(one, lines_df(spark))
    split = summaries.keyed_summaries(spark, base + "/split")
    summaries.merge_summaries(split, lines_df(spark).filter("batch_id = 2"))
    summaries.merge_summaries(split, lines_df(spark).filter("batch_id = 1"))
    summaries.merge_summaries(split, lines_df(spark).filter("batch_id = 1"))
    a = sorted(tuple(r) for r in one.read().collect())
    b = sorted(tuple(r) for r in split.read().collect())
    assert a == b
    winners = {(r.date, r.category): (r.batch_id, r.line_no) for r in one.read().collect()}
    assert winners[(dt.datetime(2016, 8, 1, 14, 18), "one")] == (2, 4)


def test_latest_value_table_merges_in_any_split(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, t, "k,a"), (2, t + dt.timedelta(seconds=5), "k,b"), (3, t + dt.timedelta(seconds=1), "k,late"),
            (4, t, "j,x"), (5, None, "j,y"), (6, t, "bad")]
    df = spark.createDataFrame(rows, "line_no long, event_time timestamp, line string")
    whole = pairs.LatestValueTable(spark, tempfile.mkdtemp(prefix="latest-"))
    whole.merge(df)
    parts = pairs.LatestValueTable(spark, tempfile.mkdtemp(prefix="latest-"))
    parts.merge(df.filter(F.col("line_no") >= 3))
    parts.merge(df.filter(F.col("line_no") < 3))
    parts.merge(df.filter(F.col("line_no") < 3))  # a rerun of an increment
    a = sorted(tuple(r) for r in whole.table.read().collect())
    b = sorted(tuple(r) for r in parts.table.read().collect())
    assert a == b
    got = {r.key: (r.value, r.updates) for r in parts.table.read().collect()}
    assert got == {"k": ("b", 3), "j": ("x", 1)}


def test_a_merge_that_died_before_its_marker_leaves_no_trace(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, t, "k,a"), (2, t + dt.timedelta(seconds=5), "k,b")]
    df = spark.createDataFrame(rows, "line_no long, event_time timestamp, line string")
    base = tempfile.mkdtemp(prefix="latest-")
    table = pairs.LatestValueTable(spark, base)
    table.merge(df.filter("line_no = 1"))
    # A later merge wrote its ledger delta and snapshot, then died before committing.
    orphan = f"{base}/v000002-deadbeef0000"
    spark.createDataFrame([(0, 2)], "bucket long, line_no long").write.parquet(f"{orphan}/ledger")
    spark.createDataFrame([("k", "zzz", t, 99, 7)], "key string, value string, event_time timestamp, "
                          "line_no long, updates long").write.parquet(f"{orphan}/rows")
    assert {r.key: (r.value, r.updates) for r in table.table.read().collect()} == {"k": ("a", 1)}
    table.merge(df)
    assert {r.key: (r.value, r.updates) for r in table.table.read().collect()} == {"k": ("b", 2)}


def test_a_small_merge_writes_only_its_buckets(spark):
    table = summaries.keyed_summaries(spark, tempfile.mkdtemp(prefix="buckets-"))
    days = [(i, 1, f"2016-08-01 {i // 60:02d}:{i % 60:02d}:00,1,1,1,1") for i in range(300)]
    summaries.merge_summaries(table, lines_df(spark, days))
    merged = summaries.merge_summaries(table, lines_df(spark, [(900, 2, "2016-08-01 00:07:00,1,5,5,1")]))
    _, first, every = table.committed()[0]
    _, second, touched = table.committed()[1]
    files = [glob.glob(f"{table.base}/{folder}/rows/**/*.parquet", recursive=True) for folder in (first, second)]
    assert len(every) == len(files[0]) > 8 and len(touched) == len(files[1]) == 1
    assert merged.count() == 300 and merged.where("count = 5").count() == 1


def test_buckets_that_a_first_merge_left_empty_fill_later(spark):
    table = summaries.keyed_summaries(spark, tempfile.mkdtemp(prefix="buckets-"))
    assert summaries.merge_summaries(table, lines_df(spark, [(1, 1, "bad")])).count() == 0
    for minute in range(3):
        merged = summaries.merge_summaries(table, lines_df(spark, [(minute, 2, f"2016-08-01 00:0{minute}:00,1,5,5,1")]))
        assert merged.count() == minute + 1


def jobs_of(spark, action):
    """The number of Spark jobs that ``action`` starts."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def summary_folder(spark, batches):
    """A folder with made-up summary lines: three a batch, one of them unreadable, the latest batch first."""
    rows = [(3 * b + i, b, f"2016-08-01 00:{b % 60:02d}:00,{i},{b},{b},1" if i else "bad")
            for b in reversed(range(batches)) for i in range(3)]
    base = tempfile.mkdtemp(prefix="batches-")
    lines_df(spark, rows).write.parquet(base + "/summary_lines.parquet")
    return base


def test_many_small_batches_load_in_as_many_jobs_as_few(spark):
    few, many = summary_folder(spark, 2), summary_folder(spark, 40)
    assert jobs_of(spark, lambda: jobs.summary_table_load(spark, many)) <= jobs_of(spark, lambda: jobs.summary_table_load(spark, few)) + 2
    path = tempfile.mkdtemp(prefix="summary-") + "/table"
    table = summaries.summary_table_load(spark, spark.read.parquet(many + "/summary_lines.parquet"), path)
    assert table.count() == 80 and spark.read.parquet(path + "_rejects").count() == 40
    stored = [r.batch_id for file in sorted(glob.glob(path + "/*.parquet")) for r in spark.read.parquet(file).collect()]
    assert stored == sorted(stored)


def test_many_small_batches_merge_in_as_many_jobs_as_few(spark):
    few, many = summary_folder(spark, 2), summary_folder(spark, 40)
    assert jobs_of(spark, lambda: jobs.summary_upsert(spark, many)) <= jobs_of(spark, lambda: jobs.summary_upsert(spark, few)) + 2
    assert jobs.summary_upsert(spark, many).count() == 80
