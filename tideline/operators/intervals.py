"""Runs of equal consecutive values per key (value histories), computed in
two levels so that a key with a large share of the rows is not ordered in
one task.

Level 1 orders each (key, time bucket) on its own (one minute by default, so
even a key with a third of the rows brings only a minute of them to a task)
and keeps only the rows where a run may start.  Level 2 orders the per-bucket summaries of a key
(one row per bucket, so it grows with the time span, not the row count) to
decide whether a bucket continues the previous bucket's run and how many
runs precede it.  The result is exact: the same runs, numbers and bounds a
single ordered pass over each key would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_runs(df: DataFrame, key: str, value: str, ts: str, seq: str,
               bucket_seconds: int = 60) -> DataFrame:
    """One row per run: key, run (1-based within the key), value,
    valid_from (time of the run's first row) and valid_to (valid_from of
    the next run, null for the last run).  Rows are ordered by (ts, seq)."""
    us = F.unix_micros(F.col(ts))
    rows = df.select(F.col(key).alias("_k"), F.col(value).alias("_v"), F.col(seq).alias("_seq"),
                     us.alias("_us"), F.floor(us / F.lit(int(bucket_seconds) * 1_000_000)).alias("_b"))
    w1 = Window.partitionBy("_k", "_b").orderBy("_us", "_seq")
    # What comes after a row is what came before it in the opposite order,
    # where a running minimum takes one step per row.
    later = Window.partitionBy("_k", "_b").orderBy(F.desc("_us"), F.desc("_seq")).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.lag("_v").over(w1)
    rows = rows.withColumn("_first", prev.isNull()).withColumn(
        "_inner", prev.isNotNull() & (F.col("_v") != prev))
    inner_us = F.when(F.col("_inner"), F.col("_us"))
    rows = (rows
            .withColumn("_inner_cum", F.sum(F.col("_inner").cast("int")).over(
                w1.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_next_inner", F.min(inner_us).over(later)))
    cands = rows.filter(F.col("_first") | F.col("_inner"))

    buckets = cands.groupBy("_k", "_b").agg(
        F.max(F.when(F.col("_first"), F.col("_v"))).alias("_first_v"),
        F.max_by("_v", F.struct("_us", "_seq")).alias("_last_v"),
        F.sum(F.col("_inner").cast("int")).alias("_inner_n"),
        F.min(inner_us).alias("_second_us"),
        F.min("_us").alias("_first_us"))
    w2 = Window.partitionBy("_k").orderBy("_b")
    prev_last = F.lag("_last_v").over(w2)
    buckets = buckets.withColumn("_new", prev_last.isNull() | (F.col("_first_v") != prev_last))
    starts = F.col("_new").cast("int") + F.col("_inner_n")
    buckets = (buckets
               .withColumn("_before", F.coalesce(F.sum(starts).over(w2.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0)))
               .withColumn("_lead_us", F.when(F.col("_new"), F.col("_first_us")).otherwise(F.col("_second_us"))))
    buckets = buckets.withColumn(
        "_next_us", F.min("_lead_us").over(
            Window.partitionBy("_k").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)))
    buckets = buckets.select("_k", "_b", "_new", "_before", "_next_us")

    runs = (cands.join(buckets, ["_k", "_b"])
            .filter(F.col("_inner") | F.col("_new"))
            .select(F.col("_k").alias(key),
                    (F.col("_before") + F.col("_new").cast("int") + F.col("_inner_cum")).cast("int").alias("run"),
                    F.col("_v").alias(value),
                    F.timestamp_micros("_us").alias("valid_from"),
                    F.timestamp_micros(F.coalesce("_next_inner", "_next_us")).alias("valid_to")))
    return runs
