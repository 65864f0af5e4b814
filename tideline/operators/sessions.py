"""Gap-based sessions per key without ordering a key's rows in one task.

Time is cut into buckets one gap long.  Two rows in the same bucket are
less than a gap apart, so they always share a session: each (key, bucket)
reduces to (first time, last time, rows) by a plain aggregation, which Spark
pre-aggregates inside every task, so a key holding a large share of the
rows costs no more than any other.  Only these per-bucket summaries are
then ordered per key (at most time span / gap of them), and a new session
starts where the silence between neighbouring summaries exceeds the gap.
The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, id_col: str = "message_id") -> DataFrame:
    """One row per (key, session): session_start, session_end, messages.

    A session starts at a key's first row and wherever the time since the
    previous row exceeds ``gap_seconds`` (exactly the gap stays inside).
    Rows are counted as given; deduplicate them first if needed.
    """
    gap_us = int(gap_seconds) * 1_000_000
    micros = F.unix_micros(F.col(ts))
    buckets = (df.select(F.col(key), micros.alias("_us"))
               .groupBy(key, F.floor(F.col("_us") / F.lit(gap_us)).alias("_bucket"))
               .agg(F.min("_us").alias("_start"), F.max("_us").alias("_end"), F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(key).orderBy("_bucket")
    prev_end = F.lag("_end").over(w)
    buckets = buckets.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("_start") - prev_end > gap_us), 1).otherwise(0))
    buckets = buckets.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = buckets.groupBy(key, "_sid").agg(
        F.min("_start").alias("_s"), F.max("_end").alias("_e"), F.sum("_n").alias("messages"))
    return sessions.select(key, F.timestamp_micros("_s").alias("session_start"),
                           F.timestamp_micros("_e").alias("session_end"),
                           F.col("messages").cast("bigint").alias("messages"))
