"""Keyed, event-time-windowed reductions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.time import interval


def with_window(df: DataFrame, ts: str, seconds: int) -> DataFrame:
    """Add window_start and window_end of the epoch-aligned tumbling window."""
    w = F.window(F.col(ts), interval(seconds))
    return df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")) \
             .withColumn("window_end", F.col("_w.end")).drop("_w")


def keep_last(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest
    ``order`` tuple.  Planned as a partial aggregation, so a hot key is
    reduced inside every task before the shuffle."""
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(*keys).agg(picked.alias("_last")).select(
        *keys, *[F.col(f"_last.{v}").alias(v) for v in values])


def ordered_values(df: DataFrame, keys: list[str], order: list[str], value: str) -> DataFrame:
    """One row per ``keys``: ``values``, every value of the group sorted by
    ``order``, and ``n``, its length."""
    entries = F.sort_array(F.collect_list(F.struct(*[F.col(o) for o in order], F.col(value).alias("_v"))))
    return (df.groupBy(*keys).agg(entries.alias("_e"))
            .select(*keys, F.transform("_e", lambda e: e["_v"]).alias("values"),
                    F.size("_e").cast("bigint").alias("n")))


def with_baseline(counts: DataFrame, key: str, value: str, history: int, seconds: int) -> DataFrame:
    """Add ``baseline``: the mean of ``value`` over the ``history`` windows just
    before each row's ``window_start``, where windows without a row count as 0.

    The look-back is a range frame over window starts, so absent windows need
    no rows; each key's partition holds at most one row per window.
    """
    before = (Window.partitionBy(key).orderBy(F.unix_seconds("window_start"))
              .rangeBetween(-history * seconds, -seconds))
    total = F.coalesce(F.sum(value).over(before), F.lit(0))
    return counts.withColumn("baseline", (total / F.lit(float(history))).cast("double"))
