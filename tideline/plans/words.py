"""Jobs over a column of single text values (``word_values``).

A value's identity is its upper-case form (full Unicode mapping, no locale,
nothing trimmed or normalised); null values are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.text import fold_upper
from tideline.operators.heavy_hitters import frequent_items


def word_count(values: DataFrame) -> DataFrame:
    """Rows per upper-cased value."""
    df = values.filter(F.col("value").isNotNull()).select(fold_upper(F.col("value")).alias("word"))
    return df.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def stamp_values(values: DataFrame, clock: Column | None = None) -> DataFrame:
    """Every row stamped with the processing time (or a caller's clock column)."""
    stamp = F.current_timestamp() if clock is None else clock
    return values.select("value_id", "value", stamp.cast("timestamp").alias("event_time"))


def approx_distinct_words(values: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct identities (HyperLogLog++) and the exact non-null rows."""
    df = values.filter(F.col("value").isNotNull())
    return df.agg(F.approx_count_distinct(fold_upper(F.col("value")), rsd).cast("double").alias("estimate"),
                  F.count(F.lit(1)).alias("rows"))


def approx_top_words(values: DataFrame, k: int = 20, eps: float = 0.001) -> DataFrame:
    """The k most frequent identities with estimated counts, in bounded memory.

    Sketches of fixed size (see ``tideline.operators.heavy_hitters``) estimate
    every count within eps * N; the k largest estimates are reported.
    """
    identities = values.filter(F.col("value").isNotNull()).select(fold_upper(F.col("value")).alias("word"))
    candidates = frequent_items(identities, [], "word", eps)
    top = candidates.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    return top.select("word", F.col("n").cast("double").alias("est_count"))
