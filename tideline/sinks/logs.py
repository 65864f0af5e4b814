"""Log lines: a report line per row, written as text.

Each job that reports its rows has a ``*_log_lines`` builder in its plan
module; ``write_log`` stores any of them.  Lines are built by JVM-side
string formatting, not by Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.time import wall_time

ISO_MILLIS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
COMMA_DATE_TIME = "yyyy,MM,dd HH:mm:ss"


def utc_text(ts: Column, pattern: str) -> Column:
    """Format an instant in UTC whatever the session time zone."""
    return F.date_format(wall_time(ts, "UTC"), pattern)


def write_log(lines: DataFrame, path: str) -> None:
    """Append the ``line`` column of ``lines`` as text files under ``path``."""
    lines.select("line").write.mode("append").text(path)


def word_count_log_lines(counts: DataFrame) -> DataFrame:
    return counts.select(F.format_string("%s count:%d", "word", "count").alias("line"))


def stamp_log_lines(stamped: DataFrame) -> DataFrame:
    """Two lines per row: the event time (ISO 8601, UTC, milliseconds), then the value."""
    pair = F.array(utc_text(F.col("event_time"), ISO_MILLIS_UTC), F.coalesce(F.col("value"), F.lit("null")))
    return stamped.select(F.explode(pair).alias("line"))


def key_value_log_lines(rows: DataFrame) -> DataFrame:
    return rows.select(F.format_string("Key:%s Value:%s", "key", "value").alias("line"))


def window_stats_log_lines(stats: DataFrame) -> DataFrame:
    line = F.format_string("Key:%d(%s ~ %s) Count:%d Sum:%s Avg:%s", "category",
                           utc_text(F.col("window_start"), COMMA_DATE_TIME),
                           utc_text(F.col("window_end"), COMMA_DATE_TIME),
                           "count", F.col("sum").cast("string"), F.col("avg").cast("string"))
    return stats.select(line.alias("line"))


def measurement_log_lines(rows: DataFrame) -> DataFrame:
    """One line per parsed measurement as it passes."""
    line = F.format_string("category:%d point:%s text:%s", "category", F.col("point").cast("string"), "text")
    return rows.select(line.alias("line"))


def ingest_log_lines(rows: DataFrame) -> DataFrame:
    line = F.format_string("timestamp :%s:%s", utc_text(F.col("event_time"), ISO_MILLIS_UTC), "payload")
    return rows.select(line.alias("line"))
