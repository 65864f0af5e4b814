"""Raw inputs that are not tables yet: text files of delimited lines, and
literal values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as (line_no, line).

    ``line_no`` is unique and increases with the position in each file and
    with file order, but has gaps; it is computed in the scan, without a
    shuffle.  Empty lines are kept, as the empty string.
    """
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"),
                                        F.col("value").alias("line"))


def values_table(spark: SparkSession, values: Iterable[str | None], column: str = "value") -> DataFrame:
    """A small table of literal values, duplicates kept, with a 0-based id."""
    rows = [(i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"{column}_id long, {column} string")
