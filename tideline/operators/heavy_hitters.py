"""Frequent items with bounded memory, from Spark's own top-k sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch that tracks n items is off by at most 3.5 / n of all rows.
SKETCH_ERROR = 3.5


def frequent_items(df: DataFrame, group_cols: list[str], item_col: str, eps: float) -> DataFrame:
    """Per group: items with an estimated count ``n`` within eps * N of the true one, N being the group's rows.

    Every item that occurs more than eps * N times is listed, largest
    estimates first, up to 1/eps of them.  Tasks merge sketches of fixed size,
    whatever the vocabulary.
    """
    most, tracked = math.ceil(1 / eps), math.ceil(SKETCH_ERROR / eps)
    rows = df.select(*group_cols, F.col(item_col).alias("item"))
    sketches = rows.groupBy(*group_cols).agg(F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top"))
    return (sketches.select(*group_cols, F.explode("top").alias("top"))
            .select(*group_cols, F.col("top.item").alias(item_col), F.col("top.count").alias("n")))
