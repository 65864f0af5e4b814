"""Exact ranks in groups of any size, without bringing a group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unit(value: Column) -> Column:
    """A 64-bit hash as a number from 0 to 1, in the same order."""
    return F.least(value.cast("double") / F.lit(2.0 ** 64) + 0.5, F.lit(1 - 2.0 ** -52))


def add_rank(rows: DataFrame, keys: list[str], position: Column, order: list[Column], parts: Column | int,
             name: str = "rank") -> DataFrame:
    """Number the rows of each group from 0 in the given order.

    ``position`` must lie in [0, 1) and rise with the order.  It cuts a group
    into ``parts`` runs: rows are numbered within their run, and the sizes of
    the runs before it are added.  ``rows`` is read twice and should be a
    stored table; its keys must not be null.
    """
    parts = parts if isinstance(parts, Column) else F.lit(parts)
    rows = rows.withColumn("run", F.floor(position * parts))
    sizes = rows.groupBy(*keys, "run").agg(F.count(F.lit(1)).alias("run_rows"))
    earlier = Window.partitionBy(*keys or [F.lit(0)]).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "run", F.coalesce(F.sum("run_rows").over(earlier), F.lit(0)).alias("run_offset"))
    numbered = rows.withColumn("in_run", F.row_number().over(Window.partitionBy(*keys, "run").orderBy(*order)))
    return (numbered.join(offsets, [*keys, "run"])
            .withColumn(name, F.col("run_offset") + F.col("in_run") - 1)
            .drop("run", "run_offset", "in_run"))
