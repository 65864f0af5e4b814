"""Headlines: names and fixed phrases of several words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.time import window_start
from tideline.operators.features import words
from tideline.session import new_work_dir
from tideline.sinks.tables import store_rows


def _read_units(steps: Column) -> Column:
    """The units after a round: from the start, a unit that joins the next takes it along."""
    start = F.struct(F.array().cast("array<string>").alias("units"), F.lit(False).alias("taken"))

    def step(state: Column, s: Column) -> Column:
        unit = F.when(s["joins"], F.concat(s["unit"], F.lit(" "), s["next"])).otherwise(s["unit"])
        return (F.when(state["taken"], F.struct(state["units"].alias("units"), F.lit(False).alias("taken")))
                .otherwise(F.struct(F.concat(state["units"], F.array(unit)).alias("units"), s["joins"].alias("taken"))))

    return F.aggregate(steps, start, step, lambda state: state["units"])


def _join_units(rows: DataFrame, min_count: int, factor: float) -> DataFrame:
    """Join neighbouring units that follow each other far more often than chance would have it."""
    pairs = F.transform("units", lambda unit, i: F.struct(i.alias("place"), unit.alias("unit"), F.get("units", i + 1).alias("next")))
    steps = store_rows(rows.select("headline_id", "publish_time", F.inline(pairs)), new_work_dir(rows.sparkSession, "headline-units"))
    counts = steps.groupBy("unit").agg(F.count(F.lit(1)).alias("n"))
    total = steps.count()
    together = steps.where("next IS NOT NULL").groupBy("unit", "next").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= min_count)
    joined = (together.join(counts.withColumnRenamed("n", "n_unit"), "unit")
              .join(counts.select(F.col("unit").alias("next"), F.col("n").alias("n_next")), "next")
              .where(F.col("both") * F.lit(total) >= F.lit(factor) * F.col("n_unit") * F.col("n_next"))
              .select("unit", "next", F.lit(True).alias("joins")))
    marked = steps.join(joined, ["unit", "next"], "left").withColumn("joins", F.coalesce("joins", F.lit(False)))
    ordered = marked.groupBy("headline_id", "publish_time").agg(
        F.array_sort(F.collect_list(F.struct("place", "unit", "next", "joins"))).alias("steps"))
    return ordered.select("headline_id", "publish_time", _read_units(F.col("steps")).alias("units"))


def trending_phrases(headlines: DataFrame, min_count: int = 10, factor: float = 20, rounds: int = 2, seconds: int = 3600) -> DataFrame:
    """window_start, phrase, count: the phrases of each window of publish time.

    A phrase is grown in ``rounds``, so it has up to ``2 ** rounds`` words.
    Two neighbours join if they stand together at least ``min_count`` times
    and ``factor`` times as often as their own counts alone would bring about.
    """
    rows = headlines.select("headline_id", "publish_time", words(F.col("text")).alias("units"))
    for _ in range(rounds):
        rows = _join_units(rows, min_count, factor)
    phrases = rows.select(window_start(F.col("publish_time"), seconds).alias("window_start"), F.explode("units").alias("phrase"))
    return phrases.where(F.contains("phrase", F.lit(" "))).groupBy("window_start", "phrase").agg(F.count(F.lit(1)).alias("count"))
