"""Gauges: when the level of a measurement series shifted for good."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.time import window_start
from tideline.plans.readings import measurements
from tideline.session import ship_package

PERIODS = "category int, period int, first_minute timestamp, last_minute timestamp, readings long, mean double"


def best_cuts(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """Where to start new periods so that squared differences from the periods' means, plus a penalty each, are least.

    The arrays describe consecutive minutes.  A start that can't beat the best
    total so far even without a further penalty will never be part of the
    best answer and is dropped, so few starts are left to compare.
    """
    n, s, q = (np.concatenate(([0.0], np.cumsum(x))) for x in (counts, sums, squares))
    best, source, open_ = np.zeros(len(n)), np.zeros(len(n), np.int64), np.array([0])
    best[0] = 0.0
    for end in range(1, len(n)):
        total = s[end] - s[open_]
        costs = best[open_] + np.maximum(q[end] - q[open_] - total ** 2 / (n[end] - n[open_]), 0)
        choice = int(costs.argmin())
        best[end], source[end] = costs[choice] + penalty, open_[choice]
        open_ = np.append(open_[costs <= best[end]], end)
    cuts, at = [], len(n) - 1
    while at:
        at = int(source[at])
        cuts.append(at)
    return cuts[::-1]


def reading_level_shifts(lines: DataFrame, penalty: float = 5.0) -> DataFrame:
    """category, period, first_minute, last_minute, readings, mean: the periods in which each gauge kept its level.

    Readings are summed up per minute in Spark, so a gauge's task holds a row
    for every minute, however many readings there are.
    """
    ship_package(lines.sparkSession)
    finite = measurements(lines).where(F.col("event_time").isNotNull() & ~F.isnan("point") & (F.abs("point") != float("inf")))
    minutes = finite.groupBy("category", window_start(F.col("event_time"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("point").alias("mean"), F.var_pop("point").alias("variance"))

    def cut(pdf):
        import pandas as pd

        pdf = pdf.sort_values("minute", ignore_index=True)
        counts = pdf["readings"].to_numpy(float)
        level = np.average(pdf["mean"], weights=counts)
        apart = pdf["mean"].to_numpy() - level  # differences from the overall mean keep squares exact
        sums = counts * apart
        cuts = best_cuts(counts, sums, counts * (pdf["variance"].to_numpy() + apart ** 2), penalty)
        ends = np.append(cuts[1:], len(pdf)) - 1
        readings = np.add.reduceat(counts, cuts)
        return pd.DataFrame({
            "category": pdf["category"].iloc[0], "period": np.arange(1, len(cuts) + 1), "first_minute": pdf["minute"].iloc[cuts].to_numpy(),
            "last_minute": pdf["minute"].iloc[ends].to_numpy(), "readings": readings.astype(int), "mean": level + np.add.reduceat(sums, cuts) / readings})

    return minutes.groupBy("category").applyInPandas(cut, PERIODS)
