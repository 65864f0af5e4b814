"""Forecasts of how often nouns will be mentioned in an hour.

A noun's forecast combines three views of its past day: its mean per hour, the
same in the rhythm of the feed's traffic, and its mean over the last three
hours.  How much each view counts is learned anew for every hour, by least
squares over all nouns and the 24 hours before it.  Nothing published in the
forecast hour or later takes part.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.posts import post_nouns
from tideline.session import new_work_dir
from tideline.sinks.tables import store_rows

DAY = 24
RECENT = 3
VIEWS = ("day_mean", "rhythm_mean", "recent_mean")
RIDGE = 1.0


def _hour(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def _mean_before(order: Window, value: Column, hours: int) -> Column:
    """Mean per hour over the hours before; hours without a row count as 0."""
    return F.coalesce(F.sum(value).over(order.rangeBetween(-hours, -1)), F.lit(0)) / hours


def _learn(moments: list, first: int, last: int) -> list[tuple]:
    """Weights of the views for every hour from ``first`` to ``last``, from sums of products per hour."""
    by_hour, rows = {m["hour"]: m for m in moments}, []
    for hour in range(first, last + 1):
        products, answers = RIDGE * np.eye(len(VIEWS)), np.zeros(len(VIEWS))
        for known in (by_hour[h] for h in range(hour - DAY, hour) if h in by_hour):
            products += [[known[f"{a}_{b}"] for b in VIEWS] for a in VIEWS]
            answers += [known[f"{a}_mentions"] for a in VIEWS]
        rows.append((hour, *np.linalg.solve(products, answers).tolist()))
    return rows


def trend_forecast(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """window_start, noun, predicted, actual: the hour after the latest English post, and a backtest of the 24 before.

    Every forecast hour lists the nouns mentioned in any earlier hour.
    ``actual`` is null for the coming hour.
    """
    spark = posts.sparkSession
    nouns = post_nouns(posts, lexicon).select(_hour(F.col("publish_time")).alias("hour"), F.explode_outer("nouns").alias("noun"))
    counts = store_rows(nouns.groupBy("hour", "noun").agg(F.count("noun").alias("mentions")), new_work_dir(spark, "hourly-nouns"))
    latest = counts.agg(F.max("hour")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "window_start timestamp, noun string, predicted double, actual long")
    first, last = latest - DAY + 1, latest + 1

    hours = spark.range(first - 2 * DAY, last + 1).withColumnRenamed("id", "hour")
    traffic = hours.join(counts.groupBy("hour").agg(F.sum("mentions").alias("traffic")), "hour", "left").fillna(0, ["traffic"])
    clock = Window.orderBy("hour")
    usual = _mean_before(clock, F.col("traffic"), DAY)
    rhythm = traffic.select("hour", F.coalesce(F.try_divide(F.lag("traffic", DAY).over(clock), usual), F.lit(1.0)).alias("rhythm"))

    known = counts.where("noun IS NOT NULL").groupBy("noun").agg(F.min("hour").alias("since"))
    grid = known.where(F.col("since") < last).select("noun", "since", F.explode(F.sequence(
        F.greatest("since", F.lit(first - 2 * DAY)), F.lit(last))).alias("hour"))
    past = Window.partitionBy("noun").orderBy("hour")
    mentions = F.coalesce("mentions", F.lit(0))
    viewed = grid.join(counts, ["noun", "hour"], "left").select(
        "noun", "hour", "since", mentions.alias("mentions"), _mean_before(past, F.col("mentions"), DAY).alias("day_mean"),
        _mean_before(past, F.col("mentions"), RECENT).alias("recent_mean"))
    viewed = store_rows(viewed.where((F.col("hour") > F.col("since")) & (F.col("hour") >= first - DAY)).join(rhythm, "hour")
                        .withColumn("rhythm_mean", F.col("day_mean") * F.col("rhythm")), new_work_dir(spark, "noun-views"))

    products = [F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a in VIEWS for b in (*VIEWS, "mentions")]
    weights = _learn(viewed.where(F.col("hour") < last).groupBy("hour").agg(*products).collect(), first, last)
    weights = spark.createDataFrame(weights, "hour long, " + ", ".join(f"{v}_weight double" for v in VIEWS))
    predicted = sum((F.col(v) * F.col(f"{v}_weight") for v in VIEWS), F.lit(0.0))
    return viewed.join(F.broadcast(weights), "hour").select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"), "noun", F.greatest(predicted, F.lit(0.0)).alias("predicted"),
        F.when(F.col("hour") < last, F.col("mentions")).alias("actual"))
