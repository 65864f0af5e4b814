"""Jobs that watch the feeds: bursts of authors, silent publishers, measurements far off, daily trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.time import utc_day, wall_time
from tideline.operators.posts import noun_occurrences
from tideline.operators.windows import with_baseline
from tideline.plans.bus import attribute
from tideline.plans.feed import author_post_counts
from tideline.plans.readings import measurements
from tideline.session import new_work_dir
from tideline.sinks.tables import store_rows

MINUTE = 60_000_000


def author_burst_alerts(posts: DataFrame, min_count: int = 5, factor: float = 3.0, history: int = 10,
                        seconds: int = 3600) -> DataFrame:
    """Authors whose hourly messages are at least ``min_count`` and ``factor``
    times their mean over the ``history`` hours just before (absent = 0)."""
    scored = with_baseline(author_post_counts(posts, seconds), "author_id", "messages", history, seconds)
    return (scored.filter((F.col("messages") >= min_count) & (F.col("messages") >= F.lit(factor) * F.col("baseline")))
            .select("window_start", "author_id", "messages", "baseline"))


def publisher_outages(messages: DataFrame, factor: float = 10.0) -> DataFrame:
    """Silences of a publishing service longer than ``factor`` times its mean time between messages.

    A silence that no message ends lasts until the latest publish time of the
    whole topic.  Neighbouring messages are found within each minute, and
    between minutes from their first and last times, so a busy service is
    never ordered in one task.
    """
    times = (messages.select(attribute("origin").alias("origin"), "message_id", F.unix_micros("publish_time").alias("at"))
             .filter(F.col("origin").isNotNull()).distinct())
    minutes = times.groupBy("origin", F.floor(F.col("at") / MINUTE).alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    usual = minutes.groupBy("origin").agg(
        (F.sum("n") - 1).alias("steps"), (F.max("last") - F.min("first")).alias("span")).filter("steps > 0")
    inside = Window.partitionBy("origin", "minute").orderBy("at")
    within = (times.select("origin", "at", F.floor(F.col("at") / MINUTE).alias("minute")).distinct()
              .select("origin", F.col("at").alias("start"), F.lead("at").over(inside).alias("next"))
              .filter(F.col("next").isNotNull()))
    across = minutes.select("origin", F.col("last").alias("start"),
                            F.lead("first").over(Window.partitionBy("origin").orderBy("minute")).alias("next"))
    end = messages.agg(F.unix_micros(F.max("publish_time"))).scalar()
    silence = F.coalesce(F.col("next"), end) - F.col("start")
    return (within.unionByName(across).join(usual, "origin")
            .filter(silence * F.col("steps") > F.lit(float(factor)) * F.col("span"))
            .select("origin", F.timestamp_micros("start").alias("silent_from"), F.timestamp_micros("next").alias("silent_to"),
                    (F.col("span") / F.lit(1e6) / F.col("steps")).alias("usual_seconds")))


def reading_outliers(lines: DataFrame, factor: float = 1.5) -> DataFrame:
    """Measurements more than ``factor`` quartile distances outside the
    quartiles of their category and UTC day, and all that are not finite.

    Quartiles are exact and interpolated.  Equal points are counted before
    they meet, so a category's day takes memory for its distinct points only.
    """
    rows = measurements(lines).filter(F.col("event_time").isNotNull()).select(
        "line_no", "event_time", "category", "point", utc_day(F.col("event_time")).alias("day"))
    finite = ~F.isnan("point") & (F.abs("point") != F.lit(float("inf")))
    points = rows.filter(finite).groupBy("category", "day", "point").agg(F.count(F.lit(1)).alias("n"))
    quartiles = points.groupBy("category", "day").agg(F.percentile("point", [0.25, 0.75], F.col("n")).alias("q"))
    reach = F.lit(float(factor)) * (F.col("q")[1] - F.col("q")[0])
    limits = quartiles.select("category", "day", (F.col("q")[0] - reach).alias("low"), (F.col("q")[1] + reach).alias("high"))
    outside = (F.col("point") < F.col("low") - 1e-9) | (F.col("point") > F.col("high") + 1e-9)
    return (rows.join(limits, ["category", "day"], "left").filter(~finite | outside)
            .select("line_no", "event_time", "category", "point", "low", "high"))


def daily_trend_report(posts: DataFrame, lexicon: DataFrame, k: int = 20, zone: str = "Asia/Seoul") -> DataFrame:
    """The ``k`` most mentioned nouns of each day in ``zone``, with the authors
    mentioning them, the largest share of one author, and their rank the day before.

    The rank of the day before counts the nouns ahead of each leading noun, so
    no task orders a day's whole vocabulary.
    """
    spark = posts.sparkSession
    day = F.to_date(wall_time(F.col("publish_time"), zone))
    by_author = noun_occurrences(posts, lexicon).groupBy(day.alias("day"), "noun", "author_id").agg(
        F.count(F.lit(1)).alias("n"))
    nouns = store_rows(by_author.groupBy("day", "noun").agg(
        F.sum("n").alias("mentions"), F.count("author_id").alias("authors"),
        F.coalesce(F.max(F.when(F.col("author_id").isNotNull(), F.col("n"))), F.lit(0)).alias("most")),
        new_work_dir(spark, "daily_nouns"))
    order = Window.partitionBy("day").orderBy(F.col("mentions").desc(), "noun")
    leading = nouns.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    before = nouns.select(F.date_add("day", 1).alias("day"), "noun", F.col("mentions").alias("earlier"))
    known = leading.select("day", "noun").join(before, ["day", "noun"])
    ahead = (F.col("o.earlier") > F.col("l.earlier")) | (
        (F.col("o.earlier") == F.col("l.earlier")) & (F.col("o.noun") <= F.col("l.noun")))
    ranks = (before.alias("o").join(known.alias("l"), F.col("o.day") == F.col("l.day")).filter(ahead)
             .groupBy(F.col("l.day").alias("day"), F.col("l.noun").alias("noun"))
             .agg(F.count(F.lit(1)).cast("int").alias("previous_rank")))
    return leading.join(ranks, ["day", "noun"], "left").select(
        "day", "rank", "noun", "mentions", "authors", (F.col("most") / F.col("mentions")).alias("top_author_share"),
        "previous_rank")


# Reference statements (DuckDB SQL over the input tables, registered as
# views under their names) that state what some jobs above return.
AUTHOR_BURST_ALERTS_SQL = """
WITH c AS (SELECT floor(epoch_us(publish_time) / 3600000000) AS h, author_id, count(DISTINCT message_id) AS messages
           FROM posts WHERE author_id IS NOT NULL GROUP BY ALL),
b AS (SELECT c.h, c.author_id, c.messages, coalesce(sum(p.messages), 0) / 10 AS baseline
      FROM c LEFT JOIN c p ON p.author_id = c.author_id AND p.h BETWEEN c.h - 10 AND c.h - 1 GROUP BY ALL)
SELECT to_timestamp(h * 3600) AS window_start, author_id, messages, baseline
FROM b WHERE messages >= 5 AND messages >= 3 * baseline
"""

PUBLISHER_OUTAGES_SQL = """
WITH m AS (SELECT DISTINCT message_id, attributes['origin'] AS origin, publish_time AS t FROM bus_messages
           WHERE attributes['origin'] IS NOT NULL),
u AS (SELECT origin, (epoch_us(max(t)) - epoch_us(min(t))) / 1e6 / (count(*) - 1) AS usual_seconds
      FROM m GROUP BY origin HAVING count(*) > 1),
s AS (SELECT origin, t, lead(t) OVER (PARTITION BY origin ORDER BY t) AS next FROM m)
SELECT origin, t AS silent_from, next AS silent_to, usual_seconds
FROM s JOIN u USING (origin)
WHERE (epoch_us(coalesce(next, (SELECT max(publish_time) FROM bus_messages))) - epoch_us(t)) / 1e6 > 10 * usual_seconds
"""
