"""Jobs over delimited ``category,point,text`` measurement lines.

category is a 32-bit integer written as optional sign and digits; point is
decimal text (optional sign, exponent, surrounding spaces, f/F/d/D suffix)
or exactly NaN or [+-]Infinity; text is the third piece.  Sums and means are
double precision with IEEE rules for NaN and infinities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.delimited import field_count, parse_double, parse_int32, piece, split_fields
from tideline.functions.time import window_start
from tideline.operators.posts import evaluate_once
from tideline.operators.windows import with_window


def parse_measurements(lines: DataFrame) -> DataFrame:
    """Every line typed, or with the first failed check as reason.

    A table of parsed lines passes as it is, so that jobs with several outputs
    can parse once and store the rows.  Each line is parsed once, however many
    filters and columns use its values.
    """
    if "reason" in lines.columns:
        return lines
    df = lines.select("line_no", "event_time", split_fields(F.col("line")).alias("_p"))
    df = evaluate_once(df, "_parsed", F.struct(
        field_count(F.col("_p")).alias("fields"), parse_int32(piece(F.col("_p"), 0)).alias("category"),
        parse_double(piece(F.col("_p"), 1)).alias("point"), piece(F.col("_p"), 2).alias("text")))
    reason = (F.when(F.col("_parsed.fields") < 3, F.lit("too_few_fields"))
              .when(F.col("_parsed.category").isNull(), F.lit("bad_category"))
              .when(F.col("_parsed.point").isNull(), F.lit("bad_point")))
    df = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return df.select("line_no", "event_time",
                     *(F.when(ok, F.col(f"_parsed.{name}")).alias(name) for name in ("category", "point", "text")),
                     "reason")


def measurements(lines: DataFrame) -> DataFrame:
    """Parsed lines only: line_no, event_time, category, point, text."""
    return parse_measurements(lines).filter(F.col("reason").isNull()).drop("reason")


def measurement_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot join a window: parse failures or no event time."""
    parsed = parse_measurements(lines)
    reason = F.coalesce(F.col("reason"), F.when(F.col("event_time").isNull(), F.lit("no_event_time")))
    return parsed.select("line_no", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _stats(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"), F.sum("point").alias("sum"))


def window_category_stats(lines: DataFrame, seconds: int = 5) -> DataFrame:
    """Count, sum and mean of point per category and tumbling window."""
    rows = with_window(measurements(lines).filter(F.col("event_time").isNotNull()), "event_time", seconds)
    stats = _stats(rows, ["window_start", "window_end", "category"])
    return stats.select("window_start", "window_end", "category", "count", "sum",
                        (F.col("sum") / F.col("count")).alias("avg"))


def category_stats_hourly(lines: DataFrame, seconds: int = 3600) -> DataFrame:
    """Count, sum, mean, min and max of point per category and hour."""
    rows = measurements(lines).filter(F.col("event_time").isNotNull())
    agg = rows.groupBy(window_start(F.col("event_time"), seconds).alias("window_start"), "category").agg(
        F.count(F.lit(1)).alias("count"), F.sum("point").alias("sum"),
        F.min("point").alias("min"), F.max("point").alias("max"))
    return agg.select("window_start", "category", "count", "sum",
                      (F.col("sum") / F.col("count")).alias("avg"), "min", "max")


def category_stats_total(lines: DataFrame) -> DataFrame:
    """Count, sum, mean and distinct texts per category over all lines."""
    rows = measurements(lines)
    agg = rows.groupBy("category").agg(F.count(F.lit(1)).alias("count"), F.sum("point").alias("sum"),
                                       F.count_distinct("text").alias("texts"))
    return agg.select("category", "count", "sum", (F.col("sum") / F.col("count")).alias("avg"), "texts")


def reading_text_counts(lines: DataFrame) -> DataFrame:
    """Parsed lines per (category, text)."""
    return measurements(lines).groupBy("category", "text").agg(F.count(F.lit(1)).alias("count"))


def approx_point_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: finite points and their 50th/90th/99th percentiles
    (each an observed point, rank error at most n/accuracy)."""
    pts = measurements(lines).filter(~F.isnan("point") & (F.abs("point") != F.lit(float("inf"))))
    q = F.percentile_approx("point", [0.5, 0.9, 0.99], accuracy)
    return (pts.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# Reference statements (DuckDB SQL over the input tables, registered as
# views under their names) that state what the jobs above return.
MEASUREMENT_PIECES_SQL = r"""
    SELECT line_no, event_time, f, f[1] AS c, f[2] AS x, f[3] AS text,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS category,
           CASE WHEN f[2] = 'NaN' THEN CAST('NaN' AS DOUBLE)
                WHEN f[2] = 'Infinity' OR f[2] = '+Infinity' THEN CAST('Infinity' AS DOUBLE)
                WHEN f[2] = '-Infinity' THEN CAST('-Infinity' AS DOUBLE)
                WHEN regexp_full_match(f[2], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?\s*')
                THEN TRY_CAST(regexp_replace(trim(f[2], E' \t\n\r\f'), '[fFdD]$', '') AS DOUBLE) END AS point
    FROM (SELECT line_no, event_time, list_filter(string_split(line, ','), lambda x: x <> '') AS f
          FROM reading_lines) s
"""

PARSE_MEASUREMENTS_SQL = f"""
WITH m AS ({MEASUREMENT_PIECES_SQL}),
r AS (SELECT *, CASE WHEN coalesce(len(f), 0) < 3 THEN 'too_few_fields'
                     WHEN category IS NULL THEN 'bad_category'
                     WHEN point IS NULL THEN 'bad_point' END AS reason FROM m)
SELECT line_no, event_time,
       CASE WHEN reason IS NULL THEN category END AS category,
       CASE WHEN reason IS NULL THEN point END AS point,
       CASE WHEN reason IS NULL THEN text END AS text, reason
FROM r
"""

MEASUREMENTS_SQL = f"""
    SELECT * FROM ({MEASUREMENT_PIECES_SQL}) m
    WHERE len(f) >= 3 AND category IS NOT NULL AND point IS NOT NULL
"""

WINDOW_CATEGORY_STATS_SQL = f"""
WITH m AS ({MEASUREMENTS_SQL})
SELECT to_timestamp(floor(epoch_us(event_time) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(event_time) / 5000000) * 5 + 5) AS window_end,
       category, count(*) AS count, sum(point) AS sum, sum(point) / count(*) AS avg
FROM m WHERE event_time IS NOT NULL GROUP BY ALL
"""

CATEGORY_STATS_HOURLY_SQL = f"""
WITH m AS ({MEASUREMENTS_SQL})
SELECT to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS window_start,
       category, count(*) AS count, sum(point) AS sum, sum(point) / count(*) AS avg,
       min(point) AS min, max(point) AS max
FROM m WHERE event_time IS NOT NULL GROUP BY ALL
"""

CATEGORY_STATS_TOTAL_SQL = f"""
WITH m AS ({MEASUREMENTS_SQL})
SELECT category, count(*) AS count, sum(point) AS sum, sum(point) / count(*) AS avg,
       count(DISTINCT text) AS texts
FROM m GROUP BY category
"""

READING_TEXT_COUNTS_SQL = f"""
WITH m AS ({MEASUREMENTS_SQL})
SELECT category, text, count(*) AS count FROM m GROUP BY category, text
"""
