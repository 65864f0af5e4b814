"""Jobs over delimited ``date,code,sum,count,avg`` summary lines.

date is ``yyyy-MM-dd HH:mm:ss`` read as UTC; code ``1`` (exactly) decodes to
one label and every other code to a second; sum and avg are decimal text or
NaN/[+-]Infinity; count is a 32-bit integer.  avg is delivered, never
recomputed.  Lines arrive in load batches, and a batch may be delivered
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tideline.functions.delimited import field_count, parse_double, parse_int32, piece, split_fields
from tideline.functions.time import parse_local_datetime_utc, utc_day
from tideline.sinks.keyed import VersionedTable
from tideline.sinks.tables import append_rows

SUMMARY_SCHEMA = StructType([
    StructField("line_no", LongType()), StructField("batch_id", LongType()),
    StructField("date", TimestampType()), StructField("category", StringType()),
    StructField("sum", DoubleType()), StructField("count", LongType()), StructField("avg", DoubleType()),
])
REJECT_SCHEMA = StructType([
    StructField("line_no", LongType()), StructField("batch_id", LongType()),
    StructField("line", StringType()), StructField("reason", StringType()),
])
UPSERT_SCHEMA = StructType([
    StructField("date", TimestampType()), StructField("category", StringType()),
    StructField("sum", DoubleType()), StructField("count", LongType()), StructField("avg", DoubleType()),
    StructField("batch_id", LongType()), StructField("line_no", LongType()),
])


def parse_summaries(lines: DataFrame, one_label: str = "one", other_label: str = "other") -> DataFrame:
    """Every line typed with decoded category, or the first failing piece as reason."""
    df = lines.select("line_no", "batch_id", "line", split_fields(F.col("line")).alias("_p"))
    df = df.select("line_no", "batch_id", "line", "_p",
                   parse_local_datetime_utc(piece(F.col("_p"), 0)).alias("_d"),
                   parse_double(piece(F.col("_p"), 2)).alias("_s"),
                   parse_int32(piece(F.col("_p"), 3)).alias("_n"),
                   parse_double(piece(F.col("_p"), 4)).alias("_a"))
    reason = (F.when(field_count(F.col("_p")) < 5, F.lit("too_few_fields"))
              .when(F.col("_d").isNull(), F.lit("bad_date"))
              .when(F.col("_s").isNull(), F.lit("bad_sum"))
              .when(F.col("_n").isNull(), F.lit("bad_count"))
              .when(F.col("_a").isNull(), F.lit("bad_avg")))
    df = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    category = F.when(piece(F.col("_p"), 1) == F.lit("1"), F.lit(one_label)).otherwise(F.lit(other_label))
    return df.select("line_no", "batch_id",
                     F.when(ok, F.col("_d")).alias("date"),
                     F.when(ok, category).alias("category"),
                     F.when(ok, F.col("_s")).alias("sum"),
                     F.when(ok, F.col("_n").cast("bigint")).alias("count"),
                     F.when(ok, F.col("_a")).alias("avg"),
                     "reason", "line")


def summary_rows(lines: DataFrame, one_label: str = "one", other_label: str = "other") -> DataFrame:
    parsed = parse_summaries(lines, one_label, other_label)
    return parsed.filter(F.col("reason").isNull()).select(*[f.name for f in SUMMARY_SCHEMA.fields])


def load_summaries(lines: DataFrame, table_path: str, one_label: str = "one",
                   other_label: str = "other") -> None:
    """Append the parsed lines to the summary table (created on first use)
    and the refused lines, with their reason, to ``<table>_rejects``.

    The lines may belong to any number of load batches.  Each batch is appended
    after those with smaller ids, all in one write, so that many small batches
    take no longer than a few large ones.
    Loads append: loading the same lines again adds them again.
    """
    parsed = parse_summaries(lines, one_label, other_label).sort("batch_id", "line_no")
    good = parsed.filter(F.col("reason").isNull()).select(*[f.name for f in SUMMARY_SCHEMA.fields])
    bad = parsed.filter(F.col("reason").isNotNull()).select(*[f.name for f in REJECT_SCHEMA.fields])
    append_rows(good, table_path, SUMMARY_SCHEMA)
    append_rows(bad, table_path.rstrip("/") + "_rejects", REJECT_SCHEMA)


def summary_table_load(spark: SparkSession, lines: DataFrame, table_path: str,
                       one_label: str = "one", other_label: str = "other") -> DataFrame:
    """Load the batches of ``lines`` into the table at ``table_path``, in
    increasing order, and return the table."""
    load_summaries(lines, table_path, one_label, other_label)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(table_path)


def summary_daily_rollup(lines: DataFrame, one_label: str = "one", other_label: str = "other") -> DataFrame:
    """Per UTC day and category: rows, total count, total sum and their ratio."""
    rows = summary_rows(lines, one_label, other_label)
    agg = rows.groupBy(utc_day(F.col("date")).alias("day"), "category").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("count").alias("total_count"),
        F.sum("sum").alias("total_sum"))
    mean = F.when(F.col("total_count") != 0, F.col("total_sum") / F.col("total_count"))
    return agg.select("day", "category", "rows", "total_count", "total_sum", mean.alias("mean"))


def upsert_reduce(rows: DataFrame) -> DataFrame:
    """One row per (date, category): the line with the greatest (batch_id, line_no)."""
    last = F.max_by(F.struct(*[F.col(c) for c in ("sum", "count", "avg", "batch_id", "line_no")]),
                    F.struct("batch_id", "line_no"))
    return rows.groupBy("date", "category").agg(last.alias("_l")).select(
        "date", "category", "_l.sum", "_l.count", "_l.avg", "_l.batch_id", "_l.line_no")


def keyed_summaries(spark: SparkSession, base: str) -> VersionedTable:
    """The keyed summary table at ``base``."""
    return VersionedTable(spark, base, UPSERT_SCHEMA, ["date", "category"])


def merge_summaries(table: VersionedTable, lines: DataFrame, one_label: str = "one",
                    other_label: str = "other") -> DataFrame:
    """Merge parsed lines into the keyed summary table; returns the new snapshot.

    The lines may belong to any number of load batches: of each key, the last
    line of the latest batch stays.  The merge is idempotent: merging a batch
    again, or in another split, leaves the same table.
    """
    new_rows = summary_rows(lines, one_label, other_label).select(*[f.name for f in UPSERT_SCHEMA.fields])
    touched = table.touched(new_rows)
    table.write_next(upsert_reduce(table.read(touched).unionByName(new_rows)), touched)
    return table.read()


def summary_upsert(lines: DataFrame, one_label: str = "one", other_label: str = "other") -> DataFrame:
    """The keyed table that merging all ``lines`` produces (as a plan)."""
    return upsert_reduce(summary_rows(lines, one_label, other_label)).select(
        *[f.name for f in UPSERT_SCHEMA.fields])


# Reference statements (DuckDB SQL over the input tables, registered as
# views under their names) that state what the jobs above return.
SUMMARY_PIECES_SQL = r"""
    SELECT line_no, batch_id, f,
           CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(f[1] || 'Z' AS TIMESTAMPTZ) END AS d,
           CASE WHEN f[2] = '1' THEN 'one' ELSE 'other' END AS category,
           CASE WHEN f[3] = 'NaN' THEN CAST('NaN' AS DOUBLE)
                WHEN f[3] = 'Infinity' OR f[3] = '+Infinity' THEN CAST('Infinity' AS DOUBLE)
                WHEN f[3] = '-Infinity' THEN CAST('-Infinity' AS DOUBLE)
                WHEN regexp_full_match(f[3], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?\s*')
                THEN TRY_CAST(regexp_replace(trim(f[3], E' \t\n\r\f'), '[fFdD]$', '') AS DOUBLE) END AS s,
           CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN CAST(TRY_CAST(f[4] AS INTEGER) AS BIGINT) END AS n,
           CASE WHEN f[5] = 'NaN' THEN CAST('NaN' AS DOUBLE)
                WHEN f[5] = 'Infinity' OR f[5] = '+Infinity' THEN CAST('Infinity' AS DOUBLE)
                WHEN f[5] = '-Infinity' THEN CAST('-Infinity' AS DOUBLE)
                WHEN regexp_full_match(f[5], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?\s*')
                THEN TRY_CAST(regexp_replace(trim(f[5], E' \t\n\r\f'), '[fFdD]$', '') AS DOUBLE) END AS a
    FROM (SELECT line_no, batch_id, list_filter(string_split(line, ','), lambda x: x <> '') AS f
          FROM summary_lines) s
"""

PARSE_SUMMARIES_SQL = f"""
WITH p AS ({SUMMARY_PIECES_SQL}),
r AS (SELECT *, CASE WHEN coalesce(len(f), 0) < 5 THEN 'too_few_fields'
                     WHEN d IS NULL THEN 'bad_date' WHEN s IS NULL THEN 'bad_sum'
                     WHEN n IS NULL THEN 'bad_count' WHEN a IS NULL THEN 'bad_avg' END AS reason FROM p)
SELECT line_no, batch_id,
       CASE WHEN reason IS NULL THEN d END AS date, CASE WHEN reason IS NULL THEN category END AS category,
       CASE WHEN reason IS NULL THEN s END AS sum, CASE WHEN reason IS NULL THEN n END AS count,
       CASE WHEN reason IS NULL THEN a END AS avg, reason
FROM r
"""

SUMMARY_ROWS_SQL = f"""
    SELECT line_no, batch_id, d AS date, category, s AS sum, n AS count, a AS avg
    FROM ({SUMMARY_PIECES_SQL}) p
    WHERE len(f) >= 5 AND d IS NOT NULL AND s IS NOT NULL AND n IS NOT NULL AND a IS NOT NULL
"""

SUMMARY_TABLE_LOAD_SQL = SUMMARY_ROWS_SQL

SUMMARY_DAILY_ROLLUP_SQL = f"""
WITH r AS ({SUMMARY_ROWS_SQL})
SELECT CAST(date AS DATE) AS day, category, count(*) AS rows, sum(count) AS total_count,
       sum(sum) AS total_sum, CASE WHEN sum(count) <> 0 THEN sum(sum) / sum(count) END AS mean
FROM r GROUP BY ALL
"""

SUMMARY_UPSERT_SQL = f"""
WITH r AS ({SUMMARY_ROWS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY date, category ORDER BY batch_id DESC, line_no DESC) AS rn
           FROM r)
SELECT date, category, sum, count, avg, batch_id, line_no FROM ranked WHERE rn = 1
"""
