"""Jobs over delimited ``key,value`` device lines.

Lines are split on commas with empty pieces dropped; the first two pieces
are key and value.  Keys and values compare exactly.  The most recent value
of a key is the one with the greatest (event_time, line_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.delimited import field_count, piece, split_fields
from tideline.operators.intervals import value_runs
from tideline.operators.windows import keep_last, ordered_values, with_window


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Every line with key and value, or reason 'too_few_fields'."""
    pieces = split_fields(F.col("line"))
    ok = field_count(pieces) >= 2
    return lines.select(
        "line_no", "event_time",
        F.when(ok, piece(pieces, 0)).alias("key"),
        F.when(ok, piece(pieces, 1)).alias("value"),
        F.when(~ok, F.lit("too_few_fields")).alias("reason"))


def pair_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot join a window: too few fields or no event time."""
    parsed = parse_pairs(lines)
    reason = F.coalesce(F.col("reason"), F.when(F.col("event_time").isNull(), F.lit("no_event_time")))
    return parsed.select("line_no", reason.alias("reason")).filter(F.col("reason").isNotNull())


def parsed_pairs(lines: DataFrame) -> DataFrame:
    """Parsed lines with an event time: line_no, event_time, key, value."""
    return (parse_pairs(lines)
            .filter(F.col("reason").isNull() & F.col("event_time").isNotNull())
            .select("line_no", "event_time", "key", "value"))


def latest_value_per_key_window(lines: DataFrame, seconds: int = 5) -> DataFrame:
    """The last value of each key in each tumbling window."""
    rows = with_window(parsed_pairs(lines), "event_time", seconds)
    return keep_last(rows, ["window_start", "window_end", "key"], ["event_time", "line_no"], ["value"]) \
        .select("window_start", "window_end", "key", "value")


def group_values_per_key_window(lines: DataFrame, seconds: int = 5) -> DataFrame:
    """All values of each key in each window, ordered by (event_time, line_no)."""
    rows = with_window(parsed_pairs(lines), "event_time", seconds)
    return ordered_values(rows, ["window_start", "window_end", "key"], ["event_time", "line_no"], "value")


def latest_value_per_key(lines: DataFrame) -> DataFrame:
    """Current value per key with its time and line, and the number of
    parsed lines of the key."""
    return _latest_of_rows(parsed_pairs(lines))


def _latest_of_rows(rows: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("value", "event_time", "line_no"), F.struct("event_time", "line_no"))
    return (rows.groupBy("key").agg(last.alias("_l"), F.count_distinct("line_no").alias("updates"))
            .select("key", "_l.value", "_l.event_time", "_l.line_no", "updates"))


def pair_value_intervals(lines: DataFrame) -> DataFrame:
    """Value history per key: runs of equal consecutive values with the
    interval each held."""
    return value_runs(parsed_pairs(lines), "key", "value", "event_time", "line_no")


def assign_windows(lines: DataFrame, seconds: int = 5) -> DataFrame:
    """Every line with an event time, with its tumbling window."""
    rows = lines.filter(F.col("event_time").isNotNull()).select("line_no", "event_time", "line")
    return with_window(rows, "event_time", seconds)


class LatestValueTable:
    """A keyed table of the current value per key, merged in increments.

    Each merge commits the buckets of keys it touches (key, value, event_time, line_no,
    updates) together with a ledger delta: the line numbers it counted.
    Merging an increment again, or increments in another order or split,
    gives the same table, because lines already in the ledger are skipped.
    The ledger is append-only; its rows carry a line-number range bucket and
    are sorted by it, so a merge reads only the span of ranges its increment covers
    (Parquet statistics skip the rest).
    """

    LEDGER_BUCKET = 1 << 20

    def __init__(self, spark, base: str):
        from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType
        from tideline.session import checkpoint_root
        from tideline.sinks.keyed import VersionedTable

        checkpoint_root(spark)
        schema = StructType([StructField("key", StringType()), StructField("value", StringType()),
                             StructField("event_time", TimestampType()), StructField("line_no", LongType()),
                             StructField("updates", LongType())])
        self.ledger_schema = StructType([StructField("bucket", LongType()), StructField("line_no", LongType())])
        self.table = VersionedTable(spark, base, schema, ["key"])

    def merge(self, lines: DataFrame) -> DataFrame:
        rows = parsed_pairs(lines).dropDuplicates(["line_no"])
        bucket = F.floor(F.col("line_no") / F.lit(self.LEDGER_BUCKET)).cast("bigint")
        rows = rows.withColumn("bucket", bucket)
        # Written once to the shared checkpoint folder: the snapshot and the
        # ledger delta are both derived from these rows.
        rows = rows.checkpoint(eager=True)
        low, high = rows.agg(F.min("bucket"), F.max("bucket")).first()
        seen = self.table.read_parts("ledger", self.ledger_schema).filter(F.col("bucket").between(F.lit(low), F.lit(high)))
        fresh = rows.join(seen, ["bucket", "line_no"], "left_anti").checkpoint(eager=True)
        touched = self.table.touched(fresh)
        new_state = _latest_of_rows(fresh).unionByName(self.table.read(touched))
        last = F.max_by(F.struct("value", "event_time", "line_no"), F.struct("event_time", "line_no"))
        merged = (new_state.groupBy("key").agg(last.alias("_l"), F.sum("updates").alias("updates"))
                  .select("key", "_l.value", "_l.event_time", "_l.line_no", "updates"))
        ledger = (fresh.select("bucket", "line_no").repartitionByRange("bucket")
                  .sortWithinPartitions("bucket", "line_no"))
        self.table.write_next(merged, touched, {"ledger": ledger})
        return self.table.read()


# Reference statements (DuckDB SQL over the input tables, registered as
# views under their names) that state what the jobs above return.
PAIR_PIECES_SQL = """
    SELECT line_no, event_time, line, list_filter(string_split(line, ','), lambda x: x <> '') AS f
    FROM pair_lines
"""

PARSE_PAIRS_SQL = f"""
WITH p AS ({PAIR_PIECES_SQL})
SELECT line_no, event_time,
       CASE WHEN len(f) >= 2 THEN f[1] END AS key,
       CASE WHEN len(f) >= 2 THEN f[2] END AS value,
       CASE WHEN coalesce(len(f), 0) < 2 THEN 'too_few_fields' END AS reason
FROM p
"""

PARSED_PAIRS_SQL = f"""
    SELECT line_no, event_time, f[1] AS key, f[2] AS value,
           to_timestamp(floor(epoch_us(event_time) / 5000000) * 5) AS window_start
    FROM ({PAIR_PIECES_SQL}) p
    WHERE len(f) >= 2 AND event_time IS NOT NULL
"""

LATEST_VALUE_PER_KEY_WINDOW_SQL = f"""
WITH r AS ({PARSED_PAIRS_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_start, key ORDER BY event_time DESC, line_no DESC) AS rn
    FROM r)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, key, value
FROM ranked WHERE rn = 1
"""

GROUP_VALUES_PER_KEY_WINDOW_SQL = f"""
WITH r AS ({PARSED_PAIRS_SQL})
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, key,
       list(value ORDER BY event_time, line_no) AS "values", count(*) AS n
FROM r GROUP BY window_start, key
"""

LATEST_VALUE_PER_KEY_SQL = f"""
WITH r AS ({PARSED_PAIRS_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY event_time DESC, line_no DESC) AS rn,
           count(DISTINCT line_no) OVER (PARTITION BY key) AS updates
    FROM r)
SELECT key, value, event_time, line_no, updates FROM ranked WHERE rn = 1
"""

PAIR_VALUE_INTERVALS_SQL = f"""
WITH r AS ({PARSED_PAIRS_SQL}),
flagged AS (
    SELECT *, CASE WHEN lag(value) OVER (PARTITION BY key ORDER BY event_time, line_no) IS DISTINCT FROM value
                   THEN 1 ELSE 0 END AS starts
    FROM r),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY event_time, line_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM flagged)
SELECT key, CAST(run AS INTEGER) AS run, value, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY key ORDER BY event_time, line_no) AS valid_to
FROM numbered WHERE starts = 1
"""

ASSIGN_WINDOWS_SQL = """
SELECT line_no, event_time, line,
       to_timestamp(floor(epoch_us(event_time) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(event_time) / 5000000) * 5 + 5) AS window_end
FROM reading_lines WHERE event_time IS NOT NULL
"""
