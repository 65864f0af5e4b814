"""Intermediate tables, and batch-wise Python steps, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.session import new_work_dir, ship_package

SLICE_BYTES = 3_000_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps start from files that every executor can reach, so a lost
    executor costs its own tasks only, and Spark knows the table's size.  The
    shuffle files behind it are then of no use; Spark deletes them once the
    driver's JVM has collected their plan, so that is asked for here.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, everything else as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def stratum(column: Column) -> Column:
    """A non-null text that tells null from every value, for grouping and joining."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def slices(data, slice_bytes: int = SLICE_BYTES) -> Iterator:
    """An Arrow batch or array in consecutive slices of about so many bytes; none for an empty one."""
    rows = max(1, len(data) * slice_bytes // max(1, data.nbytes))
    return (data.slice(at, rows) for at in range(0, len(data), rows))


def release_memory() -> None:
    """Give memory that Arrow and the C library keep for reuse back to the system.

    Python workers outlive their tasks, and Spark counts on no more than what
    the running ones need.
    """
    import ctypes

    import pyarrow as pa

    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_columns(df: DataFrame, function: Callable[[dict[str, list]], dict[str, list]], schema: str,
                slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply a function to column lists, a slice of about ``slice_bytes`` after another.

    Only one slice at a time is held as Python objects, and memory is given
    back when a task ends.
    """
    ship_package(df.sparkSession)
    columns = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for part in slices(batch, slice_bytes):
                yield pa.RecordBatch.from_pydict(function(part.to_pydict()), schema=columns)
        release_memory()

    return df.mapInArrow(run, schema)


def count_rows(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]


def shared_size(spark: SparkSession, rows: int, rows_per_part: int) -> int:
    """Parts for a table that is dealt by a hash: at least four for each shuffle partition."""
    return max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_part), 1)
