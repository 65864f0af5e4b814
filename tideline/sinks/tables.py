"""Typed Parquet tables that are created on first use and appended to.

A path write would silently accept rows of another shape, so every append
checks the DataFrame against the table's declared schema first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """Rows whose columns do not match the table's declared schema."""


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The storage that holds a path, and the path in its terms."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether the path is a directory, on whatever storage it lies."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in order."""
    fs, hpath = _file_system(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(hpath) or [])


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table with ``schema`` at ``path`` if none exists."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def append_rows(df: DataFrame, path: str, schema: StructType, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the table at ``path``, creating it when missing.

    Raises SchemaMismatch when the columns (names, order, types) differ from
    ``schema``; nothing is written then.
    """
    if _shape(df.schema) != _shape(schema):
        raise SchemaMismatch(f"columns {_shape(df.schema)} do not match {_shape(schema)}")
    ensure_table(df.sparkSession, path, schema)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_rows(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new table at ``path`` and return the table's rows."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
