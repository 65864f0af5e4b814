"""Table readers.

Each input table is a Parquet dataset named ``<name>.parquet`` inside a base
folder.  Batch reads go through ``spark.read.parquet`` so filters and column
selections reach the scan.  Streaming reads watch the base folder and pick up
files of that table only, with the schema taken from the batch reader (a
stream never infers its schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.sinks.tables import is_directory


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table as a batch DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, base_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream of newly arriving Parquet files.

    The stream watches ``base_dir`` and accepts files whose name matches the
    table (``<name>.parquet`` or ``<name>-*.parquet`` parts); a directory
    named ``<name>.parquet`` is watched directly.
    """
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}{{,-*}}.parquet").parquet(base_dir)
