"""Keyed tables maintained by merging increments.

Rows are dealt to buckets by a hash of their keys, and a merge reads and writes
only the buckets that its increment touches.  Everything it produces (these
buckets, and any extra parts such as a ledger delta) goes into one folder of
its own; then a marker line names the folder and its buckets.  A bucket's rows
are in the folder of the highest marker that lists it; parts that accumulate
(ledger deltas) are read from every marked folder.  Nothing is overwritten or
deleted: a merge that fails before its marker leaves no visible trace, and
readers never see half a merge.  The merge itself is a union and a keyed
reduction planned by Spark (no driver-side rows).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.sinks.tables import matching_paths, path_exists

BUCKETS = 16


class VersionedTable:
    """A table stored as committed folders under ``base``.

    ``keys`` decide the bucket of a row.  A table must always be opened with
    the same keys and number of buckets.
    """

    def __init__(self, spark: SparkSession, base: str, schema: StructType, keys: list[str], buckets: int = BUCKETS):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema
        self.buckets = buckets
        self.bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")

    def _markers(self) -> str:
        return f"{self.base}/_versions"

    def committed(self) -> list[tuple[int, str, list[int]]]:
        """(version, folder, buckets) of every committed merge, oldest first
        (a small list: one line per merge)."""
        if not path_exists(self.spark, self._markers()):
            return []
        lines = [row["value"].split(" ") for row in self.spark.read.text(self._markers()).collect()]
        return sorted((int(v), folder, [int(b) for b in buckets.split(",") if b]) for v, folder, buckets in lines)

    def version(self) -> int:
        done = self.committed()
        return done[-1][0] if done else 0

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``; all buckets for the first merge, which has no stored rows to spare."""
        if not path_exists(self.spark, self._markers()):
            return list(range(self.buckets))
        return sorted(row["bucket"] for row in rows.select(self.bucket.alias("bucket")).distinct().collect())

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or only of those given."""
        latest = {bucket: folder for _, folder, touched in self.committed() for bucket in touched}
        wanted = {f"bucket={b}": folder for b, folder in latest.items() if buckets is None or b in buckets}
        paths = [path for folder in sorted(set(wanted.values())) for path in matching_paths(self.spark, f"{self.base}/{folder}/rows/bucket=*")
                 if wanted.get(path.rsplit("/", 1)[1]) == folder]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_parts(self, name: str, schema: StructType) -> DataFrame:
        """The union of part ``name`` over every committed merge."""
        paths = [f"{self.base}/{folder}/{name}" for _, folder, _ in self.committed()]
        paths = [p for p in paths if path_exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write_next(self, df: DataFrame, buckets: list[int], parts: dict[str, DataFrame] | None = None) -> int:
        """Replace the rows of ``buckets`` by ``df``, which holds no others, and commit the parts with them."""
        v = self.version() + 1
        folder = f"v{v:06d}-{uuid.uuid4().hex[:12]}"
        for name, part in (parts or {}).items():
            part.write.mode("errorifexists").parquet(f"{self.base}/{folder}/{name}")
        rows = df.select(*[f.name for f in self.schema.fields], self.bucket.alias("bucket")).repartition("bucket")
        rows.write.mode("errorifexists").partitionBy("bucket").parquet(f"{self.base}/{folder}/rows")
        marker = f"{v} {folder} {','.join(map(str, buckets))}"
        self.spark.createDataFrame([(marker,)], "value string").coalesce(1) \
            .write.mode("append").text(self._markers())
        return v
