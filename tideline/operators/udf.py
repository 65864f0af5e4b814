"""Extension points for user code.

``flat_map_rows`` runs a Python function that turns one row into zero, one
or many rows; ``apply_per_window_group`` runs a Python function over all
values of a key in an event-time window, with the window bounds.  Both move
data to Python in Arrow batches (``mapInPandas`` / ``applyInPandas``), and
both work on batch DataFrames; ``flat_map_rows`` also works on streams.
Prefer built-in column expressions when they can say the same thing: they
stay inside the JVM's generated code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.functions.time import interval
from tideline.session import ship_package


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to every row (as a dict) and emit the tuples it yields."""
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = out_schema.fieldNames()
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [tuple(r) for row in batch.to_dict("records") for r in fn(row)]
            yield pd.DataFrame.from_records(out, columns=names)

    return df.mapInPandas(run, out_schema)


def apply_per_window_group(df: DataFrame, key: str, ts: str, seconds: int,
                           fn: Callable[[object, pd.Timestamp, pd.Timestamp, pd.DataFrame], pd.DataFrame],
                           schema: StructType | str) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` once per key and
    tumbling window; ``rows`` holds the group's rows.

    Rows are hash-partitioned by (key, window) and sorted inside each
    partition, so every group is contiguous; Python is entered once per
    Arrow batch and walks the groups in it, carrying a group that continues
    into the next batch.  A group must fit in one task's memory: it spans
    one window of one key.
    """
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    ship_package(df.sparkSession)
    w = F.window(F.col(ts), interval(seconds))
    grouped = df.withColumn("window_start", w.start).withColumn("window_end", w.end)
    # An explicit partition count: the Python work is CPU-bound, so it should
    # not be coalesced into a few tasks just because the shuffled bytes are few.
    parts = max(df.sparkSession.sparkContext.defaultParallelism,
                int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = grouped.repartition(parts, key, "window_start").sortWithinPartitions(key, "window_start")
    group_cols = [key, "window_start"]

    def reduce(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for (k, start), rows in frame.groupby(group_cols, sort=False, dropna=False):
            yield fn(k, start, rows["window_end"].iloc[0], rows)

    def of_group(frame: pd.DataFrame, group: pd.Series) -> pd.Series:
        return (frame[group_cols].eq(group) | (frame[group_cols].isna() & group.isna())).all(axis=1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A group's pieces are kept as they come and joined once, when the group ends."""
        pieces: list[pd.DataFrame] = []
        for frame in batches:
            whole: list[pd.DataFrame] = []
            if pieces and not frame.empty:
                goes_on = of_group(frame, pieces[0][group_cols].iloc[0])
                pieces.append(frame[goes_on])
                frame = frame[~goes_on]
            if frame.empty:
                continue
            if pieces:
                whole.append(pd.concat(pieces, ignore_index=True))
            tail = of_group(frame, frame[group_cols].iloc[-1])
            pieces = [frame[tail]]
            whole.append(frame[~tail])
            done = [result for part in whole for result in reduce(part)]
            if done:
                yield pd.concat(done, ignore_index=True)[out_schema.fieldNames()]
        if pieces:
            yield pd.concat(list(reduce(pd.concat(pieces, ignore_index=True))), ignore_index=True)[out_schema.fieldNames()]

    return ordered.mapInPandas(run, out_schema)
