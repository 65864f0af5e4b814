"""Mid-pipeline taps: metrics gathered while rows pass through unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def tap(df: DataFrame, name: str, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Return ``df`` unchanged plus an Observation that holds ``metrics``
    (default: the row count) once an action has run over it.  The metrics
    are computed in the same pass as the action, with no extra job."""
    observation = Observation(name)
    exprs = metrics or (F.count(F.lit(1)).alias("rows"),)
    return df.observe(observation, *exprs), observation
