"""Reproducible sampling by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform_by_key(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on (seed, key)."""
    bits = F.xxhash64(F.lit(int(seed)), key).bitwiseAND(F.lit(_MANTISSA))
    return bits.cast("double") / F.lit(float(1 << 53))


def bernoulli_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each key independently with probability ``fraction``; rows with
    the same key share the decision, and the same seed gives the same sample."""
    return df.filter(uniform_by_key(F.col(key), seed) < F.lit(float(fraction)))
