"""Jobs that show the user-code extension points on real inputs."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.posts import readable_posts
from tideline.operators.udf import apply_per_window_group, flat_map_rows
from tideline.plans.readings import measurements

MENTION = re.compile(r"@(\w+)")
MENTION_SCHEMA = "message_id bigint, publish_time timestamp, mention string, position int"


def post_mentions(row: dict):
    """User function: one row per @mention in a post's text (zero or many)."""
    text = row["text"] or ""
    for i, m in enumerate(MENTION.finditer(text)):
        yield row["message_id"], row["publish_time"], m.group(1).lower(), i


def flat_map_mentions(posts: DataFrame) -> DataFrame:
    """Every @mention of every readable post, via a row-to-rows user function."""
    rows = (readable_posts(posts).select("message_id", "publish_time", "text")
            .dropDuplicates(["message_id"]))
    return flat_map_rows(rows, post_mentions, MENTION_SCHEMA)


FLOAT32_STATS_SCHEMA = ("category int, window_start timestamp, window_end timestamp, "
                        "count long, sum float, avg float")


def float32_stats(category, start, end, rows: pd.DataFrame) -> pd.DataFrame:
    """User reducer: count, sum and mean of the points in 32-bit floats,
    adding in time order; the mean is 0 for an empty group."""
    pts = rows.sort_values(["event_time", "line_no"])["point"].to_numpy(dtype=np.float32)
    # cumsum adds one value at a time, in order, in float32.
    total = np.cumsum(pts, dtype=np.float32)[-1] if len(pts) else np.float32(0)
    n = len(pts)
    mean = np.float32(total / np.float32(n)) if n else np.float32(0)
    return pd.DataFrame({"category": [category], "window_start": [start], "window_end": [end],
                         "count": [n], "sum": [total], "avg": [mean]})


def custom_window_reducer(lines: DataFrame, seconds: int = 5) -> DataFrame:
    """Per category and 5-second window, a user reducer's statistics."""
    rows = measurements(lines).filter(F.col("event_time").isNotNull()).select(
        "category", "event_time", "line_no", "point")
    return apply_per_window_group(rows, "category", "event_time", seconds, float32_stats, FLOAT32_STATS_SCHEMA)
