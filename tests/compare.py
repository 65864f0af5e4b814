"""Row comparison that tolerates float rounding and timestamp flavours."""

from __future__ import annotations

import datetime
import math


def norm(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", value)
    if isinstance(value, (list, tuple)):
        return ("l", tuple(norm(v) for v in value))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("f", float(value)) if abs(value) < 2 ** 53 else ("i", value)
    return ("v", value)


def close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(close(x, y) for x, y in zip(a[1], b[1]))
    return False


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Compare two row bags; returns (equal, first difference)."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    key = lambda row: repr(tuple(("ts", v[1].isoformat()) if v[0] == "ts" else
                                 (("f", round(v[1], 6)) if v[0] == "f" else v) for v in row))
    a = sorted((tuple(norm(v) for v in r) for r in left), key=key)
    b = sorted((tuple(norm(v) for v in r) for r in right), key=key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(close(p, q) for p, q in zip(x, y)):
            return False, f"{x} != {y}"
    return True, ""
