"""Delimited-line parsing.

Lines are split on commas and empty pieces are dropped, so ``a,,b`` and
``,a,b,c`` both start with the pieces ``a`` and ``b``.  There is no quoting,
escaping or trimming: ``"a,b",c`` gives ``"a`` and ``b"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a 32-bit integer: optional sign, ASCII digits, nothing else.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal floating-point text: optional surrounding white space, sign,
# digits with an optional point, optional exponent, optional f/F/d/D suffix.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?\s*\z"
# The special values accepted verbatim.
SPECIAL_FLOATS = {"NaN": float("nan"), "Infinity": float("inf"),
                  "+Infinity": float("inf"), "-Infinity": float("-inf")}


def split_fields(line: Column) -> Column:
    """Comma pieces of ``line`` without empty pieces (null for a null line)."""
    return F.array_remove(F.split(line, ",", -1), "")


def field_count(pieces: Column) -> Column:
    """Number of pieces, 0 for a null line."""
    return F.coalesce(F.size(pieces), F.lit(0))


def piece(pieces: Column, index: int) -> Column:
    """The 0-based ``index``-th piece, or null past the end."""
    return F.try_element_at(pieces, F.lit(index + 1))


def parse_int32(text: Column) -> Column:
    """Integer text within 32-bit range, else null ('1.5', ' 3' are null)."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_int64(text: Column) -> Column:
    """Integer text within 64-bit range, else null."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Decimal text (sign, exponent, spaces, f/F/d/D suffix) or NaN/[+-]Infinity.

    Anything else (``nan``, ``inf``, ``abc``, hexadecimal) is null.
    """
    cleaned = F.regexp_replace(F.trim(text, F.lit(" \t\n\r\f\u000b")), "[fFdD]$", "")
    special = None
    for literal, value in SPECIAL_FLOATS.items():
        cond = text == F.lit(literal)
        special = F.when(cond, F.lit(value)) if special is None else special.when(cond, F.lit(value))
    return special.when(text.rlike(DECIMAL_PATTERN), cleaned.try_cast("double"))
