"""JSON payload reading with Spark's VARIANT type.

A payload is readable when it is exactly one JSON object.  The payload is
parsed once, as the first element of an array that ends with the payload's own
hash: ``try_parse_json`` refuses broken text, a byte-order mark and repeated
keys, but ignores what follows the array.  Text after the object either breaks
the array or closes it early, and then the hash is not its second element.
Field types are checked with ``schema_of_variant`` so that ``{"text": 5}`` is not mistaken for the string ``"5"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space before the opening brace of an object.
OBJECT_START_PATTERN = r"^[ \t\r\n]*\{"
# JSON white space after the closing brace of an object.
OBJECT_END_PATTERN = r"\}[ \t\r\n]*\z"


def _end_marker(payload: Column) -> Column:
    """Last element of the wrapping array: no payload holds its own hash but by chance."""
    return F.xxhash64(payload).cast("string")


def parse_wrapped(payload: Column) -> Column:
    """The payload parsed as the element before its hash in a JSON array (VARIANT)."""
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"'), _end_marker(payload), F.lit('"]')))


def object_of(wrapped: Column) -> Column:
    """The payload's object from ``parse_wrapped`` (VARIANT)."""
    return F.try_variant_get(wrapped, "$[0]", "variant")


def is_single_object(payload: Column, wrapped: Column) -> Column:
    """True when the payload is one JSON object and nothing else."""
    return F.coalesce(
        wrapped.isNotNull()
        & payload.rlike(OBJECT_START_PATTERN)
        & payload.rlike(OBJECT_END_PATTERN)
        & (F.try_variant_get(wrapped, "$[1]", "string") == _end_marker(payload)),
        F.lit(False))


def field(variant: Column, path: str) -> Column:
    """A field as VARIANT (SQL null when the path is absent)."""
    return F.try_variant_get(variant, path, "variant")


def type_of(value: Column) -> Column:
    """Variant type name: STRING, BIGINT, VOID (JSON null), ARRAY<...>, ...;
    null for an absent field."""
    return F.schema_of_variant(value)


def as_string(value: Column) -> Column:
    """The text of a VARIANT holding a JSON string, else null."""
    return F.when(type_of(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def string_field(variant: Column, path: str) -> Column:
    """The field's text when it is a JSON string, else null."""
    return as_string(field(variant, path))


def bigint_field(variant: Column, path: str) -> Column:
    """The field when it is a JSON integer, else null."""
    value = field(variant, path)
    return F.when(type_of(value).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                  F.try_variant_get(value, "$", "bigint"))


def top_level_keys(variant: Column) -> Column:
    """Top-level keys of an object in code-point order."""
    as_map = F.try_variant_get(variant, "$", "map<string,variant>")
    return F.array_sort(F.map_keys(as_map))


def string_items(variant: Column, array_path: str, item_path: str) -> Column:
    """String values of ``item_path`` in each element of the array at
    ``array_path``, in order; empty when the array is absent or not an array."""
    items = F.try_variant_get(variant, array_path, "array<variant>")
    values = F.transform(F.coalesce(items, F.array().cast("array<variant>")),
                         lambda x: F.try_variant_get(x, item_path, "variant"))
    strings = F.filter(values, lambda v: F.coalesce(type_of(v) == F.lit("STRING"), F.lit(False)))
    return F.transform(strings, lambda v: F.try_variant_get(v, "$", "string"))
