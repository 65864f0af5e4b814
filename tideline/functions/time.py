"""Event-time helpers: epoch-aligned windows, zone conversion, attribute times.

Windows are half-open ``[start, start + size)`` and aligned to
1970-01-01 00:00:00 UTC, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time with optional fraction and a mandatory zone (Z or +hh:mm).
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Epoch milliseconds: optional minus and decimal digits.
EPOCH_MILLIS_PATTERN = r"^-?[0-9]+\z"
# Milliseconds between 0001-01-01 and 9999-12-31 23:59:59.999 UTC, the range
# a Spark timestamp holds.
MIN_EPOCH_MILLIS = -62135596800000
MAX_EPOCH_MILLIS = 253402300799999
# yyyy-MM-dd HH:mm:ss with no zone.
LOCAL_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def interval(seconds: int) -> str:
    return f"{int(seconds)} seconds"


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    return F.window(ts, interval(seconds)).start


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def wall_time(ts: Column, zone: str) -> Column:
    """The wall-clock time of instant ``ts`` in ``zone`` as TIMESTAMP_NTZ.

    Counted from the instant itself: the session's own wall time would be
    ambiguous in the hour that its clocks go back.
    """
    seconds = (F.unix_micros(ts) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def parse_epoch_or_iso(text: Column) -> Column:
    """Instant from epoch-millisecond text or ISO 8601 text with a zone.

    Null for anything else: fractions of milliseconds, out-of-range months
    or days, missing zones, empty text.
    """
    millis = F.when(text.rlike(EPOCH_MILLIS_PATTERN), text.try_cast("bigint"))
    in_range = millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    from_millis = F.when(in_range, F.timestamp_millis(millis))
    from_iso = F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))
    return F.coalesce(from_millis, from_iso)


def parse_local_datetime_utc(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant; null if invalid."""
    return F.when(
        text.rlike(LOCAL_DATETIME_PATTERN),
        F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )
