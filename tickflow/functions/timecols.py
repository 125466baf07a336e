"""Time helpers: epoch-aligned tumbling windows and whole-unit differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000

# ISO-8601 date-time with an explicit zone (Z or a numeric offset).
ISO_WITH_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"

# Range of TimestampType in epoch seconds (0001-01-01 to 9999-12-31).
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def window_start(ts: Column, size_seconds: int) -> Column:
    """ts cut down to a multiple of size_seconds since 1970-01-01 UTC."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_seconds * MICROS)))


def window_end(start: Column, size_seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(size_seconds * MICROS))


def millis_between(later: Column, earlier: Column) -> Column:
    """later - earlier in whole milliseconds (truncated toward zero)."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return (F.when(diff >= 0, F.floor(diff / F.lit(1000))).otherwise(-F.floor(-diff / F.lit(1000)))).cast("bigint")


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS))


def second_bucket(ts: Column) -> Column:
    """ts cut down to a whole second since 1970-01-01 UTC."""
    return window_start(ts, 1)


def iso_with_zone_to_ts(text: Column) -> Column:
    """Parse ISO-8601 text that names its zone; null for anything else."""
    return F.when(text.rlike(ISO_WITH_ZONE), text.try_cast("timestamp"))
