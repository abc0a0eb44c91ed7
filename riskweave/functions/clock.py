"""Time helpers based on epoch microseconds. Feed timestamps are naive UTC, so the session time zone has no effect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, timestamp_add

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "timestamp_ntz'1970-01-01'"


def to_micros(col_name: str) -> Column:
    """Convert a ``timestamp_ntz`` column to epoch microseconds."""
    return expr(f"(`{col_name}` - {_EPOCH}) div interval 1 microsecond")


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def floor_to_interval(micros: Column, interval_micros: int) -> Column:
    """Round epoch microseconds down to a multiple of the interval."""
    return micros - pmod(micros, lit(interval_micros))


def ceil_to_interval(micros: Column, interval_micros: int) -> Column:
    """Round epoch microseconds up to a multiple of the interval."""
    return micros + pmod(-micros, lit(interval_micros))


def micros_to_interval(micros: int) -> Column:
    """Convert a duration in microseconds to an interval that can be added to a timestamp."""
    return expr(f"interval {micros} microseconds")
