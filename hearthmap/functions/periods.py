"""Timestamp truncation and arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, timestamp_micros, unix_micros

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# The Unix epoch was a Thursday, so the first Monday is four days later.
FIRST_MONDAY_MICROS = 4 * DAY


def period_start(
    moment: Column | str, period_micros: int, origin_micros: int = 0
) -> Column:
    """Truncate a timestamp to the start of its fixed-length period, with periods aligned to ``origin_micros``."""
    epoch_micros = unix_micros(moment)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros - origin_micros, lit(period_micros))
    )


def week_start(moment: Column | str) -> Column:
    """Truncate a timestamp to Monday 00:00 UTC of its week."""
    return period_start(moment, WEEK, FIRST_MONDAY_MICROS)


def add_micros(moment: Column | str, micros: Column | int) -> Column:
    """Add microseconds to a timestamp, ignoring daylight saving time."""
    return timestamp_micros(unix_micros(moment) + micros)
