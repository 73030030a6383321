"""UTC date and timestamp functions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Timestamp format of the labelled files, e.g. 2025-01-31 17:05:09 -0800.
_OFFSET_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss xx"
_OFFSET_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [+-]\d{4}\z"


def period_start(instant: Column, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length, epoch-aligned period."""
    epoch_seconds = unix_seconds(instant)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, period_seconds))


def utc_day(instant: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(instant: Column) -> Column:
    """Return the Monday that starts the timestamp's week in UTC."""
    day = utc_day(instant)
    return date_sub(day, weekday(day))


def parse_offset_time(text: Column) -> Column:
    """Parse a timestamp with a UTC offset, returning null if it is malformed or invalid."""
    parsed = try_to_timestamp(text, lit(_OFFSET_TIME_FORMAT))
    return when(text.rlike(_OFFSET_TIME_PATTERN), parsed)
