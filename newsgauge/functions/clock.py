"""UTC date and time helpers. They use epoch time and are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

HOUR = 3600
DAY = 24 * HOUR

# The first second of the year 10000. Larger values indicate a timestamp in the wrong unit.
MAX_EPOCH_SECONDS = 253_402_300_800

# Year-month-day hour:minute:second, with optional zero padding.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:[0-5]?\d\z"


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a whole-second timestamp, or null outside the years 1970 to 9999."""
    in_range = (seconds >= 0) & (seconds < MAX_EPOCH_SECONDS)
    return when(in_range, timestamp_seconds(floor(seconds)))


def parse_utc(text: Column) -> Column:
    """Parse a UTC timestamp such as ``2025-10-13 9:05:00``; return null for invalid input."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def period_number(time: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` between the epoch and ``time``."""
    return floor(unix_seconds(time) / seconds)


def utc_hour(time: Column | str) -> Column:
    """Truncate ``time`` to the start of its UTC hour."""
    return timestamp_seconds(period_number(time, HOUR) * HOUR)


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def start_of_week(date: Column | str) -> Column:
    return date_sub(date, weekday(date))


def utc_week(time: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``time``."""
    return start_of_week(utc_date(time))


def start_of_day(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC on ``date``."""
    return timestamp_seconds(unix_date(date).cast("long") * DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)
