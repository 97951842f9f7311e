"""Date and time arithmetic in UTC, independent of the session and system time zones."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    get,
    isnull,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Count the whole periods between the Unix epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / period.total_seconds())


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return timestamp_seconds(
        period_number(timestamp, period) * int(period.total_seconds())
    )


def add_elapsed_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Add elapsed time. Adding an interval instead would follow local daylight-saving rules."""
    return timestamp_micros(
        unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a `TIMESTAMP_NTZ` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def week_start(date: Column | str) -> Column:
    """Return the Monday of the week containing a date."""
    return date_sub(date, weekday(date))


def weekday_name(date: Column | str) -> Column:
    """Return the English weekday name of a date, such as 'Monday'."""
    names = "array('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')"
    return get(expr(names), weekday(date))


def date_partition_filter(column: str, epoch_days: Sequence[int | None]) -> Column:
    """Build a partition filter from days since the Unix epoch. None matches null dates."""
    condition = unix_date(column).isin([day for day in epoch_days if day is not None])
    return condition | isnull(column) if None in epoch_days else condition
