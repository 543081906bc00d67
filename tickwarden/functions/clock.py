"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its period."""
    return F.timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def in_date_range(timestamp_col: str, first_date: date, last_date: date) -> Column:
    """Return a filter for an inclusive UTC date range. Unlike a filter on `utc_date`, it supports predicate pushdown."""
    first_seconds, last_seconds = (
        (day - date(1970, 1, 1)).days * DAY for day in (first_date, last_date)
    )
    start = F.timestamp_seconds(F.lit(first_seconds))
    end = F.timestamp_seconds(F.lit(last_seconds + DAY))
    return (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end)


def minute_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries between two timestamps. For example, 00:00:59 to 00:06:01 crosses six."""
    return period_index(end, MINUTE) - period_index(start, MINUTE)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in seconds with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
