"""UTC date and time arithmetic based on epoch offsets, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    substring_index,
    timestamp_millis,
    trunc,
    unix_micros,
    when,
)

from ebbwatch.functions.numbers import floor_divide

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MIN_EPOCH_MILLIS = (datetime.min.replace(tzinfo=UTC) - EPOCH) // timedelta(
    milliseconds=1
)
_MAX_EPOCH_MILLIS = (datetime.max.replace(tzinfo=UTC) - EPOCH) // timedelta(
    milliseconds=1
)


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def utc_midnight(day: date) -> datetime:
    """Return 00:00 UTC on ``day``."""
    return datetime.combine(day, time(), UTC)


def epoch_millis(moment: datetime) -> int:
    """Convert ``moment`` to whole milliseconds since the epoch."""
    return (as_utc(moment) - EPOCH) // timedelta(milliseconds=1)


def instant(moment: datetime | None) -> Column:
    """Create a timestamp literal."""
    return lit(moment and as_utc(moment)).cast("timestamp")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    return when(
        millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), timestamp_millis(millis)
    )


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since the epoch."""
    return floor_divide(unix_micros(timestamp), HOUR_MICROS)


def epoch_day(timestamp: Column) -> Column:
    """Return the number of whole days since the epoch."""
    return floor_divide(unix_micros(timestamp), DAY_MICROS).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(epoch_day(timestamp))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(epoch_hour(timestamp), lit(24))


def utc_week(timestamp: Column) -> Column:
    """Return the start date (Monday) of the UTC week."""
    return trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month as a string, such as '2025-07'."""
    return substring_index(utc_date(timestamp).cast("string"), "-", 2)


def full_days_between(start: Column, end: Column) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, rounding down. ``datediff`` would count date boundaries."""
    return floor_divide(unix_micros(end) - unix_micros(start), DAY_MICROS)


def minutes(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional minutes."""
    return (unix_micros(end) - unix_micros(start)) / MINUTE_MICROS
