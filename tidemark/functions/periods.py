"""UTC day and week buckets, computed from the epoch to be independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Periods are anchored at midnight on a Monday, which aligns both weeks and days.
FIRST_MONDAY = datetime(1970, 1, 5, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_utc(dt: datetime) -> datetime:
    """Convert a timezone-aware datetime to UTC, so that arithmetic is unaffected by DST."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return dt.astimezone(UTC)


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def shift_timestamp(
    timestamp: Column, interval: timedelta, num_intervals: Column | int = 1
) -> Column:
    """Shift ``timestamp`` by ``num_intervals * interval`` of elapsed time."""
    interval_micros = F.lit(to_micros(interval)).cast("bigint")
    return F.timestamp_micros(
        F.unix_micros(timestamp) + interval_micros * num_intervals
    )


def period_start(timestamp: Column, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its UTC period of the given length."""
    epoch_micros = F.unix_micros(timestamp)
    offset_micros = F.pmod(
        epoch_micros - to_micros(FIRST_MONDAY - EPOCH), F.lit(to_micros(period))
    )
    return F.timestamp_micros(epoch_micros - offset_micros)


def day_bucket(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC day."""
    return period_start(timestamp, DAY)


def week_bucket(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its week (Monday 00:00 UTC)."""
    return period_start(timestamp, WEEK)


def utc_date(timestamp: Column) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    epoch_days = quotient(F.unix_micros(day_bucket(timestamp)), to_micros(DAY))
    return F.date_from_unix_date(epoch_days.cast("int"))


def days_between(start: Column, end: Column) -> Column:
    """Return the number of full days between two day or week buckets."""
    return quotient(F.unix_micros(end) - F.unix_micros(start), to_micros(DAY)).cast(
        "int"
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
