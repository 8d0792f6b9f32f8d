"""Timestamp parsing, formatting, bucketing and evaluation grids, in UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATETIME_SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)

_LOCAL_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional ``T``, fractional seconds and offset. Return null if invalid.

    A plain cast would also accept partial values such as ``2025`` and interpret them in the session time zone.
    """
    with_zone = F.when(
        text.rlike(_LOCAL_TIME_PATTERN + r"\z"), F.concat(text, F.lit("Z"))
    )
    return with_zone.when(
        text.rlike(_LOCAL_TIME_PATTERN + r"(Z|[+-]\d\d:\d\d)\z"), text
    ).try_cast("timestamp")


def format_time(timestamp: Column, pattern: str = ISO_MICROS_FORMAT) -> Column:
    """Format a timestamp in UTC. Timestamps without a time zone are formatted without conversion."""
    # Unlike date_format, to_csv accepts an explicit time zone.
    options = {
        "timeZone": "UTC",
        "timestampFormat": pattern,
        "timestampNTZFormat": pattern,
    }
    return F.when(timestamp.isNotNull(), F.to_csv(F.struct(timestamp), options))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, the resolution of Spark timestamps."""
    return duration // MICROSECOND


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, avoiding Python's local time zone conversion."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))


def shift(timestamp: Column, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def floor_time(timestamp: Column, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step`` since the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(step)))
    )


def ceil_time(timestamp: Column, step: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``step`` since the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros + F.pmod(-epoch_micros, F.lit(to_micros(step)))
    )


def time_steps_micros(start: Column, stop: Column, step: timedelta) -> Column:
    """Return the multiples of ``step`` in ``[start, stop)`` as epoch microseconds, or null if there are none."""
    first = F.unix_micros(ceil_time(start, step))
    last = F.unix_micros(stop) - 1
    return F.when(
        first <= last, F.sequence(first, last, F.lit(to_micros(step)).cast("long"))
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (F.unix_seconds(floor_time(timestamp, DAY)) / DAY.total_seconds()).cast("int")
    )


def utc_week(timestamp: Column) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")
