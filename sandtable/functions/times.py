"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from sandtable.functions.columns import ColumnOrName, to_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
HOUR_MS = 3_600_000
DIS_TICKS_PER_HOUR = 2_147_483_647

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a timedelta to microseconds, or a datetime to microseconds since the epoch."""
    duration = value if isinstance(value, timedelta) else as_utc(value) - _EPOCH
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return F.timestamp_micros(F.lit(to_micros(dt)))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned ``interval``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_micros(interval))))


def floor_to_minute(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the minute, the usual bucket for order-dependent processing."""
    return floor_time(timestamp, timedelta(minutes=1))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_day(timestamp: ColumnOrName) -> Column:
    """Return whole UTC days since the epoch, the partition key of time-partitioned tables."""
    return floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(timestamp))


def format_utc(timestamp: ColumnOrName, pattern: str) -> Column:
    """Format a timestamp like ``date_format``, but always in UTC."""
    options = {"timestampFormat": pattern, "timeZone": "UTC"}
    return F.when(
        to_column(timestamp).isNotNull(), F.to_csv(F.struct(timestamp), options)
    )


def format_iso(timestamp: ColumnOrName) -> Column:
    """Format as ISO 8601, truncated to milliseconds, e.g. ``2026-03-02T08:05:09.120Z``."""
    return format_utc(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def millis_past_hour(timestamp: ColumnOrName) -> Column:
    """Return whole milliseconds since the start of the hour."""
    return F.pmod(F.unix_millis(timestamp), F.lit(HOUR_MS))


def dis_timestamp_to_millis(dis_timestamp: ColumnOrName) -> Column:
    """Convert a DIS header timestamp to milliseconds past the hour, or null if out of range."""
    ticks = to_column(dis_timestamp).cast("bigint")
    millis = F.call_function("div", ticks * HOUR_MS, F.lit(DIS_TICKS_PER_HOUR))
    return F.when(ticks <= DIS_TICKS_PER_HOUR, millis.cast("int"))


def to_dis_timestamp(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to the DIS header timestamp a sender would write at that time."""
    return floor_div(millis_past_hour(timestamp) * DIS_TICKS_PER_HOUR, HOUR_MS)


def clock_difference(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the shortest signed ``end - start`` for millisecond clocks that wrap every hour.

    The result ranges from -30 minutes (inclusive) to +30 minutes (exclusive).
    """
    half_hour_ms = HOUR_MS // 2
    return (
        F.pmod(
            to_column(end).cast("bigint") - to_column(start) + half_hour_ms,
            F.lit(HOUR_MS),
        )
        - half_hour_ms
    )
