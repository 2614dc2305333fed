"""Time arithmetic on UTC timestamps stored without a time zone (TIMESTAMP_NTZ).

Spark's `date_trunc` and `timestamp_diff` convert these values through the session time zone, which shifts
them around daylight saving transitions. These expressions are independent of the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

LOOKBACK_DAYS = 30

DateRange = tuple[date, date]


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(UTC))


def lookback_start_date(as_of: datetime, days: int) -> date:
    """Return the inclusive start date of a lookback window. The window has no upper bound."""
    return as_utc(as_of).date() - days * DAY


def timestamp_literal(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    value = as_utc(value) if isinstance(value, datetime) else value
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def elapsed_units(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole units from `start` to `end`, truncated toward zero."""
    return F.call_function("div", end - start, F.lit(unit))


def time_bucket_index(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket that contains `timestamp`."""
    return elapsed_units(timestamp_literal(date.min), timestamp, bucket_size)


def time_bucket_start(index: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp of a bucket, given its index from `time_bucket_index`."""
    return timestamp_literal(date.min) + F.lit(bucket_size) * index


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time_bucket_start(time_bucket_index(timestamp, HOUR), HOUR)


def day_start(timestamp: Column) -> Column:
    """Truncate a timestamp to midnight."""
    return timestamp.cast("date").cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(timestamp.cast("date"), "month")


def in_date_range(day: Column, date_range: DateRange | None) -> Column:
    """Check whether `day` is within the inclusive `date_range`. Always true if the range is None."""
    return day.between(*date_range) if date_range else F.lit(True)
