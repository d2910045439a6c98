"""Timestamp parsing and bucketing. Warehouse dates are always in UTC, regardless of the session time zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    size,
    timestamp_add,
    trim,
    trunc,
    unix_seconds,
    when,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_time(text: Column | str) -> Column:
    """Parse a `yyyy-MM-dd` date, optionally followed by a time and then a UTC offset; null if invalid.

    A plain cast would also accept `2025`, `2025-3` and `10:30`, and interpret them in the session time zone.
    """
    text = trim(text)
    text_with_timezone = (
        when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text)
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return text_with_timezone.try_cast("timestamp")


def format_time(time: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, truncating fractional seconds."""
    epoch = expr("timestamp_ntz'1970-01-01 00:00:00'")
    return timestamp_add("second", unix_seconds(time), epoch).cast("string")


def time_bucket(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of length `bucket_seconds` that contains `time`."""
    return floor(unix_seconds(time) / bucket_seconds)


def lower_bound_index(boundaries: Sequence[datetime], time: Column) -> Column:
    """Return the zero-based index of the first boundary at or after `time`, or `len(boundaries)` if there is none.

    `boundaries` must be sorted in ascending order.
    """
    return size(
        F.filter(
            lit(list(boundaries)).cast("array<timestamp>"),
            lambda boundary: boundary < time,
        )
    )


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(time_bucket(time, SECONDS_PER_DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(time), "month")
