"""Timestamp parsing, formatting and UTC date arithmetic.

Spark's built-in date functions depend on the session time zone. These helpers use epoch offsets
and ``TIMESTAMP_NTZ`` instead, so a job returns the same results on every cluster.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time
from enum import StrEnum
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    rint,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400

_CLOCK_TIME_PATTERN = (
    r"\A(?:19[7-9]\d|2\d{3})-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
)
_MILLISECOND_TIME_PATTERN = r"\A-?\d{1,12}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


class Encoding(StrEnum):
    """Message timestamp encoding: UTC wall-clock time, or milliseconds elapsed since the start."""

    CLOCK = "clock"
    MILLIS = "millis"


def parse_clock(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC (years 1970 to 2999), returning null if invalid."""
    wall_clock = when(text.rlike(_CLOCK_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    return timestamp_seconds((wall_clock - expr(_EPOCH)).cast("bigint"))


def format_clock(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping fractional seconds."""
    return (expr(_EPOCH) + unix_seconds(time).cast("interval second")).cast("string")


def parse_millis(text: Column) -> Column:
    """Parse milliseconds (an optional minus sign and up to 12 digits), or return null."""
    return when(text.rlike(_MILLISECOND_TIME_PATTERN), text.cast("bigint"))


def elapsed_millis(seconds: Column) -> Column:
    """Convert elapsed seconds to whole milliseconds, truncating toward zero."""
    return (seconds * 1000).cast("bigint")


def add_elapsed(start: Column | str, seconds: Column) -> Column:
    """Add fractional seconds to ``start``, rounding to the nearest microsecond."""
    return timestamp_micros(unix_micros(start) + rint(seconds * 1e6).cast("bigint"))


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``time``."""
    return timestamp_micros(unix_micros(time) + lit(seconds).cast("bigint") * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def period_index(time: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``time``, with 0 at the epoch."""
    return floor(unix_seconds(time) / seconds)


def period_start(time: Column | str, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period of the given length."""
    return timestamp_seconds(period_index(time, seconds) * seconds)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def on_utc_dates(timestamp_col: str, days: Iterable[date]) -> Column:
    """Match timestamps on the given UTC dates, using range predicates to allow file skipping."""
    day_ranges = (
        [datetime.combine(day, bound, UTC) for bound in (time.min, time.max)]
        for day in days
    )
    return reduce(
        or_, (col(timestamp_col).between(*bounds) for bounds in day_ranges), lit(False)
    )
