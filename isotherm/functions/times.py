"""Calendar keys and arithmetic for ``timestamp_ntz`` values in UTC.

Built-ins such as ``date_trunc`` and ``unix_micros`` convert a ``timestamp_ntz`` through the session
time zone, which shifts timestamps in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions.numbers import floor_div

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal."""
    return F.expr(_MICROSECOND) * to_micros(duration)


def time_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def to_utc(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(F.unix_micros(timestamp))


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor_div(epoch_micros(timestamp), to_micros(width))


def time_bucket_start(timestamp: Column, width: timedelta) -> Column:
    """Return the start of the fixed-width bucket that contains a timestamp."""
    return from_epoch_micros(time_bucket_index(timestamp, width) * to_micros(width))


def day_of(timestamp: Column) -> Column:
    """Return the date part of a timestamp."""
    return timestamp.cast("date")


def month_of(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month, a 4-byte key that is cheap to sort and shuffle."""
    return F.trunc(day_of(timestamp), "month")


def month_label(month: Column | str = "month") -> Column:
    """Format a month key as ``yyyy-MM``, aliased to ``year_month``."""
    return F.date_format(month, "yyyy-MM").alias("year_month")


def year_month_columns(month: Column | str = "month") -> tuple[Column, Column]:
    """Return the ``year`` and ``year_month`` output columns for a month key."""
    return F.year(month).alias("year"), month_label(month)


def count_calendar_months(month_of_year: Column) -> Column:
    """Count distinct months (1 to 12) with a bitmask, avoiding the extra shuffle of a distinct count."""
    return F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), month_of_year)))
