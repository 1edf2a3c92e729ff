"""Date, timestamp and interval helpers. Timestamps are truncated in UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_add,
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    split,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from ordermill.functions.numbers import floor_div

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# PostgreSQL's interval output format, with a space after every part: "1 year 2 mons -3 days 04:05:06 ".
_INTERVAL_PATTERN = r"\A(?:(-?\d{1,3}) years? )?(?:(-?\d{1,3}) mons? )?(?:(-?\d{1,3}) days? )?(?:(\d\d):(\d\d):(\d\d) )?\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_micros(instant), MICROS_PER_DAY).cast("int")
    )


def utc_instant(day: Column, micros_after_midnight: Column) -> Column:
    """Build a timestamp from a date and an offset in microseconds from midnight UTC."""
    return timestamp_micros(
        unix_date(day).cast("long") * MICROS_PER_DAY + micros_after_midnight
    )


def order_month() -> Column:
    """Truncate the order date to its month. Group by this first, so that only aggregated rows need formatting."""
    return trunc("order_date", "month")


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def add_interval(instant: Column | str, interval: Column | str) -> Column:
    """Add an interval string, such as ``2 mons 3 days``, to a timestamp. Return null if it cannot be parsed.

    Years and months are added first, clamping to the last day of the month, followed by days and time.
    """
    padded = concat(interval, lit(" "))
    parts = when(
        padded.rlike(_INTERVAL_PATTERN),
        split(regexp_replace(padded, _INTERVAL_PATTERN, "$1,$2,$3,$4,$5,$6"), ","),
    )
    years, months, days, hours, minutes, seconds = (
        when(parts[index] == "", 0).otherwise(parts[index].cast("int"))
        for index in range(6)
    )
    target_date = date_add(add_months(utc_day(instant), years * 12 + months), days)
    offset_micros = (hours * 3600 + minutes * 60 + seconds).cast(
        "long"
    ) * MICROS_PER_SECOND
    return utc_instant(
        target_date, pmod(unix_micros(instant), lit(MICROS_PER_DAY)) + offset_micros
    )
