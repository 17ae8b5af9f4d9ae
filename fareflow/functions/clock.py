"""Date and time arithmetic on ``timestamp_ntz`` columns.

Tap timestamps are local wall-clock times. Spark's ``unix_timestamp``, ``date_trunc`` and
``timestampdiff`` would apply the session time zone and its daylight saving rules, so this module
uses timestamp subtraction instead.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, trunc, weekday


def timestamp_ntz_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal from a ``datetime``, or from a ``date`` at midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def service_date(timestamp: Column) -> Column:
    """Return a tap's calendar date, with no time zone conversion or night-service cut-off."""
    return timestamp.cast("date")


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def is_weekend(day: Column) -> Column:
    """Return true for Saturday and Sunday."""
    return weekday(day) >= 5


def exact_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded towards negative infinity."""
    return floor(exact_seconds_between(start, end)).cast("long")


def time_slot(timestamp: Column, duration: timedelta) -> Column:
    """Return the fixed-width bucket index of ``timestamp``, from midnight on ``date.min``."""
    return floor(
        (timestamp - timestamp_ntz_literal(date.min)).cast("long")
        / duration.total_seconds()
    )
