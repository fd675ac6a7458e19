"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

Day = dt.date | str


def date_literal(value: Day) -> Column:
    """Build a date literal from a ``date`` or ISO string. Malformed input raises before any job starts."""
    return F.lit(dt.date.fromisoformat(str(value)).isoformat()).cast("date")


def calendar_date(timestamp_col: str = "timestamp") -> Column:
    """Cast a timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def month_start(col_name: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(calendar_date(col_name), "month")


def midnight(date: Column) -> Column:
    """Return the start of the day as a ``timestamp_ntz``."""
    return date.cast("timestamp_ntz")


def age_in_days(date: Column, as_of: Day) -> Column:
    """Return the number of days from ``date`` to ``as_of``, negative if ``date`` is later."""
    return F.datediff(date_literal(as_of), date)


def within_last_days(date: Column, as_of: Day, days: int) -> Column:
    """Check whether ``date`` is 0 to ``days`` days old, using a range that supports predicate pushdown."""
    return date.between(F.date_sub(date_literal(as_of), days), date_literal(as_of))


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(18, 6)").cast("double")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two ``timestamp_ntz`` values.

    Avoids ``timestamp_diff``, which uses the session time zone and is off by an hour across DST transitions.
    """
    return interval_to_seconds(end - start)


def timestamp_ntz_literal(value: dt.datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Any time zone on ``value`` is dropped, not converted."""
    return F.lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
