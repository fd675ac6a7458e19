"""Strict parsers for raw values. Invalid input returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a plain decimal such as ``-12.5``, rejecting exponents, plus signs and surrounding whitespace."""
    return F.when(matches(text, NUMBER_PATTERN), text.try_cast("double"))


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return F.when(matches(text, _DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD HH:MM:SS`` string as ``timestamp_ntz``, also accepting a ``T`` separator."""
    return F.when(
        matches(text, f"{_DATE_PATTERN}[ T]{_TIME_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )


def parse_flag(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case. Unlike a cast, this returns null for ``1`` and ``yes``."""
    return F.when(matches(text, "(?i)true"), True).when(
        matches(text, "(?i)false"), False
    )


def parse_shift(text: Column) -> Column:
    """Normalize a shift to ``Day`` or ``Night``, ignoring case and surrounding spaces."""
    return F.when(matches(text, "(?i) *day *"), "Day").when(
        matches(text, "(?i) *night *"), "Night"
    )
