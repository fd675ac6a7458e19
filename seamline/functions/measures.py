"""Shared column expressions for production and equipment metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from seamline.functions.parsing import finite_or_null

# Inclusive valid ranges for coal grade and utilization percentage.
GRADE_RANGE = (0.0, 10.0)
UTILIZATION_RANGE = (0.0, 100.0)

# Fallback fuel per 1,000 tons, used by the full refresh when it cannot be measured.
DEFAULT_FUEL_EFFICIENCY = 2.5


def is_positive(col_name: str) -> Column:
    """Check whether a column is finite and positive, using comparisons that support predicate pushdown."""
    return (F.col(col_name) > 0) & (F.col(col_name) < math.inf)


def clamp_non_negative(col_name: str) -> Column:
    """Replace negative, null and non-finite values with 0."""
    return F.greatest(finite_or_null(col_name), F.lit(0.0))


def is_active(status_col: str = "status") -> Column:
    """Check whether a reading's status is exactly ``active``. Never returns null."""
    return F.col(status_col).eqNullSafe("active")


def active_indicator(status_col: str = "status") -> Column:
    """Return 1 for an active reading and 0 otherwise, so null statuses count in a percentage's denominator."""
    return is_active(status_col).cast("int")


def has_alert() -> Column:
    """Check whether a reading has a maintenance alert. Never returns null."""
    return F.col("maintenance_alert").eqNullSafe(True)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if ``denominator`` is zero or null."""
    return F.try_divide(100.0 * numerator, denominator)


def fuel_per_ton(fuel: Column, tons: Column) -> Column:
    """Compute range refresh fuel efficiency: 0 unless ``tons`` is positive, in which case null fuel gives null."""
    return F.when(tons > 0, fuel / tons).otherwise(0.0)


def fuel_per_kiloton(
    fuel: Column, tons: Column, default: float = DEFAULT_FUEL_EFFICIENCY
) -> Column:
    """Compute full refresh fuel efficiency, using ``default`` unless both ``fuel`` and ``tons`` are positive."""
    return F.when((tons > 0) & (fuel > 0), 1000 * fuel / tons).otherwise(default)


def mine_label(name: Column, code: Column) -> Column:
    """Format a label as ``name (code)``, or return null if either is null."""
    return F.concat(name, F.lit(" ("), code, F.lit(")"))
