"""Rainfall labels and seasonal fallback values for missing weather observations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daily rainfall above this threshold is classified as heavy.
HEAVY_RAIN_MM = 10.0

# Season profiles: (base temperature in Celsius, rain probability, maximum rainfall in mm).
WET_MONTHS = (12, 1, 2)
WET_SEASON = (26.0, 0.7, 25.0)
DRY_MONTHS = (6, 7, 8)
DRY_SEASON = (27.0, 0.2, 8.0)
TRANSITION_SEASON_PROFILE = (26.5, 0.4, 15.0)


def _rain_class(rainfall: Column, heavy: str, light: str, dry: str) -> Column:
    return (
        F.when(rainfall > HEAVY_RAIN_MM, heavy)
        .when(rainfall > 0, light)
        .when(rainfall.isNotNull(), dry)
    )


def weather_label(rainfall: Column) -> Column:
    """Classify unrounded rainfall for the full refresh. Null input returns null."""
    return _rain_class(rainfall, "Heavy Rain", "Light Rain", "Clear")


def rain_label(rainfall: Column) -> Column:
    """Classify rounded rainfall for the range refresh. Null input returns null."""
    return _rain_class(rainfall, "High Rain", "Low Rain", "No Rain")


def season_profile(date_col: str = "date") -> Column:
    """Return each date's season profile as a struct of ``base_temperature``, ``rain_chance`` and ``most_rain``."""
    format_profile = (
        "struct({}D AS base_temperature, {}D AS rain_chance, {}D AS most_rain)".format
    )
    return F.expr(
        f"CASE WHEN month({date_col}) IN {WET_MONTHS} THEN {format_profile(*WET_SEASON)} "
        f"WHEN month({date_col}) IN {DRY_MONTHS} THEN {format_profile(*DRY_SEASON)} "
        f"ELSE {format_profile(*TRANSITION_SEASON_PROFILE)} END"
    )


def _deterministic_uniform(date_col: str, seed: int) -> Column:
    """Hash the date and seed to a pseudorandom value in [0, 1) that is stable across reruns and retries."""
    return F.expr(
        f"double(conv(left(md5(string({date_col}) || ':{seed}'), 8), 16, 10)) / pow(2, 32)"
    )


def seasonal_temperature(date_col: str = "date") -> Column:
    """Generate a deterministic temperature from 2 degrees Celsius below to 3 above the seasonal base."""
    return (
        season_profile(date_col)["base_temperature"]
        - 2
        + 5 * _deterministic_uniform(date_col, 1)
    )


def seasonal_rain(date_col: str = "date") -> Column:
    """Generate deterministic rainfall from the season's rain probability and maximum rainfall."""
    season = season_profile(date_col)
    is_rainy = _deterministic_uniform(date_col, 2) < season["rain_chance"]
    return F.when(
        is_rainy, season["most_rain"] * _deterministic_uniform(date_col, 3)
    ).otherwise(0.0)
