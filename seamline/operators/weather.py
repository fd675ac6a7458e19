"""Weather API request planning, response deduplication, and imputation of missing days."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.cluster.session import get_num_shuffle_partitions
from seamline.functions.dates import Day, age_in_days, within_last_days
from seamline.functions.parsing import finite_or_null
from seamline.functions.weather import (
    seasonal_rain,
    seasonal_temperature,
    weather_label,
)
from seamline.operators.ordering import newest_per_key

# Days of history available from the weather API.
MAX_LOOKBACK_DAYS = 92

MEASURE_COLUMNS = ("temperature_mean", "precipitation_sum")
SITE_DAY_KEY = ("location", "date")


class Site(NamedTuple):
    """A location to query in the weather API."""

    location: str
    latitude: float
    longitude: float
    timezone: str


# Site whose weather is used for all mines. Its timezone is also the fallback for sites without one.
DEFAULT_SITE = Site("default", 2.0167, 117.3, "Asia/Jakarta")


def nullify_non_finite_weather(
    weather: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the keys, date and both measures, replacing non-finite values with null."""
    return weather.select(
        *keys, "date", *(finite_or_null(name).alias(name) for name in MEASURE_COLUMNS)
    )


def get_observed_rainfall(weather: DataFrame) -> DataFrame:
    """Return ``date`` and unrounded ``rainfall_mm`` for dates with a rainfall measurement."""
    rainfall_df = weather.select(
        "date", finite_or_null("precipitation_sum").alias("rainfall_mm")
    )
    return rainfall_df.filter(F.col("rainfall_mm").isNotNull())


def join_weather(
    daily_df: DataFrame, weather: DataFrame, keys: Sequence[str] = (), how: str = "left"
) -> DataFrame:
    """Join weather on ``keys`` and date. Without ``keys`` it has one row per date, small enough to broadcast."""
    return daily_df.join(
        weather if keys else F.broadcast(weather), [*keys, "date"], how
    )


def fill_weather_gaps(
    daily_df: DataFrame, observations: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add both measures and ``weather_source``: ``observed``, or ``imputed`` from seasonal values.

    Only days missing from ``observations`` are imputed. Observed days keep their values, including nulls.
    """
    observed_df = nullify_non_finite_weather(observations, keys).withColumn(
        "weather_source", F.lit("observed")
    )
    is_missing = F.col("weather_source").isNull()
    seasonal_defaults = {
        "temperature_mean": seasonal_temperature(),
        "precipitation_sum": seasonal_rain(),
    }
    filled_cols = {
        name: F.when(is_missing, value).otherwise(F.col(name))
        for name, value in seasonal_defaults.items()
    }
    source = F.coalesce("weather_source", F.lit("imputed"))
    return join_weather(daily_df, observed_df, keys).withColumns(
        {**filled_cols, "weather_source": source}
    )


def round_weather(daily_df: DataFrame) -> DataFrame:
    """Round both measures to one decimal place, with ties rounded away from zero."""
    return daily_df.withColumns({name: F.round(name, 1) for name in MEASURE_COLUMNS})


def label_and_round_weather(daily_df: DataFrame) -> DataFrame:
    """Add ``weather_impact`` before rounding, so 10.04 mm rounds to 10.0 but is still labelled heavy rain."""
    return round_weather(
        daily_df.withColumn("weather_impact", weather_label(F.col("precipitation_sum")))
    )


def is_complete() -> Column:
    """Return a predicate that is true when both measures are non-null."""
    return (
        F.col("temperature_mean").isNotNull() & F.col("precipitation_sum").isNotNull()
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched row per location and date, breaking ties by highest ``response_id``."""
    return newest_per_key(responses, SITE_DAY_KEY, ("fetched_at", "response_id"))


def get_latest_observations(responses: DataFrame) -> DataFrame:
    """Return the latest complete row per location and date, ignoring any newer incomplete responses."""
    return get_latest_responses(responses.filter(is_complete()))


def get_production_site_days(logs: DataFrame, mines: DataFrame) -> DataFrame:
    """Return the distinct locations and dates that have a log. A mine listed at two locations counts for both."""
    mine_days_df = logs.select("mine_id", "date").distinct()
    locations_df = mines.select("mine_id", "location").distinct()
    return mine_days_df.join(locations_df, "mine_id").select(*SITE_DAY_KEY).distinct()


def build_weather_requests(
    required_df: DataFrame, existing_df: DataFrame, sites: DataFrame, as_of: Day
) -> DataFrame:
    """Build one request per site that is missing weather within the API's lookback window.

    ``required_df`` and ``existing_df`` hold distinct locations and dates. Each request goes back to the
    site's earliest missing date. Sites without finite coordinates are skipped.
    """
    is_in_lookback = within_last_days(F.col("date"), as_of, MAX_LOOKBACK_DAYS)
    missing_df = required_df.filter(is_in_lookback).join(
        existing_df.filter(is_in_lookback), list(SITE_DAY_KEY), "left_anti"
    )
    gaps_df = missing_df.groupBy("location").agg(
        F.count("*").alias("missing_days"), F.min("date").alias("oldest")
    )
    valid_sites_df = sites.filter(
        finite_or_null("latitude").isNotNull() & finite_or_null("longitude").isNotNull()
    )
    return valid_sites_df.join(gaps_df, "location").select(
        "location",
        "latitude",
        "longitude",
        F.coalesce("timezone", F.lit(DEFAULT_SITE.timezone)).alias("timezone"),
        "missing_days",
        F.least(
            age_in_days(F.col("oldest"), as_of) + 1, F.lit(MAX_LOOKBACK_DAYS)
        ).alias("past_days"),
        F.lit(0).alias("forecast_days"),
    )


def build_site_weather(
    sites: DataFrame, dates: DataFrame, responses: DataFrame, as_of: Day
) -> DataFrame:
    """Build labelled, rounded weather for every site and date.

    Within the API's lookback window, the latest response is used: the day is ``observed`` if it is complete
    and ``rejected``, with null measures, otherwise. All other days are ``imputed``.
    """
    # Collect the distinct dates into one array, bounded by the date range, and explode it per site.
    # Repartition the sites first for parallelism, since a small input file explodes into many rows.
    date_array = dates.agg(F.collect_set("date")).scalar()
    repartitioned_df = sites.repartition(
        get_num_shuffle_partitions(sites.sparkSession), "location"
    )
    site_days_df = repartitioned_df.withColumn("dates", date_array).select(
        "location", F.explode("dates").alias("date")
    )
    recent_df = responses.filter(
        within_last_days(F.col("date"), as_of, MAX_LOOKBACK_DAYS)
    )
    filled_df = fill_weather_gaps(
        site_days_df, get_latest_responses(recent_df), ["location"]
    )
    validated_cols = {
        name: F.when(is_complete(), F.col(name)) for name in MEASURE_COLUMNS
    }
    source = F.when(is_complete(), F.col("weather_source")).otherwise("rejected")
    return label_and_round_weather(
        filled_df.withColumns({**validated_cols, "weather_source": source})
    ).select(*SITE_DAY_KEY, *MEASURE_COLUMNS, "weather_impact", "weather_source")


def compute_rain_revisions(
    first_reports: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compare the earliest rainfall value in ``first_reports`` with the final observation, per location and date.

    ``label_changed`` marks days where a refresh would change the label of metrics built from the first value.
    """
    reported_df = first_reports.filter(F.col("precipitation_sum").isNotNull())
    first_df = reported_df.groupBy(*SITE_DAY_KEY).agg(
        F.min_by("precipitation_sum", F.struct("fetched_at", "response_id")).alias(
            "first_rain_mm"
        )
    )
    final_df = observations.select(
        *SITE_DAY_KEY, F.col("precipitation_sum").alias("final_rain_mm")
    )
    first_rain = F.col("first_rain_mm")
    final_rain = F.col("final_rain_mm")
    return first_df.join(final_df, list(SITE_DAY_KEY)).withColumns(
        {
            "revision_mm": final_rain - first_rain,
            "label_changed": weather_label(first_rain) != weather_label(final_rain),
        }
    )
