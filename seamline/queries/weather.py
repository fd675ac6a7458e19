"""Weather queries: API request planning, response parsing, and observed or imputed daily weather."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.functions.dates import Day, calendar_date, date_literal
from seamline.functions.parsing import finite_or_null
from seamline.operators import weather
from seamline.operators.scans import build_date_spine_from_df
from seamline.plans.daily_run import (
    LiveWeather,
    refresh_with_weather,
    with_weather_source,
)
from seamline.plans.refresh import refresh_full
from seamline.plans.weather import fetch_and_store_responses, upsert_weather_responses
from seamline.sources import tables
from seamline.sources.datasets import Datasets
from seamline.sources.warehouse import Warehouse
from seamline.sources.weather_json import (
    parse_daily_weather,
    filter_successful_responses,
    extract_weather_for_date,
)
from seamline.sources.weather_service import (
    RecordedWeatherService,
    ReplayedRequest,
    build_recorded_requests,
)


def weather_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather from the first to the last log date, imputing missing days with seasonal values."""
    data = Datasets(spark, data_dir)
    daily_df = weather.label_and_round_weather(
        weather.fill_weather_gaps(build_date_spine_from_df(data.logs), data.weather)
    )
    return daily_df.select(
        "date", *weather.MEASURE_COLUMNS, "weather_impact", "weather_source"
    )


def weather_response_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse successful weather API responses into typed daily rows."""
    return parse_daily_weather(Datasets(spark, data_dir).responses)


def weather_cache_merge(
    spark: SparkSession, data_dir: str, cutoff: Day = "2024-04-15"
) -> DataFrame:
    """Build the cache of each site's latest complete observations from all recorded responses.

    Responses are upserted in two batches: those fetched before ``cutoff``, then those fetched on or after it.
    """
    responses = Datasets(spark, data_dir).responses
    warehouse = Warehouse.scratch(spark)
    upsert_weather_responses(
        warehouse, responses.filter(calendar_date("fetched_at") < date_literal(cutoff))
    )
    return upsert_weather_responses(
        warehouse, responses.filter(calendar_date("fetched_at") >= date_literal(cutoff))
    ).read()


def weather_request_plan(
    spark: SparkSession, data_dir: str, today: Day = "2024-09-30"
) -> DataFrame:
    """Build one request per site, covering recent production days that have no complete observation."""
    data = Datasets(spark, data_dir)
    observations = weather.get_latest_observations(parse_daily_weather(data.responses))
    return weather.build_weather_requests(
        weather.get_production_site_days(data.logs, data.mines),
        observations,
        data.sites,
        today,
    )


def weather_fetch_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded API calls under the retry policy, without sleeping, and store each request's outcome."""
    requests = build_recorded_requests(Datasets(spark, data_dir).responses)
    fetch_results = fetch_and_store_responses(
        Warehouse.scratch(spark),
        requests,
        RecordedWeatherService(),
        dt.datetime.now(),
        sleep=lambda _: None,
    )
    return fetch_results.select(
        "location",
        "request_date",
        "attempts",
        "outcome",
        "response_id",
        "backoff_seconds",
    )


def refresh_with_weather_fetch(
    spark: SparkSession, data_dir: str, num_runs: int = 3
) -> DataFrame:
    """Replay the latest scheduled refreshes for the site with the most API calls, fetching weather before each.

    Return the final metrics with the ID of the response that supplied each day's weather.
    """
    data = Datasets(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    geocoded_sites = data.sites.filter(
        finite_or_null("latitude").isNotNull() & finite_or_null("longitude").isNotNull()
    )
    call_counts = geocoded_sites.join(
        data.responses.groupBy("location").count(), "location"
    )
    site = call_counts.orderBy(F.desc("count"), "location").drop("count").first()
    if site is None:
        empty_cache = warehouse.table(tables.WEATHER_CACHE).read()
        return with_weather_source(
            refresh_full(warehouse, data.logs, data.sensors, empty_cache).read(),
            empty_cache,
        )

    requests = build_recorded_requests(
        data.responses.filter(F.col("location") == site.location)
    )
    for request in reversed(requests.orderBy(F.desc("request_date")).take(num_runs)):
        now = dt.datetime.combine(request.request_date, dt.time())
        weather_config = LiveWeather(
            ReplayedRequest(request.asDict(recursive=True)), now, weather.Site(*site)
        )
        metrics = refresh_with_weather(
            warehouse, data.logs, data.sensors, weather_config, sleep=lambda _: None
        )
    return metrics


def site_weather_lookup(
    spark: SparkSession, data_dir: str, today: Day = "2024-09-30"
) -> DataFrame:
    """Return weather per site and production date, falling back to seasonal values outside the API's coverage."""
    data = Datasets(spark, data_dir)
    dates = data.logs.select("date").distinct()
    return weather.build_site_weather(
        data.sites, dates, parse_daily_weather(data.responses), today
    )


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rainfall reported the next day with the final value for each site and date."""
    responses = Datasets(spark, data_dir).responses
    first_reports = extract_weather_for_date(
        filter_successful_responses(responses),
        F.date_sub(calendar_date("fetched_at"), 1),
    )
    return weather.compute_rain_revisions(
        first_reports, weather.get_latest_observations(parse_daily_weather(responses))
    )
