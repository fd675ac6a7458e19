"""Update stored weather data. Only observations are stored; gaps are imputed when metrics are computed."""

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline import schemas
from seamline.functions.dates import timestamp_ntz_literal, within_last_days
from seamline.operators.scans import scan_production
from seamline.operators.weather import (
    DEFAULT_SITE,
    MAX_LOOKBACK_DAYS,
    Site,
    is_complete,
    get_latest_observations,
    get_production_site_days,
    build_weather_requests,
)
from seamline.sources import tables
from seamline.sources.literals import create_literal_df
from seamline.sources.warehouse import LOAD_ID_COL, Table, Warehouse
from seamline.sources.weather_json import parse_daily_weather
from seamline.sources.weather_service import RetryPolicy, WeatherService, fetch_weather

log = logging.getLogger(__name__)

MAX_CONCURRENT_REQUESTS = 8


def fetch_and_store_responses(
    warehouse: Warehouse,
    requests: DataFrame,
    service: WeatherService,
    now: dt.datetime,
    policy: RetryPolicy = RetryPolicy(),
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Send the requests, store each outcome with its response body and return the stored rows.

    Downstream steps read the stored copy, so recomputation never calls the service again.
    """
    table = warehouse.table(tables.WEATHER_CALLS)
    load_id = f"calls-{uuid.uuid4().hex}"
    responses = fetch_weather(requests, service, policy, sleep).withColumn(
        "fetched_at", timestamp_ntz_literal(now)
    )
    table.append_once(responses, load_id)
    stored_responses = (
        table.scan().filter(F.col(LOAD_ID_COL) == load_id).drop(LOAD_ID_COL)
    )
    if failed_count := stored_responses.filter(F.col("outcome") == "fallback").count():
        log.warning(
            "%d weather requests got no good answer; see %s", failed_count, table.name
        )
    return stored_responses


def upsert_weather_responses(warehouse: Warehouse, responses: DataFrame) -> Table:
    """Upsert raw responses into the cache, keeping the latest complete observation per location and date.

    Batches may arrive out of order and more than once.
    """
    return _upsert_weather_cache(warehouse, parse_daily_weather(responses))


def update_site_weather(
    warehouse: Warehouse,
    logs: DataFrame,
    mines: DataFrame,
    sites: DataFrame,
    service: WeatherService,
    now: dt.datetime,
    policy: RetryPolicy = RetryPolicy(),
    max_concurrency: int = MAX_CONCURRENT_REQUESTS,
) -> Table:
    """Fetch uncached weather for each site's recent production dates, up to ``max_concurrency`` requests at a time."""
    today = now.date()
    cached = warehouse.table(tables.WEATHER_CACHE).read()
    plan = build_weather_requests(
        get_production_site_days(_filter_lookback_window(logs, today), mines),
        cached,
        sites,
        today,
    )
    requests = plan.withColumn("request_date", F.lit(today)).repartition(
        max_concurrency, "location"
    )
    return upsert_weather_responses(
        warehouse, fetch_and_store_responses(warehouse, requests, service, now, policy)
    )


def update_company_weather(
    warehouse: Warehouse,
    logs: DataFrame,
    service: WeatherService,
    now: dt.datetime,
    site: Site = DEFAULT_SITE,
    policy: RetryPolicy = RetryPolicy(),
) -> Table:
    """Fetch weather for recent production dates missing from ``weather_data``, in at most one request.

    An incomplete observation is stored so that the full refresh skips its date, and is refetched on the next run.
    """
    today = now.date()
    table = warehouse.table(tables.WEATHER_DATA)
    location_col = F.lit(site.location).alias("location")
    required_dates = (
        _filter_lookback_window(logs, today).select(location_col, "date").distinct()
    )
    complete_dates = table.read().filter(is_complete()).select(location_col, "date")
    plan = build_weather_requests(
        required_dates,
        complete_dates,
        create_literal_df(warehouse.spark, [site], schemas.WEATHER_SITES),
        today,
    )
    responses = fetch_and_store_responses(
        warehouse, plan.withColumn("request_date", F.lit(today)), service, now, policy
    )
    table.replace_dates(
        parse_daily_weather(responses).join(complete_dates, "date", "left_anti")
    )
    return table


def fetch_recent_weather(
    warehouse: Warehouse,
    site: Site,
    service: WeatherService,
    now: dt.datetime,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Fetch the service's full lookback window for a site and return all of the site's cached observations.

    Complete observations in the response replace cached ones, since the service revises recent values. If the
    request fails, the cache is left unchanged.
    """
    resolved_site = site._replace(timezone=site.timezone or DEFAULT_SITE.timezone)
    schema = (
        f"{schemas.WEATHER_SITES}, request_date date, past_days int, forecast_days int"
    )
    request = create_literal_df(
        warehouse.spark, [(*resolved_site, now.date(), MAX_LOOKBACK_DAYS, 0)], schema
    )
    observations = parse_daily_weather(
        fetch_and_store_responses(warehouse, request, service, now, sleep=sleep)
    )
    cache = _upsert_weather_cache(
        warehouse,
        observations.filter(
            within_last_days(F.col("date"), now.date(), MAX_LOOKBACK_DAYS)
        ),
    )
    return cache.read().filter(F.col("location") == site.location)


def _upsert_weather_cache(warehouse: Warehouse, observations: DataFrame) -> Table:
    cache = warehouse.table(tables.WEATHER_CACHE)
    cache.merge(
        get_latest_observations(observations),
        lambda stored, new: get_latest_observations(stored.unionByName(new)),
    )
    return cache


def _filter_lookback_window(logs: DataFrame, today: dt.date) -> DataFrame:
    return scan_production(logs, today - dt.timedelta(days=MAX_LOOKBACK_DAYS), today)
