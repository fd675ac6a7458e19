"""Entry points for scheduled runs: a weather fetch plus refresh, or the full pipeline from ingestion to forecast."""

import datetime as dt
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.operators.weather import DEFAULT_SITE, Site, join_weather
from seamline.plans.forecast import RESULT_SCHEMA, run_forecast
from seamline.plans.ingest import MineRows, seed_if_empty, read_refresh_inputs
from seamline.plans.refresh import refresh_full
from seamline.plans.weather import fetch_recent_weather, update_company_weather
from seamline.sources.literals import create_empty_df
from seamline.sources.warehouse import Warehouse
from seamline.sources.weather_service import WeatherService

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LiveWeather:
    """Settings for fetching recent weather: the service, the request time and the site used for all mines."""

    service: WeatherService
    now: dt.datetime
    site: Site = DEFAULT_SITE


def refresh_with_weather(
    warehouse: Warehouse,
    logs: DataFrame,
    sensors: DataFrame | None,
    config: LiveWeather,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Fetch the site's recent weather into the cache, then rebuild the daily metrics even if the fetch failed.

    Returns the stored metrics with the columns added by ``with_weather_source``.
    """
    cached_weather = fetch_recent_weather(
        warehouse, config.site, config.service, config.now, sleep
    )
    return with_weather_source(
        refresh_full(warehouse, logs, sensors, cached_weather).read(), cached_weather
    )


def with_weather_source(metrics: DataFrame, cached_weather: DataFrame) -> DataFrame:
    """Add ``weather_source`` (``observed`` or ``imputed``) and ``response_id`` from one site's cached weather."""
    observed = cached_weather.select(
        "date", F.lit("observed").alias("weather_source"), "response_id"
    )
    return join_weather(metrics, observed).fillna("imputed", "weather_source")


def run_daily_pipeline(
    warehouse: Warehouse,
    dump_path: str | None,
    csv_path: str | None,
    weather: DataFrame | LiveWeather | None = None,
    default_mines: MineRows = (),
    horizon: int = 1,
) -> DataFrame:
    """Seed empty tables from the files, rebuild the daily metrics and forecast the next day.

    ``weather`` is a DataFrame of observations or a config for fetching missing ones; by default the stored
    observations are used as is. Load and refresh failures raise, while a forecast failure is only logged.

    Returns the stored metrics with ``row_kind`` set to ``actual``, plus a ``forecast`` row if one was produced.
    """
    seed_if_empty(warehouse, dump_path, csv_path, default_mines)
    logs, sensors, stored_weather = read_refresh_inputs(warehouse)
    if isinstance(weather, LiveWeather):
        weather = update_company_weather(
            warehouse, logs, weather.service, weather.now, weather.site
        ).read()
    metrics = refresh_full(
        warehouse, logs, sensors, stored_weather if weather is None else weather
    )

    try:
        forecast = run_forecast(warehouse, horizon=horizon)
    except Exception:
        log.exception("The forecast failed; the refreshed metrics stand")
        forecast = create_empty_df(warehouse.spark, RESULT_SCHEMA)

    actual = metrics.read().select(F.lit("actual").alias("row_kind"), "*")
    predicted = forecast.select(
        F.lit("forecast").alias("row_kind"), "date", "predicted_production"
    )
    return actual.unionByName(predicted, allowMissingColumns=True)
