"""Run Seamline's jobs from a shell or a scheduler."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from seamline import schemas
from seamline.cluster.session import build_session
from seamline.operators.dashboards import (
    mine_performance,
    production_trend,
    rain_vs_production,
)
from seamline.operators.weather import DEFAULT_SITE, Site
from seamline.plans import forecast, ingest, retention
from seamline.plans.backfill import Backfill
from seamline.plans.corrections import merge_corrections
from seamline.plans.daily_run import LiveWeather, run_daily_pipeline
from seamline.plans.database import pull_range, refresh_database_range
from seamline.plans.mine_forecast import run_mine_forecast
from seamline.plans.refresh import (
    refresh_by_mine,
    refresh_full,
    refresh_range,
    refresh_since,
)
from seamline.plans.weather import update_company_weather, update_site_weather
from seamline.queries import (
    dashboards,
    equipment,
    forecasts,
    metrics,
    storage,
    upkeep,
    weather,
)
from seamline.sources import tables
from seamline.sources.jdbc import Database
from seamline.sources.literals import create_literal_df
from seamline.sources.models import NoModelError
from seamline.sources.warehouse import Warehouse
from seamline.sources.weather_service import HttpWeatherService
from seamline.streaming.readings import ingest_sensor_files, summarize_ingested_files

MAX_DISPLAY_ROWS = 40

# Spark configs with this prefix, such as "spark.seamline.jdbc.user", become JDBC connection properties.
JDBC_CONF_PREFIX = "spark.seamline.jdbc."

CORE_TABLES = {spec.name: spec for spec in tables.CORE}

Job = Callable[[Warehouse, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show the first rows of its result or write the full result to ``--output``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "run" and not all(
        mine_id.isdecimal() for mine_id, *_ in args.default_mine
    ):
        parser.error("the ID of a --default-mine must be a whole number")
    if args.command == "pull" and args.range and not CORE_TABLES[args.table].divided:
        parser.error(f"{args.table} has no dates to take a --range of")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("seamline").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        if args.command == "query":
            result = get_builtin_queries()[args.name](spark, args.data)
        else:
            result = args.job(Warehouse(spark, args.warehouse, args.database), args)
    except NoModelError as error:
        raise SystemExit(str(error)) from None
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``seamline.queries``, keyed by name."""
    return {
        name: function
        for module in (
            storage,
            metrics,
            weather,
            upkeep,
            dashboards,
            equipment,
            forecasts,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Seed empty tables from raw files, rebuild the daily metrics and forecast the next day."""
    mines = [(int(mine_id), *fields) for mine_id, *fields in args.default_mine]
    result = run_daily_pipeline(
        warehouse, args.dump, args.sensors, _live_weather(args), mines, args.horizon
    )
    return result.orderBy("date", ascending=False)


def _load(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Append dump or sensor files that have not been loaded yet, and report table row counts."""
    ingest.load_once(warehouse, args.dump, args.sensors)
    return _row_counts(warehouse)


def _watch(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Watch a directory and ingest each new sensor file exactly once."""
    ingest_sensor_files(
        warehouse, args.folder, args.every, args.files_per_batch
    ).awaitTermination()
    return summarize_ingested_files(warehouse)


def _correct(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Merge late and corrected shift reports into the production logs, and report table row counts."""
    corrections = warehouse.spark.read.schema(schemas.LOG_CORRECTIONS).parquet(
        args.corrections
    )
    merge_corrections(warehouse, warehouse.table(tables.PRODUCTION_LOGS), corrections)
    return _row_counts(warehouse)


def _pull(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Overwrite a warehouse table, or a date range of it, from an SQL database, and report table row counts."""
    table = warehouse.table(CORE_TABLES[args.table])
    source = _build_database(warehouse, args).table(args.table)
    if args.range:
        pull_range(source, table, *args.range)
    else:
        table.replace_all(source.read(warehouse.spark, table.spec.order_by[0]))
    return _row_counts(warehouse)


def _publish(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Export a warehouse table to an SQL database, such as the dashboard database."""
    df = warehouse.table(CORE_TABLES[args.table]).read()
    _build_database(warehouse, args).table(args.table).write(df, args.replace)
    return df


def _refresh_database(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run the range refresh on an SQL database's logs and readings, overwriting its metrics for that range."""
    weather_df = warehouse.table(tables.WEATHER_DATA).read()
    database = _build_database(warehouse, args)
    now = dt.datetime.now()
    metrics_table = refresh_database_range(
        warehouse, database, weather_df, *args.range, now, args.run_no
    )
    return metrics_table.read_range(warehouse.spark, "date", *args.range).orderBy(
        "date", ascending=False
    )


def _upkeep(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Roll up readings before a cutoff date into daily summaries, and compact the remaining small files."""
    retention.run_retention(warehouse, args.before)
    return retention.read_daily_equipment_history(warehouse).orderBy(
        "date", ascending=False
    )


def _weather(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Fetch missing weather data for recent production days, for a single site or for each mine's site."""
    logs = warehouse.table(tables.PRODUCTION_LOGS).scan()
    config = _live_weather(args)
    if args.sites:
        sites = warehouse.spark.read.schema(schemas.WEATHER_SITES).parquet(args.sites)
        mines = warehouse.table(tables.MINES).read()
        weather_table = update_site_weather(
            warehouse, logs, mines, sites, config.service, config.now
        )
    else:
        weather_table = update_company_weather(
            warehouse, logs, config.service, config.now, config.site
        )
    return weather_table.read().orderBy("date", ascending=False)


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Rebuild daily metrics in full, incrementally, per mine, or for a range (which has its own metric definitions)."""
    logs, sensors, weather_df = _load_refresh_inputs(warehouse, args)
    if args.range:
        metrics_table = refresh_range(
            warehouse, logs, sensors, weather_df, *args.range, dt.datetime.now()
        )
    elif args.since:
        metrics_table = refresh_since(warehouse, logs, sensors, weather_df, args.since)
    elif args.by_mine:
        units = warehouse.spark.read.schema(schemas.EQUIPMENT_UNITS).parquet(
            args.by_mine
        )
        metrics_table = refresh_by_mine(warehouse, logs, sensors, units, weather_df)
    else:
        metrics_table = refresh_full(warehouse, logs, sensors, weather_df)
    return metrics_table.read().orderBy("date", ascending=False)


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run the range refresh month by month, resuming where the last run stopped."""
    metrics_table = Backfill(
        warehouse, *_load_refresh_inputs(warehouse, args), dt.datetime.now()
    ).run()
    return metrics_table.read().orderBy("date", ascending=False)


def _forecast(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Train on the stored daily metrics, save the model and forecast the next day."""
    return forecast.run_forecast(warehouse, args.as_of, args.horizon)


def _forecast_log(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Forecast with the saved model without retraining, and log each forecast alongside actual production."""
    log_table = forecast.log_forecasts(
        warehouse, warehouse.model_path(forecast.MODEL_NAME)
    )
    return log_table.read().orderBy("as_of", ascending=False)


def _model_report(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Show the saved model's holdout metrics and feature importances."""
    return forecast.build_model_report(
        warehouse.model_path(forecast.MODEL_NAME)
    ).orderBy("rank_no")


def _forecast_mines(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Forecast each mine's next-day production from its stored metrics using the saved model."""
    return run_mine_forecast(warehouse, args.train)


def _chart(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Build the data for a dashboard chart from the warehouse tables."""
    daily_metrics = warehouse.table(tables.DAILY_METRICS).read()
    if args.name == "trend":
        df = production_trend(
            daily_metrics, *(args.range or (dt.date.min, dt.date.max))
        )
    elif args.name == "rain":
        df = rain_vs_production(daily_metrics)
    else:
        df = mine_performance(
            warehouse.table(tables.PRODUCTION_LOGS).read(),
            warehouse.table(tables.MINES).read(),
        )
    return df.orderBy("row_no")


def _row_counts(warehouse: Warehouse) -> DataFrame:
    return create_literal_df(
        warehouse.spark,
        ingest.get_row_counts(warehouse).items(),
        "table_name string, row_count bigint",
    )


def _live_weather(args: argparse.Namespace) -> LiveWeather | None:
    return (
        LiveWeather(HttpWeatherService(args.weather_url), dt.datetime.now(), args.site)
        if args.weather_url
        else None
    )


def _load_refresh_inputs(
    warehouse: Warehouse, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the refresh inputs, first fetching missing weather data if a service URL is configured."""
    if config := _live_weather(args):
        logs = warehouse.table(tables.PRODUCTION_LOGS).scan()
        update_company_weather(warehouse, logs, config.service, config.now, config.site)
    return ingest.read_refresh_inputs(warehouse)


def _site(text: str) -> Site:
    try:
        latitude, longitude, timezone = text.split(",")
        return Site(text, float(latitude), float(longitude), timezone)
    except ValueError:
        raise argparse.ArgumentTypeError("expected LATITUDE,LONGITUDE,ZONE") from None


def _build_database(warehouse: Warehouse, args: argparse.Namespace) -> Database:
    settings = warehouse.spark.conf.getAll.items()
    properties = {
        name.removeprefix(JDBC_CONF_PREFIX): value
        for name, value in settings
        if name.startswith(JDBC_CONF_PREFIX)
    }
    return Database(args.url, properties)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seamline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    range_kwargs = {
        "nargs": 2,
        "type": dt.date.fromisoformat,
        "metavar": ("START", "END"),
        "help": "both included",
    }
    horizon_kwargs = {
        "type": int,
        "choices": (0, 1),
        "default": 1,
        "help": "days from the model's inputs to its label",
    }

    def add_command(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        subparser.add_argument(
            "--output", help="new folder for the whole result as Parquet"
        )
        return subparser

    def add_job(name: str, handler: Job) -> argparse.ArgumentParser:
        subparser = add_command(name, handler.__doc__)
        subparser.add_argument(
            "--warehouse",
            required=True,
            help="folder of the warehouse, on shared storage",
        )
        subparser.add_argument(
            "--database", default="seamline", help="its name in the catalog"
        )
        subparser.set_defaults(job=handler)
        return subparser

    run_parser = add_job("run", _run)
    load_parser = add_job("load", _load)
    for subparser in (run_parser, load_parser):
        subparser.add_argument("--dump", help="SQL dump file, folder or glob")
        subparser.add_argument("--sensors", help="sensor CSV file, folder or glob")
    run_parser.add_argument("--horizon", **horizon_kwargs)
    run_parser.add_argument(
        "--default-mine",
        action="append",
        default=[],
        nargs=5,
        metavar=("ID", "CODE", "NAME", "LOCATION", "STATUS"),
        help="a mine to register if there is no dump; may be repeated",
    )

    watch_parser = add_job("watch", _watch)
    watch_parser.add_argument("folder")
    watch_parser.add_argument(
        "--every", help='keep running, with a batch this often, such as "5 minutes"'
    )
    watch_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work a backlog off in steps of this many files",
    )

    add_job("correct", _correct).add_argument(
        "corrections", help="Parquet file or folder of corrections"
    )
    add_job("upkeep", _upkeep).add_argument(
        "before", type=dt.date.fromisoformat, help="first day that keeps its readings"
    )

    weather_parser = add_job("weather", _weather)
    weather_parser.add_argument(
        "weather_url", metavar="url", help="address of the weather service"
    )
    weather_parser.add_argument(
        "--sites",
        help="Parquet register of locations, to fill the cache for each instead",
    )

    pull_parser = add_job("pull", _pull)
    publish_parser = add_job("publish", _publish)
    for subparser in (pull_parser, publish_parser):
        subparser.add_argument("table", choices=CORE_TABLES)
        subparser.add_argument("url", help="JDBC address of the database")
    pull_parser.add_argument("--range", **range_kwargs)
    publish_parser.add_argument(
        "--replace",
        action="store_true",
        help="replace the database's table if it exists",
    )

    refresh_db_parser = add_job("refresh-database", _refresh_database)
    refresh_db_parser.add_argument("url", help="JDBC address of the database")
    refresh_db_parser.add_argument("--range", required=True, **range_kwargs)
    refresh_db_parser.add_argument(
        "--run-no", type=int, default=1, help="number to stamp the new rows with"
    )

    refresh_parser = add_job("refresh", _refresh)
    backfill_parser = add_job("backfill", _backfill)
    for subparser in (run_parser, refresh_parser, backfill_parser):
        subparser.add_argument(
            "--weather-url", help="address of a weather service to ask first"
        )
    for subparser in (run_parser, refresh_parser, backfill_parser, weather_parser):
        subparser.add_argument(
            "--site",
            type=_site,
            default=DEFAULT_SITE,
            help="LATITUDE,LONGITUDE,ZONE of the weather",
        )

    scope_group = refresh_parser.add_mutually_exclusive_group()
    scope_group.add_argument("--range", **range_kwargs)
    scope_group.add_argument(
        "--since",
        type=dt.date.fromisoformat,
        help="keep the stored days before this one",
    )
    scope_group.add_argument(
        "--by-mine",
        metavar="UNITS",
        help="Parquet register of machines, which links them to mines",
    )

    forecast_parser = add_job("forecast", _forecast)
    forecast_parser.add_argument("--horizon", **horizon_kwargs)
    forecast_parser.add_argument(
        "--as-of",
        type=dt.date.fromisoformat,
        help="last day of history; by default the latest",
    )
    add_job("forecast-log", _forecast_log)
    add_job("model-report", _model_report)
    add_job("forecast-mines", _forecast_mines).add_argument(
        "--train", action="store_true", help="fit and save it first"
    )

    chart_parser = add_job("chart", _chart)
    chart_parser.add_argument("name", choices=("trend", "mines", "rain"))
    chart_parser.add_argument("--range", **range_kwargs)

    query_parser = add_command(
        "query", "Run a ready-made query on a folder of Parquet data sets."
    )
    query_parser.add_argument(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--data", required=True, help="folder that holds the data sets"
    )
    return parser
