"""Daily metrics at the company, mine and location level, and their data quality checks."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seamline.cluster.scratch import checkpointed
from seamline.functions.dates import Day
from seamline.operators import equipment, metrics, quality
from seamline.operators.weather import get_latest_observations
from seamline.plans import refresh
from seamline.plans.backfill import Backfill
from seamline.sources import tables
from seamline.sources.datasets import Datasets
from seamline.sources.warehouse import Warehouse
from seamline.sources.weather_json import parse_daily_weather


def refresh_daily_metrics_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return daily production, grade, utilization, fuel efficiency and rainfall for all dates."""
    data = Datasets(spark, data_dir)
    sensors = data.read_if_present("equipment_sensors")
    return refresh.refresh_full(
        Warehouse.scratch(spark), data.logs, sensors, data.weather
    ).read()


def refresh_daily_metrics_range(
    spark: SparkSession,
    data_dir: str,
    date_ranges: Sequence[tuple[Day, Day]] = (
        ("2024-01-01", "2024-03-31"),
        ("2024-03-15", "2024-06-14"),
    ),
) -> DataFrame:
    """Refresh each date range into the same table in order and return the table. Ranges may overlap."""
    data = Datasets(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    inputs = (data.logs, data.sensors, data.weather)
    for start, end in date_ranges:
        refresh.refresh_range(warehouse, *inputs, start, end, dt.datetime.now())
    return warehouse.table(tables.RANGE_METRICS).read()


def backfill_with_resume(
    spark: SparkSession, data_dir: str, interrupt_at_month: int = 3
) -> DataFrame:
    """Interrupt and resume a full backfill, recording in ``run_no`` which run wrote each date.

    The first run stops in the worst case: month number ``interrupt_at_month`` is written but not marked complete.
    """
    data = Datasets(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    inputs = (data.logs, data.sensors, data.weather)
    for month_no, _ in enumerate(
        Backfill(warehouse, *inputs, dt.datetime.now()).months(), start=1
    ):
        if month_no == interrupt_at_month:
            break
    return Backfill(warehouse, *inputs, dt.datetime.now()).run().read()


def skipped_metric_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the production days that the full refresh skips because of incomplete weather data."""
    data = Datasets(spark, data_dir)
    _, skipped = metrics.quarantine_bad_days(
        metrics.full_refresh_days(data.logs, None, data.weather)
    )
    return refresh.report_skipped(Warehouse.scratch(spark), skipped).read()


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate range-refresh metrics for all dates against the four data quality rules and log any failures."""
    data = Datasets(spark, data_dir)
    daily_metrics = metrics.daily_metrics_range(data.logs, data.sensors, data.weather)
    report = checkpointed(quality.validation_report(daily_metrics))
    refresh.append_validation_log(Warehouse.scratch(spark), report, dt.datetime.now())
    return report


def mine_day_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the four data quality rules to raw daily mine metrics to find violations that cleaning would hide."""
    data = Datasets(spark, data_dir)
    raw_metrics = quality.uncleaned_mine_days(
        data.logs, data.sensors, data.units, data.weather
    )
    return quality.rule_violations(raw_metrics, "mine_id", "date")


def equipment_daily_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's daily reading count, utilization, mean fuel consumption and alert count."""
    return equipment.daily_equipment_by_unit(Datasets(spark, data_dir).sensors)


def refresh_definition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily grade, utilization and fuel between the full-refresh and range-refresh definitions."""
    data = Datasets(spark, data_dir)
    return metrics.compare_definitions(data.logs, data.sensors)


def mine_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return daily metrics per mine using the full-refresh definition."""
    data = Datasets(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return refresh.refresh_by_mine(
        warehouse, data.logs, data.sensors, data.units, data.weather
    ).read()


def assumed_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days per mine and month that use default equipment values or imputed weather."""
    data = Datasets(spark, data_dir)
    keys = ["mine_id"]
    mine_days = metrics.full_refresh_days(
        data.logs, data.sensors, data.weather, keys, data.units
    )
    return metrics.count_imputed_days(mine_days, keys)


def site_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics per location using the range-refresh definition and local weather observations."""
    data = Datasets(spark, data_dir)
    observations = get_latest_observations(parse_daily_weather(data.responses))
    return metrics.daily_metrics_by_site(
        data.logs, data.sensors, data.mines, data.units, observations
    )
