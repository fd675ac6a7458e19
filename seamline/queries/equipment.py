"""Equipment queries: downtime, reporting gaps, alerts, fuel consumption and active fleet size."""

from pyspark.sql import DataFrame, SparkSession

from seamline.operators import fleet, timelines
from seamline.operators.fuel_baseline import clipped_fuel_baseline
from seamline.sources.datasets import Datasets


def equipment_downtime_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each machine's downtime episodes, including when it resumed and whether it raised an alert."""
    return timelines.find_downtime_episodes(Datasets(spark, data_dir).sensors)


def time_weighted_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's daily utilization, weighted by elapsed time so reporting frequency does not bias it."""
    return timelines.compute_time_weighted_utilization(
        Datasets(spark, data_dir).sensors
    )


def sensor_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a day in each machine's readings, including ongoing gaps."""
    return timelines.silence_gaps(Datasets(spark, data_dir).sensors)


def alert_to_maintenance_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from each alert to maintenance; null if none occurred within a week."""
    return timelines.maintenance_delays(Datasets(spark, data_dir).sensors)


def time_between_maintenances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of hours between maintenance by machine type, including censored runs."""
    data = Datasets(spark, data_dir)
    return fleet.survival_by_type(
        timelines.find_runs_between_maintenance(data.sensors), data.units
    )


def robust_fuel_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's baseline fuel consumption while active, excluding outliers and error codes."""
    return clipped_fuel_baseline(Datasets(spark, data_dir).sensors)


def approx_fuel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of fuel consumption while active, by machine type and month."""
    data = Datasets(spark, data_dir)
    return fleet.fuel_quantiles(data.sensors, data.units)


def approx_active_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of active machines over the trailing 1, 7 and 30 days for each date."""
    return fleet.count_active_machines(Datasets(spark, data_dir).sensors)


def approx_dominant_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top five machines by reading count, which dominate pooled utilization."""
    return fleet.top_machines_by_readings(Datasets(spark, data_dir).sensors)
