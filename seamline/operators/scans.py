"""Date range scans with inclusive bounds.

On a warehouse table's ``scan()``, they prune month partitions and skip out-of-range days within them.
Readings in flat Parquet files need a full scan, since Spark does not push down TIMESTAMP_NTZ predicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.functions.dates import Day, calendar_date, date_literal
from seamline.functions.parsing import finite_or_null
from seamline.schemas import LOG_COLUMNS, SENSOR_COLUMNS, STORED_DATE_COL


def nullify_non_finite_logs(logs: DataFrame) -> DataFrame:
    """Replace non-finite tons and grades with null."""
    return logs.withColumns(
        {name: finite_or_null(name) for name in ("tons_extracted", "quality_grade")}
    )


def nullify_non_finite_readings(sensors: DataFrame) -> DataFrame:
    """Replace non-finite fuel consumption with null."""
    return sensors.withColumn("fuel_consumption", finite_or_null("fuel_consumption"))


def reading_date(sensors: DataFrame) -> Column:
    """Return each reading's date, using the stored date column if present to avoid scanning timestamps."""
    return (
        F.col(STORED_DATE_COL)
        if STORED_DATE_COL in sensors.columns
        else calendar_date()
    )


def is_partitioned_by_month(df: DataFrame) -> bool:
    """Return whether ``df`` has the month partition column exposed by a table's ``scan()``."""
    return "month_start" in df.columns


def scan_production(logs: DataFrame, start: Day, end: Day) -> DataFrame:
    """Return the logs dated ``start`` to ``end``, inclusive."""
    return nullify_non_finite_logs(
        _filter_date_range(logs, F.col("date"), start, end).select(*LOG_COLUMNS)
    )


def scan_sensors(sensors: DataFrame, start: Day, end: Day) -> DataFrame:
    """Return the readings dated ``start`` to ``end``, including both days in full."""
    return nullify_non_finite_readings(
        _filter_date_range(sensors, reading_date(sensors), start, end).select(
            *SENSOR_COLUMNS
        )
    )


def build_date_spine(spark: SparkSession, start: Day, end: Day) -> DataFrame:
    """Return one row per date from ``start`` to ``end``, or no rows if ``start`` is after ``end``."""
    bounds_df = spark.range(1, numPartitions=1).select(
        date_literal(start).alias("first"), date_literal(end).alias("last")
    )
    return _explode_date_range(bounds_df)


def build_date_spine_from_df(df: DataFrame) -> DataFrame:
    """Return one row per date from the earliest to the latest ``date`` in ``df``."""
    return _explode_date_range(
        df.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    )


def _filter_date_range(df: DataFrame, date: Column, start: Day, end: Day) -> DataFrame:
    if is_partitioned_by_month(df):
        df = df.filter(
            F.col("month_start").between(
                F.trunc(date_literal(start), "month"), date_literal(end)
            )
        )
    return df.filter(date.between(date_literal(start), date_literal(end)))


def _explode_date_range(bounds_df: DataFrame) -> DataFrame:
    dates = F.when(F.col("first") <= F.col("last"), F.sequence("first", "last"))
    return bounds_df.select(F.explode(dates).alias("date"))
