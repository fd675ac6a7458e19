"""Daily metrics under the full refresh and range refresh definitions.

====================  ================================  ==================================
                      Full refresh                      Range refresh
====================  ================================  ==================================
Log without tons      dropped, grade excluded           0 tons, grade included
Utilization and fuel  readings weighted equally         machines weighted equally
Day without readings  default values                    null
Fuel efficiency       mean fuel per 1,000 tons          mean fuel per ton
Incomplete weather    the day is skipped                no rain
Rain label            Heavy/Light/Clear, then rounded   rounded, then High/Low/No Rain
====================  ================================  ==================================
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.functions.dates import month_start
from seamline.functions.measures import fuel_per_kiloton, fuel_per_ton, is_positive
from seamline.functions.parsing import finite_or_null
from seamline.functions.weather import rain_label
from seamline.operators.equipment import (
    join_machine_keys,
    daily_equipment_by_unit,
    daily_equipment_fleet,
    daily_equipment_pooled,
    pooled_and_fleet_rate_aggs,
    machine_day_totals,
)
from seamline.operators.mines import mine_locations
from seamline.operators.production import (
    clamp_tons,
    aggregate_daily_production,
    aggregate_daily_production_clamped,
    log_total_aggs,
    mean_grade_from_totals,
)
from seamline.operators.weather import (
    fill_weather_gaps,
    nullify_non_finite_weather,
    join_weather,
    label_and_round_weather,
    round_weather,
)
from seamline.schemas import METRIC_COLUMNS

# Full refresh defaults for days without sensor readings.
DEFAULT_UTILIZATION = 85.0
DEFAULT_FUEL = 20.0


def join_equipment(
    daily_df: DataFrame, equipment: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join equipment metrics onto daily production, dropping days that only have readings."""
    return daily_df.join(equipment, [*keys, "date"], "left")


def lookup_equipment(
    daily_df: DataFrame, equipment: DataFrame | None, keys: Sequence[str] = ()
) -> DataFrame:
    """Join equipment metrics and add ``has_readings`` to distinguish missing readings from null values.

    If ``equipment`` is None, ``has_readings`` is false for every day.
    """
    if equipment is None:
        null_double = F.lit(None).cast("double")
        return daily_df.withColumns(
            {
                "equipment_utilization": null_double,
                "avg_fuel_consumption": null_double,
                "has_readings": F.lit(False),
            }
        )
    joined_df = join_equipment(
        daily_df, equipment.withColumn("has_readings", F.lit(True)), keys
    )
    return joined_df.fillna(False, "has_readings")


def fill_metric_defaults(
    daily_df: DataFrame,
    utilization: float = DEFAULT_UTILIZATION,
    fuel: float = DEFAULT_FUEL,
) -> DataFrame:
    """Fill nulls with the full refresh defaults. Days with readings but no fuel value get 0 instead of ``fuel``."""
    fallback_fuel = F.when(F.col("has_readings"), 0.0).otherwise(fuel)
    return daily_df.withColumn(
        "avg_fuel_consumption", F.coalesce("avg_fuel_consumption", fallback_fuel)
    ).fillna(
        {
            "total_production_daily": 0.0,
            "average_quality_grade": 0.0,
            "equipment_utilization": utilization,
        }
    )


def fill_missing_rain(daily_df: DataFrame) -> DataFrame:
    """Add ``rainfall_mm``, defaulting null precipitation to 0."""
    return daily_df.withColumn(
        "rainfall_mm", F.coalesce("precipitation_sum", F.lit(0.0))
    )


def project_metrics(daily_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Select the keys and the seven metric columns in schema order."""
    return daily_df.select(*keys, *METRIC_COLUMNS)


def finalize_full_days(daily_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Apply the full refresh definition to ``lookup_equipment`` output and add a nullable skip ``reason``."""
    skip_reason = F.when(F.col("precipitation_sum").isNull(), "null_rain").when(
        F.col("temperature_mean").isNull(), "null_temperature"
    )
    efficiency = fuel_per_kiloton(
        F.col("avg_fuel_consumption"), F.col("total_production_daily")
    )
    flagged_df = fill_weather_gaps(fill_metric_defaults(daily_df), weather).withColumn(
        "reason", skip_reason
    )
    return label_and_round_weather(flagged_df).withColumns(
        {"fuel_efficiency": efficiency, "rainfall_mm": F.col("precipitation_sum")}
    )


def full_refresh_days(
    logs: DataFrame,
    sensors: DataFrame | None,
    weather: DataFrame,
    keys: Sequence[str] = (),
    units: DataFrame | None = None,
) -> DataFrame:
    """Compute full refresh metrics for every day with positive tons, including days with a skip ``reason``."""
    equipment = (
        None if sensors is None else daily_equipment_pooled(sensors, keys, units)
    )
    return finalize_full_days(
        lookup_equipment(aggregate_daily_production(logs, keys), equipment, keys),
        weather,
    )


def quarantine_bad_days(
    daily_df: DataFrame, keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split ``full_refresh_days`` output into valid metrics and days skipped for incomplete weather."""
    skipped_df = daily_df.filter(F.col("reason").isNotNull())
    return (
        project_metrics(daily_df.filter(F.col("reason").isNull()), keys),
        skipped_df.select(
            *keys, "date", "reason", "shifts_count", "total_production_daily"
        ),
    )


def count_imputed_days(daily_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count valid days, skipped days and each type of imputation per month of ``full_refresh_days`` output.

    The metrics alone do not distinguish measured values from imputed ones.
    """
    is_valid = F.col("reason").isNull()
    return daily_df.groupBy(*keys, month_start("date").alias("month_start")).agg(
        F.count_if(is_valid).alias("metric_days"),
        F.count_if(~is_valid).alias("skipped_days"),
        F.count_if(is_valid & ~F.col("has_readings")).alias("assumed_equipment_days"),
        F.count_if(is_valid & (F.col("avg_fuel_consumption") <= 0)).alias(
            "assumed_efficiency_days"
        ),
        F.count_if(is_valid & (F.col("weather_source") == "imputed")).alias(
            "imputed_weather_days"
        ),
    )


def daily_metrics_full(
    logs: DataFrame,
    sensors: DataFrame | None,
    weather: DataFrame,
    keys: Sequence[str] = (),
    units: DataFrame | None = None,
) -> DataFrame:
    """Compute full refresh metrics. ``units`` supplies ``keys`` to readings that lack them."""
    return quarantine_bad_days(
        full_refresh_days(logs, sensors, weather, keys, units), keys
    )[0]


def daily_metrics_by_mine(
    logs: DataFrame, sensors: DataFrame, units: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute full refresh metrics per mine, using the readings from that mine's machines."""
    return daily_metrics_full(logs, sensors, weather, ["mine_id"], units)


def daily_metrics_range(
    logs: DataFrame, sensors: DataFrame, weather: DataFrame | None
) -> DataFrame:
    """Compute range refresh metrics for every date in ``logs``.

    Dates missing from ``weather`` are imputed. If ``weather`` is None, rainfall is 0 for every day.
    """
    fleet_df = daily_equipment_fleet(daily_equipment_by_unit(sensors))
    daily_df = join_equipment(aggregate_daily_production_clamped(logs), fleet_df)
    if weather is None:
        return _finalize_range_days(
            daily_df.withColumn("precipitation_sum", F.lit(None).cast("double"))
        )
    return _finalize_range_days(round_weather(fill_weather_gaps(daily_df, weather)))


def daily_metrics_by_site(
    logs: DataFrame,
    sensors: DataFrame,
    mines: DataFrame,
    units: DataFrame,
    observations: DataFrame,
) -> DataFrame:
    """Compute range refresh metrics per location from its mines, machines and observed weather.

    Mines without a location are dropped, and missing weather is not imputed.
    """
    keys = ["location"]
    locations_df = mine_locations(mines)
    production_df = (
        clamp_tons(logs)
        .groupBy("mine_id", "date")
        .agg(*log_total_aggs())
        .join(locations_df, "mine_id")
        .groupBy(*keys, "date")
        .agg(
            F.sum("tons").alias("total_production_daily"),
            mean_grade_from_totals().alias("average_quality_grade"),
        )
    )
    machine_days_df = join_machine_keys(
        daily_equipment_by_unit(sensors), units.join(locations_df, "mine_id"), keys
    )
    daily_df = join_equipment(
        production_df, daily_equipment_fleet(machine_days_df, keys), keys
    )
    return _finalize_range_days(
        round_weather(
            join_weather(daily_df, nullify_non_finite_weather(observations, keys), keys)
        ),
        keys,
    )


def compare_definitions(logs: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute grade, utilization and fuel under both definitions for every date with data, without defaults."""
    has_positive_tons = is_positive("tons_extracted")
    grade = finite_or_null("quality_grade")
    production_df = logs.groupBy("date").agg(
        F.count("*").alias("log_rows"),
        F.count_if(has_positive_tons).alias("shifts_count"),
        F.avg(F.when(has_positive_tons, grade)).alias("grade_positive"),
        F.avg(grade).alias("grade_all"),
    )
    equipment_df = (
        machine_day_totals(sensors).groupBy("date").agg(*pooled_and_fleet_rate_aggs())
    )
    return production_df.join(equipment_df, "date", "full").fillna(
        0, ["log_rows", "shifts_count"]
    )


def _finalize_range_days(daily_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    metrics_df = fill_missing_rain(daily_df).withColumns(
        {
            "fuel_efficiency": fuel_per_ton(
                F.col("avg_fuel_consumption"), F.col("total_production_daily")
            ),
            "weather_impact": rain_label(F.col("rainfall_mm")),
        }
    )
    return project_metrics(metrics_df, keys)
