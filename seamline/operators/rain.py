"""Rainfall impact on production per mine. Uses only observed, unrounded rainfall, with no imputation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline.functions.weather import weather_label
from seamline.operators.production import aggregate_mine_production
from seamline.operators.weather import join_weather, get_observed_rainfall

# Minimum sample size, and minimum range of both variables, required to fit a regression.
MIN_REGRESSION_PAIRS = 3
MIN_VALUE_RANGE = 1e-9

_PRODUCTION_COL = "total_production_daily"
_RAINFALL_COL = "rainfall_mm"


def join_production_with_rainfall(logs: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join mine-days with positive tons to observed ``rainfall_mm`` and its ``weather_impact`` label."""
    rainfall_df = get_observed_rainfall(weather).withColumn(
        "weather_impact", weather_label(F.col(_RAINFALL_COL))
    )
    return join_weather(aggregate_mine_production(logs), rainfall_df, how="inner")


def aggregate_production_by_weather(logs: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute mean daily production per mine and weather class, and its ratio to the mine's clear-day mean."""
    means_df = (
        join_production_with_rainfall(logs, weather)
        .groupBy("mine_id", "weather_impact")
        .agg(
            F.count("*").alias("days_count"),
            F.avg(_PRODUCTION_COL).alias("mean_production"),
            F.avg(_RAINFALL_COL).alias("mean_rainfall_mm"),
        )
    )
    mean_if_clear = F.when(F.col("weather_impact") == "Clear", F.col("mean_production"))
    clear_mean = F.max(mean_if_clear).over(Window.partitionBy("mine_id"))
    return means_df.withColumn("ratio_to_clear", F.col("mean_production") / clear_mean)


def fit_lagged_rain_regression(
    logs: DataFrame, weather: DataFrame, lags: Sequence[int] = (0, 1, 2, 3)
) -> DataFrame:
    """Compute the correlation and least-squares fit of production on lagged rainfall, per mine and lag in days."""
    lagged_df = (
        get_observed_rainfall(weather)
        .withColumn("lag_days", F.explode(F.lit(list(lags))))
        .withColumn("date", F.date_add("date", F.col("lag_days")))
    )

    def has_variation(name: str) -> Column:
        return F.max(name) - F.min(name) >= MIN_VALUE_RANGE

    can_fit = (
        (F.count("*") >= MIN_REGRESSION_PAIRS)
        & has_variation(_RAINFALL_COL)
        & has_variation(_PRODUCTION_COL)
    )
    covariance = F.covar_pop(_PRODUCTION_COL, _RAINFALL_COL)
    slope = F.when(can_fit, covariance / F.var_pop(_RAINFALL_COL))
    return (
        join_weather(aggregate_mine_production(logs), lagged_df, how="inner")
        .groupBy("mine_id", "lag_days")
        .agg(
            F.count("*").alias("pairs"),
            F.when(
                can_fit,
                covariance
                / F.sqrt(F.var_pop(_RAINFALL_COL) * F.var_pop(_PRODUCTION_COL)),
            ).alias("correlation"),
            slope.alias("tons_per_mm"),
            (F.avg(_PRODUCTION_COL) - slope * F.avg(_RAINFALL_COL)).alias(
                "dry_day_tons"
            ),
        )
    )


def stratified_sample(
    df: DataFrame, rows_per_class: int = 500, seed: int = 42
) -> DataFrame:
    """Uniformly sample ``rows_per_class`` rows from each weather class, or all rows if there are fewer.

    Selects the rows with the smallest hash of mine and date, so the sample is independent of input order
    and each task shuffles only its local top-k rows.
    """
    sample_window = Window.partitionBy("weather_impact").orderBy(
        "ticket", "mine_id", "date"
    )
    sampled_df = (
        df.withColumn("ticket", F.xxhash64(F.lit(seed), "mine_id", "date"))
        .withColumn("pick_no", F.row_number().over(sample_window))
        .filter(F.col("pick_no") <= rows_per_class)
    )
    # Small enough to broadcast: one row for each of the three weather classes.
    class_counts_df = df.groupBy("weather_impact").agg(
        F.count(_PRODUCTION_COL).alias("class_points")
    )
    return sampled_df.join(F.broadcast(class_counts_df), "weather_impact").select(
        "weather_impact",
        "pick_no",
        "class_points",
        "mine_id",
        "date",
        _RAINFALL_COL,
        _PRODUCTION_COL,
    )
