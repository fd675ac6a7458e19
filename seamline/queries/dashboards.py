"""Dashboard queries and production analyses, computed directly from the raw data."""

from pyspark.sql import DataFrame, SparkSession

from seamline.functions.dates import Day
from seamline.operators import dashboards, rain, trends
from seamline.operators.metrics import daily_metrics_full
from seamline.sources.datasets import Datasets


def dashboard_production_trend(
    spark: SparkSession,
    data_dir: str,
    start: Day = "2024-04-01",
    end: Day = "2024-04-30",
) -> DataFrame:
    """Return company-wide daily production between two dates for the line chart."""
    data = Datasets(spark, data_dir)
    return dashboards.production_trend(
        daily_metrics_full(data.logs, None, data.weather), start, end
    )


def dashboard_mine_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total production and mean grade by mine for the bar chart."""
    data = Datasets(spark, data_dir)
    return dashboards.mine_performance(data.logs, data.mines)


def dashboard_rain_vs_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide daily production and rainfall for the scatter plot."""
    data = Datasets(spark, data_dir)
    return dashboards.rain_vs_production(
        daily_metrics_full(data.logs, None, data.weather)
    )


def production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate production and grade by location and month, with subtotals for drill-down."""
    data = Datasets(spark, data_dir)
    return dashboards.location_month_rollup(data.logs, data.mines)


def mine_monthly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten mines by production, with their share and previous month's rank."""
    return dashboards.monthly_top_mines(Datasets(spark, data_dir).logs)


def shift_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare day and night shifts at each mine."""
    return dashboards.compare_shifts(Datasets(spark, data_dir).logs)


def fuel_per_ton_mined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total fuel per ton by mine and month; the daily metrics use the mean per reading instead."""
    data = Datasets(spark, data_dir)
    return dashboards.monthly_fuel_per_ton(data.logs, data.sensors, data.units)


def mine_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mine's gap-filled daily production with a month-to-date running total."""
    return trends.compute_month_to_date(Datasets(spark, data_dir).logs)


def production_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a mine's production is over three standard deviations from its mean of the previous two weeks."""
    return trends.detect_daily_anomalies(Datasets(spark, data_dir).logs)


def smoothed_mine_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mine's smoothed production level and a simple forecast of level plus trend."""
    return trends.smooth_production(Datasets(spark, data_dir).logs)


def like_for_like_production_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily production index that is not distorted by mine openings, closures or missing reports."""
    return trends.compute_like_for_like_index(Datasets(spark, data_dir).logs)


def weather_impact_on_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mine's production on days of light and heavy rain with its production on clear days."""
    data = Datasets(spark, data_dir)
    return rain.aggregate_production_by_weather(data.logs, data.weather)


def rain_production_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each mine's daily production on rainfall at each lag from zero to three days."""
    data = Datasets(spark, data_dir)
    return rain.fit_lagged_rain_regression(data.logs, data.weather)


def rain_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of 500 mine-days per weather category for plotting."""
    data = Datasets(spark, data_dir)
    return rain.stratified_sample(
        rain.join_production_with_rainfall(data.logs, data.weather)
    )
