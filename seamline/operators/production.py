"""Daily production from shift logs. Duplicates are included; see ``operators.repairs`` for deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.functions.measures import clamp_non_negative, is_positive
from seamline.functions.parsing import finite_or_null

LOG_TOTALS = ("records", "tons", "grade_sum", "graded_records")


def filter_positive_tons(logs: DataFrame) -> DataFrame:
    """Drop logs without positive tons, which also excludes their grades from downstream averages."""
    return logs.filter(is_positive("tons_extracted"))


def clamp_tons(logs: DataFrame) -> DataFrame:
    """Replace negative and missing tons with 0, keeping the log and its grade."""
    return logs.withColumn("tons_extracted", clamp_non_negative("tons_extracted"))


def aggregate_daily_production(logs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute daily total tons, unweighted mean grade and ``shifts_count`` over logs with positive tons."""
    return (
        filter_positive_tons(logs)
        .groupBy(*keys, "date")
        .agg(*daily_production_aggs("shifts_count"))
    )


def aggregate_daily_production_clamped(
    logs: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute daily total clamped tons, unweighted mean grade and ``log_rows`` over all logs."""
    return (
        clamp_tons(logs).groupBy(*keys, "date").agg(*daily_production_aggs("log_rows"))
    )


def aggregate_mine_production(logs: DataFrame) -> DataFrame:
    """Return ``total_production_daily`` for each ``mine_id`` and ``date`` with positive tons."""
    return aggregate_daily_production(logs, ["mine_id"]).select(
        "mine_id", "date", "total_production_daily"
    )


def daily_production_aggs(count_alias: str) -> list[Column]:
    """Return aggregate expressions for daily total tons, mean grade and log count."""
    return [
        F.sum("tons_extracted").alias("total_production_daily"),
        F.avg(finite_or_null("quality_grade")).alias("average_quality_grade"),
        F.count("tons_extracted").alias(count_alias),
    ]


def log_total_aggs() -> list[Column]:
    """Return additive log aggregates, aliased as in ``LOG_TOTALS``, that can be rolled up to a coarser grain."""
    grade = finite_or_null("quality_grade")
    aggs = (F.count("*"), F.sum("tons_extracted"), F.sum(grade), F.count(grade))
    return [agg.alias(name) for agg, name in zip(aggs, LOG_TOTALS)]


def mean_grade_from_totals() -> Column:
    """Return an aggregate expression that rolls up ``log_total_aggs`` rows into the mean grade of their logs."""
    return F.try_divide(F.sum("grade_sum"), F.sum("graded_records"))
