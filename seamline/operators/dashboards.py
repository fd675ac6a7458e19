"""Datasets for the production, mine and weather charts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline.cluster.scratch import checkpointed
from seamline.functions.dates import Day, date_literal, month_start
from seamline.functions.measures import is_positive, mine_label
from seamline.functions.parsing import finite_or_null, parse_shift
from seamline.operators.equipment import join_machine_keys
from seamline.operators.mines import join_mines, mine_locations
from seamline.operators.ordering import sort_daily_rows, sort_rows
from seamline.operators.production import (
    filter_positive_tons,
    log_total_aggs,
    mean_grade_from_totals,
)


def production_trend(metrics: DataFrame, start: Day, end: Day) -> DataFrame:
    """Return company-wide daily production from ``start`` to ``end`` inclusive, with rows numbered by date."""
    in_range = metrics.filter(
        F.col("date").between(date_literal(start), date_literal(end))
    )
    return sort_daily_rows(in_range.select("date", "total_production_daily"), "date")


def filter_productive_days(metrics: DataFrame) -> DataFrame:
    """Drop days with no production, which the range refresh keeps."""
    return metrics.filter(F.col("total_production_daily") > 0)


def rain_vs_production(metrics: DataFrame) -> DataFrame:
    """Return one scatter point per productive day in the company-wide metrics, numbered by rainfall and date."""
    points = sort_daily_rows(filter_productive_days(metrics), "rainfall_mm", "date")
    return points.select(
        "row_no", "rainfall_mm", "total_production_daily", "weather_impact"
    )


def mine_totals(logs: DataFrame) -> DataFrame:
    """Compute each mine's mean grade, record count and total tons from logs with positive tonnage."""
    return (
        filter_positive_tons(logs)
        .groupBy("mine_id")
        .agg(
            F.avg(finite_or_null("quality_grade")).alias("average_quality_grade"),
            F.count("*").alias("total_records"),
            F.sum("tons_extracted").alias("total_production"),
        )
    )


def mine_performance(logs: DataFrame, mines: DataFrame) -> DataFrame:
    """Return mean grade, record count and tons for each mine in ``mines``, numbered by id, name and code.

    As in a plain join, a duplicate row in ``mines`` counts that mine's logs twice. Totals are
    multiplied by the number of matching rows, so the join fan-out is never materialized.
    """
    mine_keys = ("mine_id", "mine_name", "mine_code")
    mine_counts = mines.groupBy(*mine_keys).agg(F.count("*").alias("listings"))
    return sort_rows(join_mines(mine_totals(logs), mine_counts), *mine_keys).select(
        "row_no",
        mine_label(F.col("mine_name"), F.col("mine_code")).alias("mine_name_with_code"),
        "average_quality_grade",
        (F.col("total_records") * F.col("listings")).alias("total_records"),
        (F.col("total_production") * F.col("listings")).alias("total_production"),
    )


def location_month_rollup(logs: DataFrame, mines: DataFrame) -> DataFrame:
    """Cube logs with positive tonnage by location and month; ``ALL`` marks a rolled-up dimension."""
    mine_months = (
        filter_positive_tons(logs)
        .groupBy("mine_id", month_start("date").alias("month_start"))
        .agg(*log_total_aggs())
        .join(mine_locations(mines), "mine_id", "left")
        .fillna("unknown", "location")
        .withColumn("year_month", F.date_format("month_start", "yyyy-MM"))
    )
    levels = F.lit(["location_month", "location", "month", "total"])
    cube = mine_months.cube("location", "year_month").agg(
        F.get(levels, F.grouping_id().cast("int")).alias("level"),
        F.count_distinct("mine_id").alias("mines_count"),
        F.sum("records").alias("total_records"),
        F.sum("tons").alias("total_production"),
        mean_grade_from_totals().alias("average_quality_grade"),
    )
    labelled = cube.fillna("ALL", ["location", "year_month"])
    return labelled.select("level", *(name for name in cube.columns if name != "level"))


def monthly_top_mines(logs: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each month's top mines by production, with their share of the total and previous month's rank.

    Avoids ranking a whole month. The top-k limit is applied within each task first, and a top mine's
    previous rank is the count of mines that ranked at or above it in the previous month.
    """
    totals = checkpointed(
        filter_positive_tons(logs)
        .groupBy(month_start("date").alias("month_start"), "mine_id")
        .agg(F.sum("tons_extracted").alias("tons"))
        .withColumn("total_production", F.round("tons", 2))
    )
    sort_key = F.struct((-F.col("total_production")).alias("shortfall"), "mine_id")
    rank_no = F.row_number().over(Window.partitionBy("month_start").orderBy(sort_key))
    top_mines = totals.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= top_k)

    # Every DataFrame broadcast below has at most `top_k` rows per calendar month.
    join_keys = ["month_start", "mine_id"]
    previous_month = totals.select(
        F.add_months("month_start", 1).alias("month_start"),
        "mine_id",
        sort_key.alias("rival"),
    )
    thresholds = previous_month.join(
        F.broadcast(top_mines), join_keys, "left_semi"
    ).withColumnRenamed("rival", "mark")
    previous_ranks = (
        previous_month.drop("mine_id")
        .join(F.broadcast(thresholds), "month_start")
        .filter(F.col("rival") <= F.col("mark"))
        .groupBy(*join_keys)
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    monthly_totals = totals.groupBy("month_start").agg(
        F.sum("tons").alias("month_tons")
    )
    share = (F.col("tons") / F.col("month_tons")).alias("share")
    return (
        top_mines.join(F.broadcast(monthly_totals), "month_start")
        .join(F.broadcast(previous_ranks), join_keys, "left")
        .select(
            "month_start",
            "rank_no",
            "mine_id",
            "total_production",
            share,
            "previous_rank",
        )
    )


def compare_shifts(logs: DataFrame) -> DataFrame:
    """Compare day and night record counts, mean tons and mean grade per mine, using logs with positive tonnage."""

    def sum_for_shift(shift: str, column_name: str) -> Column:
        return F.sum(F.when(F.col("shift") == shift, F.col(column_name)))

    metric_builders = {
        "records": lambda shift: F.coalesce(sum_for_shift(shift, "records"), F.lit(0)),
        "mean_tons": lambda shift: sum_for_shift(shift, "tons")
        / sum_for_shift(shift, "records"),
        "mean_grade": lambda shift: F.try_divide(
            sum_for_shift(shift, "grade_sum"), sum_for_shift(shift, "graded_records")
        ),
    }
    shift_aggs = [
        build_metric(shift).alias(f"{shift.lower()}_{name}")
        for name, build_metric in metric_builders.items()
        for shift in ("Day", "Night")
    ]
    # Pre-aggregate by the raw shift value so that only a few values per mine need parsing.
    return (
        filter_positive_tons(logs)
        .groupBy("mine_id", "shift")
        .agg(*log_total_aggs())
        .withColumn("shift", parse_shift(F.col("shift")))
        .groupBy("mine_id")
        .agg(*shift_aggs)
        .filter(F.col("day_records") + F.col("night_records") > 0)
        .withColumn("night_to_day", F.col("night_mean_tons") / F.col("day_mean_tons"))
    )


def monthly_fuel_per_ton(
    logs: DataFrame, sensors: DataFrame, units: DataFrame
) -> DataFrame:
    """Divide total positive fuel by total positive tons per mine and month; the ratio is null if either is missing."""
    machine_fuel = (
        sensors.filter(is_positive("fuel_consumption"))
        .groupBy("equipment_id", month_start("timestamp").alias("month_start"))
        .agg(F.sum("fuel_consumption").alias("fuel"))
    )
    fuel = join_machine_keys(machine_fuel, units, ["mine_id"]).drop("equipment_id")
    tons = filter_positive_tons(logs).select(
        "mine_id", month_start("date").alias("month_start"), "tons_extracted"
    )
    return (
        tons.unionByName(fuel, allowMissingColumns=True)
        .groupBy("mine_id", "month_start")
        .agg(
            F.sum("tons_extracted").alias("total_production"),
            F.sum("fuel").alias("total_fuel"),
        )
        .withColumn("fuel_per_ton", F.col("total_fuel") / F.col("total_production"))
        .fillna(0.0, ["total_production", "total_fuel"])
    )
