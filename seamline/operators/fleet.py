"""Fleet-wide statistics that scale to large numbers of machines and readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamline.functions.dates import calendar_date, month_start
from seamline.functions.measures import is_active
from seamline.functions.parsing import finite_or_null

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def filter_active_fuel_readings(sensors: DataFrame) -> DataFrame:
    """Keep active readings with finite fuel consumption, including negative error codes."""
    return sensors.filter(is_active() & finite_or_null("fuel_consumption").isNotNull())


def fuel_quantiles(
    sensors: DataFrame, units: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quantiles of active fuel consumption and exact ``readings`` per machine type and month.

    The readings are scanned once. Nothing after the join requires partitioning by machine, so adaptive query
    execution can split a skewed machine's readings across many tasks.
    """
    estimates = F.percentile_approx(
        "fuel_consumption", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        filter_active_fuel_readings(sensors)
        .join(units.select("equipment_id", "equipment_type"), "equipment_id", "left")
        .fillna("unknown", "equipment_type")
        .groupBy("equipment_type", month_start("timestamp").alias("month_start"))
        .agg(
            F.count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def count_active_machines(
    sensors: DataFrame, window_days: Sequence[int] = (1, 7, 30), sketch_bits: int = 14
) -> DataFrame:
    """Count active readings and distinct active machines over trailing windows, for each date with readings.

    Readings are reduced to one theta sketch per date, and only the sketches are exploded across windows. Counts
    are exact up to ``2 ** sketch_bits`` machines; above that, the standard error is 0.8% by default.
    """
    daily_sketches = sensors.groupBy(calendar_date().alias("day")).agg(
        F.count_if(is_active()).alias("active_readings"),
        F.theta_sketch_agg(
            F.when(is_active(), F.xxhash64("equipment_id")), sketch_bits
        ).alias("machines"),
    )
    return (
        daily_sketches.withColumn("window_days", F.explode(F.lit(list(window_days))))
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1))
        )
        .groupBy(F.date_add("day", F.col("days_later")).alias("date"), "window_days")
        .agg(
            F.sum("active_readings").alias("active_readings"),
            F.theta_sketch_estimate(F.theta_union_agg("machines", sketch_bits)).alias(
                "active_machines"
            ),
            (F.min("days_later") == 0).alias("has_readings"),
        )
        .filter("has_readings")
        .drop("has_readings")
    )


def top_machines_by_readings(sensors: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each month's top machines by reading count, along with the month's total.

    The counts are exact. Partial aggregation and a per-task top-k keep the shuffle small and, unlike a
    heavy-hitter sketch, still fill every rank in a month where no machine dominates.
    """
    counts = sensors.groupBy(
        month_start("timestamp").alias("month_start"), "equipment_id"
    ).agg(F.count("*").alias("est_readings"))
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("est_readings"), "equipment_id"
    )
    top_machines = counts.withColumn(
        "rank_no", F.row_number().over(rank_window)
    ).filter(F.col("rank_no") <= top_k)
    monthly_totals = counts.groupBy("month_start").agg(
        F.sum("est_readings").alias("month_readings")
    )
    return top_machines.join(monthly_totals, "month_start").select(
        "month_start", "rank_no", "month_readings", "equipment_id", "est_readings"
    )


def survival_by_type(runs: DataFrame, units: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve per machine type from each run's ``run_hours`` and ``ended`` flag.

    Runs are pre-aggregated per machine before the join, and each type's window partition has at most one row per hour.
    """
    counts = runs.groupBy("equipment_id", "run_hours").agg(
        F.count_if("ended").alias("ended_runs"),
        F.count_if(~F.col("ended")).alias("censored_runs"),
    )
    type_window = Window.partitionBy("equipment_type")
    at_risk = F.sum(F.col("ended_runs") + F.col("censored_runs")).over(
        type_window.orderBy(F.desc("run_hours"))
    )
    survival = F.product(1 - F.col("ended_runs") / F.col("at_risk")).over(
        type_window.orderBy("run_hours")
    )
    return (
        counts.join(units, "equipment_id", "left")
        .groupBy(
            F.coalesce("equipment_type", F.lit("unknown")).alias("equipment_type"),
            "run_hours",
        )
        .agg(
            F.sum("ended_runs").alias("ended_runs"),
            F.sum("censored_runs").alias("censored_runs"),
        )
        .select(
            "equipment_type",
            "run_hours",
            at_risk.alias("at_risk"),
            "ended_runs",
            "censored_runs",
        )
        .withColumn("survival", survival)
    )
