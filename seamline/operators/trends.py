"""Production time series per mine. Every series has at most one row per mine and date."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline.cluster.scratch import cached, checkpointed
from seamline.functions.dates import month_start
from seamline.operators.production import (
    aggregate_daily_production_clamped,
    aggregate_mine_production,
)

_PRODUCTION_COL = "total_production_daily"


def fill_missing_dates(
    daily_df: DataFrame, key: str, fill_values: Mapping[str, object]
) -> DataFrame:
    """Add a row with ``fill_values`` for every missing date between the first and last date of each series."""
    next_date = F.lead("date").over(Window.partitionBy(key).orderBy("date"))
    spans_df = daily_df.withColumn(
        "until", F.coalesce(F.date_sub(next_date, 1), F.col("date"))
    )
    exploded_df = spans_df.select(
        "*",
        F.posexplode(F.sequence("date", "until")).alias("days_later", "filled_date"),
    )
    is_original = F.col("days_later") == 0
    value_cols = [
        F.when(is_original, F.col(name)).otherwise(value).alias(name)
        for name, value in fill_values.items()
    ]
    return exploded_df.select(key, F.col("filled_date").alias("date"), *value_cols)


def compute_month_to_date(logs: DataFrame) -> DataFrame:
    """Return a gap-filled daily series per mine with a ``reported`` flag, production and month-to-date total."""
    reported_df = aggregate_daily_production_clamped(logs, ["mine_id"]).withColumn(
        "reported", F.lit(True)
    )
    filled_df = fill_missing_dates(
        reported_df, "mine_id", {"reported": False, _PRODUCTION_COL: 0.0}
    )
    mtd_window = Window.partitionBy("mine_id", month_start("date")).orderBy("date")
    return filled_df.withColumn(
        "month_to_date", F.sum(_PRODUCTION_COL).over(mtd_window)
    )


def detect_daily_anomalies(
    logs: DataFrame,
    lookback_days: int = 14,
    min_baseline_days: int = 7,
    z_threshold: float = 3.0,
    min_stddev: float = 1e-6,
) -> DataFrame:
    """Return mine-days whose production is a z-score outlier against the preceding ``lookback_days`` calendar days.

    Days without logs are excluded from the baseline, not counted as 0. A constant baseline yields no anomalies.
    """
    baseline_window = (
        Window.partitionBy("mine_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    deviation = F.col(_PRODUCTION_COL) - F.col("baseline_mean")
    return (
        aggregate_daily_production_clamped(logs, ["mine_id"])
        .select(
            "mine_id",
            "date",
            _PRODUCTION_COL,
            F.count(_PRODUCTION_COL)
            .over(baseline_window)
            .cast("int")
            .alias("baseline_days"),
            F.avg(_PRODUCTION_COL).over(baseline_window).alias("baseline_mean"),
            F.stddev_samp(_PRODUCTION_COL)
            .over(baseline_window)
            .alias("baseline_stddev"),
        )
        .filter(
            (F.col("baseline_days") >= min_baseline_days)
            & (F.col("baseline_stddev") > min_stddev)
        )
        .filter(F.abs(deviation) > z_threshold * F.col("baseline_stddev"))
        .withColumn("direction", F.when(deviation > 0, "high").otherwise("low"))
    )


def smooth_production(
    logs: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Compute ``level`` and ``next_forecast`` by Holt's double exponential smoothing of each mine's productive days.

    The recurrence cannot be expressed as a window function, so each mine's daily totals are collected into
    an array, bounded by the number of dates, and folded with ``F.aggregate``.
    """

    def build_state(day: Column, level: Column, trend: Column) -> Column:
        return F.struct(day.alias("day"), level.alias("level"), trend.alias("trend"))

    def append_next_state(acc: Column, day: Column) -> Column:
        prev_state = F.try_element_at(acc, F.lit(-1))
        level = level_weight * day[_PRODUCTION_COL] + (1 - level_weight) * (
            prev_state["level"] + prev_state["trend"]
        )
        trend = (
            trend_weight * (level - prev_state["level"])
            + (1 - trend_weight) * prev_state["trend"]
        )
        initial_state = build_state(day, day[_PRODUCTION_COL], F.lit(0.0))
        return F.array_append(
            acc,
            F.when(prev_state.isNull(), initial_state).otherwise(
                build_state(day, level, trend)
            ),
        )

    empty_states = F.array().cast(
        f"array<struct<day: struct<date: date, {_PRODUCTION_COL}: double>, level: double, trend: double>>"
    )
    series_df = (
        aggregate_mine_production(logs)
        .groupBy("mine_id")
        .agg(F.collect_list(F.struct("date", _PRODUCTION_COL)).alias("days"))
    )
    return series_df.select(
        "mine_id",
        F.inline(F.aggregate(F.sort_array("days"), empty_states, append_next_state)),
    ).select(
        "mine_id",
        "day.*",
        "level",
        (F.col("level") + F.col("trend")).alias("next_forecast"),
    )


def compute_like_for_like_index(
    logs: DataFrame, max_iterations: int = 20, tolerance: float = 1e-9
) -> DataFrame:
    """Compute a daily production index with geometric mean 100, adjusted for changes in the set of mines.

    Models log production as mine and day fixed effects, fitted by alternating means. Mine-days are
    repartitioned by mine once; each iteration then shuffles only the day effects, one row per date.
    """
    mine_window = Window.partitionBy("mine_id")
    log_production_df = aggregate_mine_production(logs).select(
        "mine_id", "date", F.log(_PRODUCTION_COL).alias("y")
    )
    with cached(
        log_production_df.repartition("mine_id").sortWithinPartitions("mine_id")
    ) as mine_days_df:
        current_df = mine_days_df.withColumn("effect", F.lit(0.0))
        for _ in range(max_iterations):
            mine_effect = F.avg(F.col("y") - F.col("effect")).over(mine_window)
            updated_effects_df = (
                current_df.withColumn("residual", F.col("y") - mine_effect)
                .groupBy("date")
                .agg(
                    F.count("*").alias("mines_count"),
                    F.avg("residual").alias("effect"),
                    F.abs(F.avg("residual") - F.max("effect")).alias("change"),
                )
            )
            effects_df = checkpointed(updated_effects_df)
            if effects_df.filter(F.col("change") > tolerance).isEmpty():
                break
            current_df = mine_days_df.join(
                F.broadcast(effects_df.select("date", "effect")), "date"
            )
    centered_effect = F.col("effect") - effects_df.agg(F.avg("effect")).scalar()
    return effects_df.select(
        "date", "mines_count", (100 * F.exp(centered_effect)).alias("production_index")
    )
