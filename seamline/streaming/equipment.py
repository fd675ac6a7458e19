"""Streaming fleet views: the latest state per machine and sliding 24-hour utilization per mine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seamline.cluster.session import (
    override_shuffle_partitions,
    get_num_shuffle_partitions,
)
from seamline.cluster.sizing import estimate_num_partitions
from seamline.functions.dates import calendar_date
from seamline.functions.measures import has_alert
from seamline.operators.equipment import (
    join_machine_keys,
    reading_total_aggs,
    reading_total_rollup_aggs,
    with_rates,
)
from seamline.operators.scans import nullify_non_finite_readings
from seamline.sources import tables
from seamline.sources.warehouse import Warehouse
from seamline.streaming.runner import start

WINDOW_DURATION = "24 hours"
SLIDE_DURATION = "6 hours"


def maintain_latest_state(
    warehouse: Warehouse,
    sensors: DataFrame,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert each machine's latest reading, reading count and last alert time.

    Timestamp ties are broken by status, fuel and alert, so the result is independent of arrival order.
    The state has one row per machine. ``state_partitions`` defaults to the session's shuffle partition count.
    """
    reading = F.struct(
        F.col("timestamp").alias("last_seen_at"),
        "status",
        "fuel_consumption",
        "maintenance_alert",
    )
    latest_state_df = (
        nullify_non_finite_readings(sensors)
        .groupBy("equipment_id")
        .agg(
            F.max(reading).alias("latest"),
            F.count("*").alias("readings"),
            F.max(F.when(has_alert(), F.col("timestamp"))).alias("last_alert_at"),
        )
        .select("equipment_id", "latest.*", "readings", "last_alert_at")
    )
    table = warehouse.table(tables.EQUIPMENT_STATE)
    with override_shuffle_partitions(latest_state_df.sparkSession, state_partitions):
        return start(
            warehouse,
            "latest_state",
            latest_state_df,
            table.append_batch,
            trigger_interval,
        )


def maintain_utilization_windows(
    warehouse: Warehouse,
    sensors: DataFrame,
    equipment: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each mine's utilization and mean fuel consumption over 24-hour windows that slide every 6 hours."""
    table = warehouse.table(tables.UTILIZATION_WINDOWS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        num_partitions = estimate_num_partitions(spark, batch_df.count())
        # Size the shuffle join in case the equipment table is too large to broadcast.
        with override_shuffle_partitions(
            spark, max(num_partitions, get_num_shuffle_partitions(spark))
        ):
            table.append_batch(
                _aggregate_window_totals(batch_df, equipment, num_partitions),
                batch_id,
                rebalance=False,
            )

    return start(
        warehouse,
        "utilization_windows",
        sensors.drop("maintenance_alert"),
        write_batch,
        trigger_interval,
    )


def utilization_windows(warehouse: Warehouse) -> DataFrame:
    """Return the stored windows with their totals converted to rates."""
    rates_df = with_rates(warehouse.table(tables.UTILIZATION_WINDOWS).read())
    return rates_df.select(
        "mine_id", "window_start", "readings", "utilization", "avg_fuel_consumption"
    )


def _aggregate_window_totals(
    readings: DataFrame, equipment: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute sliding-window totals, pre-aggregating by mine and slide interval so only partial sums are exploded.

    Both aggregations share one shuffle on mine and week, which also reduces skew from large mines. A window that
    spans two weeks produces a row for each, and the table sums them as it does rows from separate batches.
    """
    bucketed_df = readings.withColumn(
        "step_start", F.window("timestamp", SLIDE_DURATION)["start"]
    )
    week = F.floor(F.unix_date(calendar_date("step_start")) / 7)
    joined_df = join_machine_keys(bucketed_df, equipment, ["mine_id"]).withColumn(
        "week", week
    )
    slide_groups = joined_df.repartition(num_partitions, "mine_id", "week").groupBy(
        "mine_id", "week", "step_start"
    )
    # A sliding F.window would produce the same window starts but require a second shuffle.
    duration, slide = (
        F.expr(f"INTERVAL {interval}") for interval in (WINDOW_DURATION, SLIDE_DURATION)
    )
    window_starts = F.sequence(
        F.col("step_start") - duration + slide, "step_start", slide
    )
    windows_df = slide_groups.agg(*reading_total_aggs()).withColumn(
        "window_start", F.explode(window_starts)
    )
    return windows_df.groupBy("mine_id", "week", "window_start").agg(
        *reading_total_rollup_aggs()
    )
