"""Retention for sensor readings: roll up old readings into daily summaries and compact small files."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.cluster.scratch import written
from seamline.functions.dates import Day, date_literal
from seamline.operators.equipment import (
    pooled_and_fleet_rate_aggs,
    machine_day_totals,
    reading_total_rollup_aggs,
)
from seamline.schemas import STORED_DATE_COL
from seamline.sources import tables
from seamline.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def run_retention(warehouse: Warehouse, cutoff: Day) -> None:
    """Roll up readings before ``cutoff`` into one summary per machine and date, and compact the remaining months."""
    for table in iter_retention_steps(warehouse, cutoff):
        log.info("Brought %s up to date", table.name)


def iter_retention_steps(warehouse: Warehouse, cutoff: Day) -> Iterator[Table]:
    """Run the steps of ``run_retention``, yielding each table after its files are swapped: summaries, then readings.

    Both changes are committed atomically beforehand, so each reading is counted exactly once wherever a run
    stops, even if more readings arrive before the next run. Late readings are added to their summaries.
    """
    readings = warehouse.table(tables.EQUIPMENT_SENSORS)
    summaries = warehouse.table(tables.MACHINE_DAY_SUMMARIES)
    just_compacted = readings.finish_swap()
    # Both predicates include a condition on the month column alone to enable partition pruning.
    is_expired = (F.col("month_start") < date_literal(cutoff)) & (
        F.col(STORED_DATE_COL) < date_literal(cutoff)
    )
    is_retained = (F.col("month_start") >= F.trunc(date_literal(cutoff), "month")) & (
        F.col(STORED_DATE_COL) >= date_literal(cutoff)
    )
    expired = readings.scan().filter(is_expired)
    expiring_months = _find_expiring_months(readings, expired, cutoff)
    partitions = summaries.partitions_of(expiring_months) | (
        readings.fragmented_partitions() - just_compacted
    )
    if not partitions:
        return
    new_summaries = written(machine_day_totals(expired))
    with warehouse.swap() as swap:
        summaries.stage(
            swap,
            _sum_machine_day_totals(
                summaries.read_alongside(expiring_months).unionByName(new_summaries)
            ),
        )
        readings.stage(
            swap,
            readings.scan_partitions(partitions).filter(is_retained),
            replacing=partitions,
        )
        swap.commit()
        for table in (summaries, readings):
            table.finish_swap()
            yield table


def read_daily_equipment_history(warehouse: Warehouse) -> DataFrame:
    """Return daily reading counts, alerts, utilization and fuel, combining raw readings and summaries."""
    raw = machine_day_totals(warehouse.table(tables.EQUIPMENT_SENSORS).scan())
    summarized = warehouse.table(tables.MACHINE_DAY_SUMMARIES).read()
    machine_days = raw.withColumns(
        {"raw_rows": F.col("readings"), "summary_rows": F.lit(0)}
    ).unionByName(
        summarized.withColumns({"raw_rows": F.lit(0), "summary_rows": F.lit(1)})
    )
    count_aggs = (
        F.sum(name).alias(name)
        for name in ("raw_rows", "summary_rows", "readings", "alerts")
    )
    return (
        _sum_machine_day_totals(machine_days, "raw_rows", "summary_rows")
        .groupBy("date")
        .agg(*count_aggs, *pooled_and_fleet_rate_aggs())
    )


def _find_expiring_months(
    readings: Table, expired: DataFrame, cutoff: Day
) -> DataFrame:
    """Return the first ``date`` of each month with ``expired`` readings, scanning only the cutoff month."""
    month = F.col("month_start")
    cutoff_month = F.trunc(date_literal(cutoff), "month")
    partly_expired = expired.filter(month == cutoff_month).select(month).limit(1)
    return (
        readings.periods()
        .filter(month < cutoff_month)
        .union(partly_expired)
        .toDF("date")
        .coalesce(1)
    )


def _sum_machine_day_totals(machine_days: DataFrame, *extra_cols: str) -> DataFrame:
    count_aggs = (F.sum(name).alias(name) for name in ("alerts", *extra_cols))
    return machine_days.groupBy("date", "equipment_id").agg(
        *reading_total_rollup_aggs(), *count_aggs
    )
