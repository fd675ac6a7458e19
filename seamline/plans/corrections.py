"""Apply late and corrected shift reports incrementally, rewriting only the affected data.

Corrections are first written to a ledger of the latest version of each shift, and the jobs apply them from
there. They can therefore arrive across multiple runs, out of order and more than once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.cluster.lookups import lookup_join
from seamline.cluster.scratch import checkpointed, written
from seamline.operators.production import aggregate_daily_production_clamped
from seamline.operators.repairs import (
    apply_corrections,
    distinct_logs,
    latest_corrections,
)
from seamline.operators.scans import nullify_non_finite_logs, scan_production
from seamline.sources import tables
from seamline.sources.warehouse import Table, Warehouse

MINE_DAY_KEY = ["mine_id", "date"]


def record_corrections(warehouse: Warehouse, corrections: DataFrame) -> Table:
    """Add corrections to the ledger; stale and duplicate versions of a shift have no effect."""
    ledger = warehouse.table(tables.LATEST_CORRECTIONS)
    ledger.append_batch(latest_corrections(corrections), series="run")
    return ledger


def store_logs(warehouse: Warehouse, logs: DataFrame) -> Table:
    """Append logs to the corrected logs table, where ``origin`` tracks how corrections affect each row."""
    table = warehouse.table(tables.CORRECTED_LOGS)
    table.append_rows(nullify_non_finite_logs(logs).withColumn("origin", F.lit("kept")))
    return table


def merge_corrections(
    warehouse: Warehouse, logs_table: Table, corrections: DataFrame
) -> Table:
    """Upsert each shift's latest correction into a logs table, rewriting only the affected month partitions.

    The merge is atomic: a failure or interruption leaves the table either unchanged or fully merged.
    """
    updates = written(
        record_corrections(warehouse, corrections).read_alongside(corrections)
    )
    logs_table.replace_partitions(
        apply_corrections(logs_table.read_alongside(updates), updates)
    )
    return logs_table


def store_daily_mine_totals(warehouse: Warehouse, logs: DataFrame) -> Table:
    """Overwrite the daily totals of all mines with totals computed from the uncorrected logs."""
    table = warehouse.table(tables.MINE_DAYS)
    table.replace_all(
        aggregate_daily_production_clamped(logs, ["mine_id"]).withColumn(
            "refreshed", F.lit(False)
        )
    )
    return table


def refresh_corrected_days(
    warehouse: Warehouse, logs: DataFrame, corrections: DataFrame
) -> Table:
    """Recompute totals only for the (mine, date) keys in ``corrections`` and mark them ``refreshed``."""
    table = warehouse.table(tables.MINE_DAYS)
    affected_keys = checkpointed(corrections.select(*MINE_DAY_KEY).distinct())
    min_date, max_date = affected_keys.agg(F.min("date"), F.max("date")).first()
    if min_date is None:
        return table
    ledger = record_corrections(warehouse, corrections).read_alongside(affected_keys)
    updates = checkpointed(ledger.join(affected_keys, MINE_DAY_KEY, "left_semi"))
    affected_logs = lookup_join(
        scan_production(logs, min_date, max_date),
        affected_keys,
        MINE_DAY_KEY,
        "left_semi",
    )
    daily_totals = aggregate_daily_production_clamped(
        apply_corrections(affected_logs, updates), ["mine_id"]
    )
    table.upsert(daily_totals.withColumn("refreshed", F.lit(True)), MINE_DAY_KEY)
    return table


def store_deduplicated_logs(warehouse: Warehouse, logs: DataFrame) -> Table:
    """Overwrite the deduplicated logs table, so that a dump loaded twice is counted once."""
    table = warehouse.table(tables.DISTINCT_LOGS)
    table.replace_all(distinct_logs(logs))
    return table
