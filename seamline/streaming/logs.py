"""Streaming jobs that validate shift logs and track their corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seamline.cluster.scratch import cached, written
from seamline.operators.quality import with_verdict
from seamline.operators.repairs import latest_corrections
from seamline.operators.scans import nullify_non_finite_logs
from seamline.sources import tables
from seamline.sources.warehouse import Warehouse
from seamline.streaming.runner import start


def validate_and_store_logs(
    warehouse: Warehouse,
    logs: DataFrame,
    mines: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write each log exactly once: to the clean table if it is ``ok``, otherwise to quarantine with its verdict.

    The mines lookup table is read once, at job startup.
    """
    clean_table = warehouse.table(tables.CLEAN_LOGS)
    quarantine_table = warehouse.table(tables.QUARANTINED_LOGS)
    mine_ids_df = written(mines.select("mine_id").distinct())
    is_valid = F.col("verdict") == "ok"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(with_verdict(batch_df, mine_ids_df)) as validated_df:
            clean_table.append_batch(validated_df.filter(is_valid), batch_id)
            quarantine_table.append_batch(validated_df.filter(~is_valid), batch_id)

    return start(
        warehouse,
        "screened_logs",
        nullify_non_finite_logs(logs),
        write_batch,
        trigger_interval,
    )


def count_logs_by_verdict(warehouse: Warehouse) -> DataFrame:
    """Count logs by date and verdict across the clean and quarantine tables."""
    clean_df = (
        warehouse.table(tables.CLEAN_LOGS).read().withColumn("verdict", F.lit("ok"))
    )
    all_logs_df = clean_df.unionByName(warehouse.table(tables.QUARANTINED_LOGS).read())
    return all_logs_df.groupBy("date", "verdict").agg(F.count("*").alias("log_rows"))


def upsert_latest_corrections(
    warehouse: Warehouse, corrections: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the table that holds the latest correction for each shift."""
    table = warehouse.table(tables.LATEST_CORRECTIONS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_batch(latest_corrections(batch_df), batch_id)

    return start(
        warehouse, "latest_corrections", corrections, write_batch, trigger_interval
    )
