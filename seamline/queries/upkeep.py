"""Raw data maintenance: corrections, deduplication, missing reports and referential integrity checks."""

from pyspark.sql import DataFrame, SparkSession

from seamline.cluster.scratch import checkpointed
from seamline.operators import audits, repairs
from seamline.plans import corrections
from seamline.sources.datasets import Datasets
from seamline.sources.warehouse import Warehouse


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the corrections would restate daily company-wide production."""
    data = Datasets(spark, data_dir)
    return repairs.restated_days(
        data.logs, checkpointed(repairs.latest_corrections(data.corrections))
    )


def merge_log_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logs, upsert all late and corrected reports into them, and return the merged table."""
    data = Datasets(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stored_logs = corrections.store_logs(warehouse, data.logs)
    return corrections.merge_corrections(
        warehouse, stored_logs, data.corrections
    ).read()


def refresh_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily totals per mine, then recompute only the days affected by corrections."""
    data = Datasets(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    corrections.store_daily_mine_totals(warehouse, data.logs)
    return corrections.refresh_corrected_days(
        warehouse, data.logs, data.corrections
    ).read()


def remove_replayed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated logs with an occurrence count and a flag for shifts with conflicting reports."""
    return corrections.store_deduplicated_logs(
        Warehouse.scratch(spark), Datasets(spark, data_dir).logs
    ).read()


def missing_shift_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each mine's missing shift reports, which silently lower its daily totals."""
    return audits.find_missing_shifts(Datasets(spark, data_dir).logs)


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mine, equipment and location keys that have no match in a related dataset."""
    data = Datasets(spark, data_dir)
    return audits.find_unmatched_keys(
        data.logs, data.mines, data.sensors, data.units, data.sites
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each log and sensor column: null, non-finite and distinct counts, plus min and max for measures."""
    data = Datasets(spark, data_dir)
    logs_profile = audits.profile_columns(data.logs, "production_logs")
    return logs_profile.union(audits.profile_columns(data.sensors, "equipment_sensors"))
