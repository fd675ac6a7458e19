"""Incrementally update daily metrics from streaming logs and readings, matching the result of a full refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seamline.cluster.session import override_shuffle_partitions
from seamline.functions.dates import calendar_date
from seamline.operators.equipment import reading_total_aggs, with_rates
from seamline.operators.metrics import finalize_full_days, quarantine_bad_days
from seamline.operators.production import daily_production_aggs, filter_positive_tons
from seamline.sources import tables
from seamline.sources.warehouse import Warehouse
from seamline.streaming.runner import start

# Kept low because every state partition writes files in each micro-batch, and there is only one row per date.
STATE_PARTITIONS = 4


def upsert_daily_metrics(
    warehouse: Warehouse,
    logs: DataFrame,
    sensors: DataFrame,
    weather: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the metrics for every date affected by a micro-batch from either stream.

    Both streams feed one aggregation with a state row per date, so readings can arrive before or after
    that date's logs without being buffered by a stream-stream join.
    """
    events_df = filter_positive_tons(logs).unionByName(
        sensors.withColumn("date", calendar_date()), allowMissingColumns=True
    )
    totals_df = events_df.groupBy("date").agg(
        *daily_production_aggs("shifts_count"), *reading_total_aggs("timestamp")
    )
    table = warehouse.table(tables.DAILY_METRICS)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        production_days_df = with_rates(
            batch_df.filter(F.col("shifts_count") > 0), "equipment_utilization"
        )
        metrics_df = finalize_full_days(
            production_days_df.withColumn("has_readings", F.col("readings") > 0),
            weather,
        )
        table.replace_dates(quarantine_bad_days(metrics_df)[0])

    with override_shuffle_partitions(totals_df.sparkSession, STATE_PARTITIONS):
        return start(
            warehouse, "daily_metrics", totals_df, write_batch, trigger_interval
        )
