"""Sessionize each machine's streaming maintenance alerts into incidents.

An incident ends after more than 12 hours without an alert, so a machine's alerts in one 12-hour tumbling window
belong to one incident and are stored as a span. Spans are merged into incidents on read, so a late alert adds
only one row even if it bridges two incidents, and window functions see at most two rows per machine per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seamline.functions.dates import seconds_between
from seamline.sources import tables
from seamline.sources.warehouse import Warehouse
from seamline.streaming.runner import start

SESSION_GAP_SECONDS = 12 * 3600


def maintain_incidents(
    warehouse: Warehouse, sensors: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Aggregate each micro-batch's alerts into spans and append them to the alert spans table."""
    table = warehouse.table(tables.ALERT_SPANS)

    def write_batch(alerts: DataFrame, batch_id: int) -> None:
        table.append_batch(_aggregate_alert_spans(alerts), batch_id)

    alerts = sensors.filter("maintenance_alert").select("equipment_id", "timestamp")
    return start(warehouse, "incidents", alerts, write_batch, trigger_interval)


def incidents(warehouse: Warehouse) -> DataFrame:
    """Return one row per incident, including open ones, with its first and last alert times and alert count."""
    equipment_window = Window.partitionBy("equipment_id").orderBy("span_start")
    gap_seconds = seconds_between(
        F.lag("last_alert_at").over(equipment_window), F.col("first_alert_at")
    )
    incident_start = F.when(
        gap_seconds.isNull() | (gap_seconds > SESSION_GAP_SECONDS),
        F.col("first_alert_at"),
    )
    spans_df = (
        warehouse.table(tables.ALERT_SPANS)
        .read()
        .withColumn("opened_at", incident_start)
    )
    return (
        spans_df.withColumn("started_at", F.max("opened_at").over(equipment_window))
        .groupBy("equipment_id", "started_at")
        .agg(
            F.max("last_alert_at").alias("last_alert_at"),
            F.sum("alerts").alias("alerts"),
        )
    )


def _aggregate_alert_spans(alerts: DataFrame) -> DataFrame:
    span_start = F.window("timestamp", f"{SESSION_GAP_SECONDS} seconds")["start"].alias(
        "span_start"
    )
    return alerts.groupBy("equipment_id", span_start).agg(
        F.min("timestamp").alias("first_alert_at"),
        F.max("timestamp").alias("last_alert_at"),
        F.count("*").alias("alerts"),
    )
