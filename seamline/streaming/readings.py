"""Streaming ingestion of sensor readings into the warehouse."""

from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seamline.cluster.lookups import fits_broadcast
from seamline.cluster.scratch import cached
from seamline.cluster.sizing import MOST_TASK_ROWS, estimate_num_partitions
from seamline.functions.dates import calendar_date, midnight
from seamline.functions.measures import has_alert
from seamline.operators.scans import nullify_non_finite_readings
from seamline.schemas import SENSOR_COLUMNS
from seamline.sources import tables
from seamline.sources.sensor_csv import parse_file_lines
from seamline.sources.text import read_lines_stream
from seamline.sources.warehouse import LOAD_ID_COL, Warehouse
from seamline.streaming.runner import start

_LOAD_SERIES = "sensor-stream"


def ingest_sensor_files(
    warehouse: Warehouse,
    source_dir: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest each new CSV file in ``source_dir`` exactly once, quarantining invalid lines."""
    readings_table = warehouse.table(tables.STREAMED_READINGS)
    rejected_table = warehouse.table(tables.REJECTED_LINES)

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        parsed = parse_file_lines(lines_df)
        with cached(parsed.frame):
            readings_table.append_batch(parsed.accepted, batch_id, _LOAD_SERIES)
            rejected_table.append_batch(parsed.rejected, batch_id, _LOAD_SERIES)

    return start(
        warehouse,
        "sensor_files",
        read_lines_stream(warehouse.spark, source_dir, files_per_batch),
        write_batch,
        trigger_interval,
    )


def summarize_ingested_files(warehouse: Warehouse) -> DataFrame:
    """Return each streamed file's accepted, rejected and alert counts and its first and last reading times."""
    readings_df = warehouse.table(tables.STREAMED_READINGS).read()
    rejected_df = (
        warehouse.table(tables.REJECTED_LINES)
        .scan()
        .filter(F.col(LOAD_ID_COL).startswith(_LOAD_SERIES))
    )
    return (
        readings_df.unionByName(
            rejected_df.select("file_name", "reason"), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            F.count("timestamp").alias("accepted"),
            F.count("reason").alias("rejected"),
            F.count_if(has_alert()).alias("alerts"),
            F.min("timestamp").alias("first_reading"),
            F.max("timestamp").alias("last_reading"),
        )
    )


def store_distinct_readings(
    warehouse: Warehouse, sensors: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and append readings, regardless of how late the duplicates arrive.

    Deduplicating in the state store would retain a second copy of every reading indefinitely. Instead, each
    micro-batch is checked against the table's rows for the same dates, which also makes replays idempotent.
    """
    table = warehouse.table(tables.DISTINCT_READINGS)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        daily_counts = _count_rows_per_day(batch_df)
        days_df = _build_day_offsets(batch_df.sparkSession, daily_counts).select(
            midnight(F.date_from_unix_date("day")).alias("timestamp")
        )
        table.append_rows(
            _get_new_readings(batch_df, table.read_same_days(days_df), daily_counts),
            rebalance=False,
        )

    return start(
        warehouse,
        "distinct_readings",
        nullify_non_finite_readings(sensors).select(*SENSOR_COLUMNS),
        write_batch,
        trigger_interval,
    )


def _get_new_readings(
    batch_df: DataFrame, existing_df: DataFrame, batch_daily_counts: Counter[int]
) -> DataFrame:
    """Return the distinct readings in ``batch_df`` that are not in ``existing_df``, range-partitioned by day.

    A single shuffle co-locates duplicates from both inputs and partitions the rows for writing.
    """
    if batch_daily_counts.total() <= MOST_TASK_ROWS and fits_broadcast(batch_df):
        # For a small batch, filter existing rows with a broadcast semi join so only the matches are shuffled.
        join_conditions = [
            F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
            for name in SENSOR_COLUMNS
        ]
        existing_df = existing_df.alias("old").join(
            F.broadcast(batch_df.alias("new")), join_conditions, "left_semi"
        )
        daily_counts = batch_daily_counts
    else:
        daily_counts = batch_daily_counts + _count_rows_per_day(existing_df)
    combined_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
        existing_df.withColumn("is_new", F.lit(False))
    )
    return (
        _partition_by_day_range(combined_df, daily_counts)
        .groupBy("task", *SENSOR_COLUMNS)
        .agg(F.every("is_new").alias("is_new"))
        .filter("is_new")
    )


def _count_rows_per_day(readings: DataFrame) -> Counter[int]:
    """Count readings per day, keyed by days since the Unix epoch so that mistyped years are also handled."""
    return Counter(
        dict(readings.groupBy(F.unix_date(calendar_date())).count().collect())
    )


def _build_day_offsets(spark: SparkSession, daily_counts: Counter[int]) -> DataFrame:
    """Return each ``day`` with its row count (``day_rows``) and the total for all prior days (``earlier_rows``)."""
    days = sorted(daily_counts)
    row_counts = [daily_counts[day] for day in days]
    columns = {
        "day": days,
        "day_rows": row_counts,
        "earlier_rows": [0, *accumulate(row_counts)][:-1],
    }
    return spark.createDataFrame(
        pa.table(columns), "day int, day_rows bigint, earlier_rows bigint"
    ).coalesce(1)


def _partition_by_day_range(
    readings: DataFrame, daily_counts: Counter[int]
) -> DataFrame:
    """Range-partition readings evenly by day, co-locating duplicates. ``task`` holds the partition ID.

    Range boundaries come from ``daily_counts``, which avoids the extra sampling pass of ``repartitionByRange``.
    A day that spans multiple partitions is split by a hash of timestamp and equipment ID.
    """
    spark = readings.sparkSession
    total_rows = daily_counts.total()
    num_partitions = estimate_num_partitions(spark, total_rows)
    position = F.col("earlier_rows") + F.pmod(
        F.xxhash64("timestamp", "equipment_id"), F.col("day_rows")
    )
    return (
        readings.withColumn("day", F.unix_date(calendar_date()))
        .join(F.broadcast(_build_day_offsets(spark, daily_counts)), "day", "left")
        .select(
            *readings.columns,
            (position * num_partitions / total_rows).cast("int").alias("task"),
        )
        .repartitionById(num_partitions, "task")
    )
