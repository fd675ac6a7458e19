"""Shared helpers for reading streaming sources and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seamline.sources.datasets import SCHEMAS
from seamline.sources.warehouse import Warehouse


def read_dataset_stream(
    spark: SparkSession, name: str, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files under ``source_dir`` as a stream, using the named dataset's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume a checkpointed query that passes each micro-batch's new or updated rows to ``write_batch``.

    ``trigger_interval`` is a duration such as ``"5 minutes"``. Without it, the query processes available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.queryName(f"{warehouse.database}_{name}")
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )
