"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from seamline.cluster import paths
from seamline.cluster.lookups import lookup_join
from seamline.cluster.scratch import materialize_and_clean_up, written
from seamline.cluster.session import setting
from seamline.cluster.workers import buffer_results
from seamline.llm.ragged import CHUNK_BYTES, Ragged

# Struct column that holds the caller's columns, avoiding name collisions with an operator's intermediate columns.
INPUT_ROW_COLUMN = "input_row"

# Marks a completed table write. Spark's _SUCCESS marker can be disabled, so it is not relied on.
SUCCESS_MARKER = "_FINISHED"

# Whitespace is the ASCII space and the control characters tab through carriage return; a word is a run of anything else.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def apply_in_chunks(
    column: Column,
    func: Callable[[Ragged], pa.Array],
    return_type: DataType | str,
    dtype: np.dtype = np.uint8,
) -> Column:
    """Apply ``func`` to a column in chunks using an Arrow UDF. It must return one value per row."""

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return buffer_results(
            func(chunk)
            for batch in batches
            for chunk in Ragged.from_arrow(batch, dtype).chunks()
        )

    return process_batches(column)


def map_chunks(
    df: DataFrame,
    func: Callable[[Ragged, pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Call ``func`` with each chunk's ``text`` values and full record batch. It may return any number of rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in Ragged.from_arrow(batch["text"]).chunks():
                yield func(chunk, batch.slice(offset, len(chunk)))
                offset += len(chunk)

    return df.mapInArrow(
        lambda batches: buffer_results(process_batches(batches)), schema
    )


def nest_columns(
    df: DataFrame, input_cols: Sequence[str] = ("*",), **extra_cols: Column
) -> DataFrame:
    """Nest ``input_cols`` in the ``INPUT_ROW_COLUMN`` struct and add ``extra_cols`` as top-level columns."""
    return df.select(
        F.struct(*input_cols).alias(INPUT_ROW_COLUMN),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unnest_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the struct from ``nest_columns`` and append ``extra_cols``, which replace fields of the same name."""
    extra_names = {name.lower() for name in extra_cols}
    input_cols = [
        name
        for name in df.schema[INPUT_ROW_COLUMN].dataType.names
        if name.lower() not in extra_names
    ]
    return df.select(
        *(F.col(INPUT_ROW_COLUMN)[name].alias(name) for name in input_cols), *extra_cols
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage for the lifetime of the application."""
    with _table_write_settings(df.sparkSession):
        return written(df)


def load_or_build_table(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load the persistent table under ``folder``, building and writing it only if no earlier run completed it.

    Each attempt writes to its own subfolder, so partial output from an interrupted run is never read or overwritten.
    """
    for name in paths.list_child_names(spark, folder):
        if paths.exists(spark, f"{folder}/{name}/{SUCCESS_MARKER}"):
            return spark.read.parquet(f"{folder}/{name}")

    def write_and_reload(df: DataFrame) -> DataFrame:
        attempt_path = f"{folder}/attempt-{uuid.uuid4().hex}"
        with _table_write_settings(spark):
            df.write.parquet(attempt_path)
        paths.touch(spark, f"{attempt_path}/{SUCCESS_MARKER}")
        return spark.read.parquet(attempt_path)

    return materialize_and_clean_up(build, write_and_reload)


@contextmanager
def _table_write_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark for a table write. Shuffle files are not reused, so they are cleaned up eagerly.

    Arrow batches are capped at the chunk size because the JVM and Python each hold several copies. Some tables
    contain full texts, which Zstandard compresses much better than the default codec.
    """
    with (
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", CHUNK_BYTES),
        setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
    ):
        yield


def with_group_representative(df: DataFrame, key: str, min_rows: int = 1) -> DataFrame:
    """Add the smallest ``doc_id`` per ``key`` as ``leader``, keeping only groups with at least ``min_rows`` rows.

    Uses an aggregation and a lookup join so no task receives all rows of a hot key. ``df`` is scanned twice.
    """
    groups_df = df.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("count")
    )
    groups_df = stored(groups_df.filter(F.col("count") >= min_rows))
    return lookup_join(
        df, groups_df.drop("count"), [key], "inner", key_counts=groups_df
    )


def collect_most_frequent(
    partial_counts_df: DataFrame, limit: int, at_least: int
) -> pa.Table:
    """Sum ``count`` by ``item`` and collect at most ``limit`` of the most frequent items to the driver.

    The cutoff comes from a histogram of the counts with buckets about 1% wide. This avoids a top-k, where
    every task would send ``limit`` rows to a single node.
    """
    totals_df = partial_counts_df.groupBy("item").agg(F.sum("count").alias("count"))
    totals_df = stored(totals_df.filter(F.col("count") >= at_least))
    bucket = F.floor(F.log2("count") * 64)
    histogram = totals_df.groupBy(bucket).agg(F.count("*")).collect()
    for bucket_id, num_items in sorted(histogram, reverse=True):
        limit -= num_items
        if limit < 0:
            return totals_df.filter(bucket > bucket_id).toArrow()
    return totals_df.toArrow()


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` distinct rows with the lowest hashes, ordered by hash.

    An approximate distinct count is used to prefilter to about ``2 * limit`` hashes, so only those are shuffled.
    """
    row_hash = F.xxhash64(*df.columns)
    distinct_count = df.agg(F.approx_count_distinct(row_hash)).first()[0]
    if distinct_count > 2 * limit:
        df = df.filter(row_hash < 2**64 * 2 * limit // distinct_count - 2**63)
    return df.distinct().orderBy(row_hash, *df.columns).limit(limit)
