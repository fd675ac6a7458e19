"""Sorting, row numbering, and deduplication and aggregation by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline.cluster.scratch import written

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def sort_rows(rows: DataFrame, *sort_cols: str) -> DataFrame:
    """Prepend a consecutive, 1-based ``row_no``, ordered by ``sort_cols`` ascending with nulls first.

    Rows are range partitioned and sorted in parallel, then each partition's row indexes are offset by the
    row count of the preceding partitions. Ties are broken by source partition ID to avoid skew from equal
    rows. Range boundaries are sampled, so the result is materialized before it is counted and numbered.
    """
    salted_sort_cols = (*sort_cols, "source_task")
    sorted_df = written(
        rows.withColumn("source_task", F.spark_partition_id())
        .orderBy(*salted_sort_cols)
        .withColumns(
            {
                "range_no": F.spark_partition_id(),
                "place": F.monotonically_increasing_id().bitwiseAND(
                    (1 << _ROW_BITS) - 1
                ),
            }
        )
        .drop("source_task")
    )
    # One row per partition, so at most spark.sql.shuffle.partitions rows.
    partition_counts_df = sorted_df.groupBy("range_no").count()
    offset = F.sum("count").over(Window.orderBy("range_no")) - F.col("count")
    offsets_df = partition_counts_df.select("range_no", offset.alias("rows_before"))
    row_no = (F.col("rows_before") + F.col("place") + 1).alias("row_no")
    return sorted_df.join(F.broadcast(offsets_df), "range_no").select(
        row_no, *rows.columns
    )


def sort_daily_rows(daily_df: DataFrame, *sort_cols: str) -> DataFrame:
    """Number rows like ``sort_rows``, for input with one row per date, which fits in a single partition."""
    row_no = F.row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
    return daily_df.select(row_no.alias("row_no"), *daily_df.columns)


def get_latest_days(
    daily_df: DataFrame, n: int = 30, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the latest ``n`` rows of each series, with no date cutoff."""
    if not keys:
        return daily_df.orderBy(F.desc("date")).limit(n)
    recency_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("date"))
    )
    return (
        daily_df.withColumn("age", recency_rank).filter(F.col("age") <= n).drop("age")
    )


def newest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``version`` columns.

    Uses an aggregation, so hot keys are reduced map-side and it can be reapplied to its own output.
    """
    value_cols = [name for name in rows.columns if name not in (*key, *version)]
    latest_df = rows.groupBy(*key).agg(
        F.max(F.struct(*version, *value_cols)).alias("newest")
    )
    return latest_df.select(*key, "newest.*").select(*rows.columns)


def totals_per_key(rows: DataFrame, **aggregates: Callable[[str], Column]) -> DataFrame:
    """Aggregate each named column with its given function, grouping by all remaining columns."""
    key = [name for name in rows.columns if name not in aggregates]
    return rows.groupBy(*key).agg(
        *(aggregate(name).alias(name) for name, aggregate in aggregates.items())
    )
