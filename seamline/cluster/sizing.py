"""Size shuffle partitions by row count, so that per-task memory does not grow with the input."""

import math

from pyspark.sql import DataFrame, SparkSession

# A million narrow rows take about 100 MB in a hash table or a sort.
FEWEST_TASK_ROWS = 100_000
MOST_TASK_ROWS = 1_000_000


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Choose a partition count, targeting one per core within the minimum and maximum rows per task."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(num_cores, num_rows // FEWEST_TASK_ROWS),
        math.ceil(num_rows / MOST_TASK_ROWS),
    )


def repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` before aggregating. This runs a count, so ``df`` should be cheap to read twice.

    Intended for high-cardinality keys, where Spark's map-side partial aggregation would build a hash table that
    grows with the input file and barely reduces the data.
    """
    return df.repartition(estimate_num_partitions(df.sparkSession, df.count()), *key)
