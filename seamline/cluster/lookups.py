"""Join raw rows with potentially skewed keys to a lookup table that grows with the data.

Most operators aggregate by key before joining, which removes the skew. This module is for those that
cannot pre-aggregate because they need a lookup value for every row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.cluster.scratch import written
from seamline.cluster.session import get_num_shuffle_partitions, get_conf_bytes

# Fraction of rows sampled to detect hot keys. It affects the query plan, never the result.
SAMPLE_FRACTION = 0.01

# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
SALTS_PER_TASK = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left, inner, semi or anti join ``df`` to ``lookup_df``, which must have one row per join key.

    The lookup table is scanned for its size, so it should be cheap to read twice. If it fits the session's
    broadcast threshold, it is broadcast to avoid a shuffle. Otherwise ``df`` is shuffled once with its hot keys
    salted. Hot keys are detected by sampling, unless ``key_counts`` provides the row ``count`` for each key.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(key), how)
    if key_counts is None:
        key_counts = written(
            df.select(*key).sample(SAMPLE_FRACTION, seed=0).groupBy(*key).count()
        )
    return _salted_join(df, lookup_df, list(key), how, _find_hot_keys(key_counts, key))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast threshold. Spark's estimate uses much smaller compressed file sizes."""
    threshold = get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold", "10MB"
    )
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    return threshold > 0 and (df.agg(size_bytes).first()[0] or 0) <= threshold


def _find_hot_keys(key_counts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return salt counts for keys that need multiple salts. Fewer than ``SALTS_PER_TASK`` keys per task qualify."""
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    rows_per_salt = max(
        1.0,
        total_rows
        / (SALTS_PER_TASK * get_num_shuffle_partitions(key_counts.sparkSession)),
    )
    num_salts = F.ceil(F.col("count") / rows_per_salt).cast("int")
    return key_counts.filter(num_salts > 1).select(*key, num_salts.alias("salts"))


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: list[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count, replicating lookup rows only for hot keys.

    The salt is a hash of the row's values and its input partition ID. This keeps even identical rows as
    distributed as they were in the input, and stays deterministic when a task is retried after executor loss.
    """
    hot_keys = F.broadcast(hot_keys)
    num_salts = F.coalesce("salts", F.lit(1))
    hashable_columns = [name for name, dtype in df.dtypes if "map<" not in dtype]
    salt = F.pmod(
        F.xxhash64(*hashable_columns, F.spark_partition_id()), num_salts
    ).cast("int")
    salted_df = df.join(hot_keys, key, "left").withColumn("salt", salt)
    replicated_df = lookup_df.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts"), [*key, "salt"], how)
        .drop("salt")
    )
