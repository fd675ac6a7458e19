"""Tests that lookup joins match a plain join, broadcast only small tables, and otherwise salt skewed keys."""

import pytest
from pyspark.sql import functions as F

from seamline.cluster.lookups import lookup_join
from seamline.cluster.scratch import written
from tests.support import assert_rows_equal, frame, get_physical_plan

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize("limit", ["10MB", "-1"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(settings, how, limit):
    settings({BROADCAST_LIMIT: limit})
    mine_ids = [None, *range(300)]
    duplicates = [(3, "Day"), (4, "Day"), (None, "Day")] * 1000
    df = frame(
        [(mine_id, "Day") for mine_id in mine_ids] + duplicates,
        "mine int, shift string",
    ).repartition(5)
    lookup_df = frame(
        [(mine_id, "Day", f"#{mine_id}") for mine_id in mine_ids[::2]],
        "mine int, shift string, name string",
    )
    join_keys = ["mine", "shift"]
    assert_rows_equal(
        lookup_join(df, lookup_df, join_keys, how), df.join(lookup_df, join_keys, how)
    )


@pytest.mark.parametrize(
    ("columns", "sources"),
    [(["mine"], 32), (["mine", "id"], 1)],
    ids=["copies", "one source"],
)
def test_skewed_key_is_spread_across_partitions(spark, settings, columns, sources):
    settings(
        {
            BROADCAST_LIMIT: "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    skewed_df = (
        spark.range(90_000, numPartitions=sources)
        .withColumn("mine", skewed_key)
        .select(*columns)
    )
    joined_df = lookup_join(skewed_df, spark.range(5000).toDF("mine"), ["mine"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 9_000


def test_broadcast_decision_uses_uncompressed_lookup_size(spark, settings):
    settings({BROADCAST_LIMIT: "1m"})
    for note_length, expect_salted in ((1, False), (5000, True)):
        lookup_df = written(
            spark.range(1000).withColumn("note", F.repeat(F.lit("x"), note_length))
        )
        assert (
            "salt#"
            in get_physical_plan(lookup_join(spark.range(10), lookup_df, ["id"]))
        ) == expect_salted
