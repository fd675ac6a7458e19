"""Tests that results stay correct when an executor is lost partway through the final stage."""

import pytest
from pyspark.sql import functions as F

from seamline.cluster.lookups import lookup_join
from seamline.cluster.scratch import checkpointed, written
from seamline.operators.ordering import sort_rows
from tests.support import assert_rows_equal


def collect_with_executor_loss(df):
    """Run half of the final stage's tasks, drop all shuffle outputs and cached blocks, then run the rest."""
    sc, rdd = df.sparkSession.sparkContext, df.rdd
    partition_ids = list(range(rdd.getNumPartitions()))
    assert len(partition_ids) > 1
    rows_before_loss = sc.runJob(rdd, list, partition_ids[::2])

    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in sc._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    return rows_before_loss + sc.runJob(rdd, list, partition_ids[1::2])


@pytest.fixture
def reports(spark, settings):
    """Return shuffled rows, a third of them identical, with broadcast joins and partition coalescing disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    return (
        spark.range(6000)
        .select(skewed_key.alias("mine"), "id")
        .repartition(5, "id")
        .drop("id")
    )


def test_salted_join_does_not_drop_or_duplicate_rows(spark, reports):
    lookup_df = spark.range(400).select(
        F.col("id").alias("mine"), F.col("id").cast("string").alias("name")
    )
    assert_rows_equal(
        collect_with_executor_loss(lookup_join(reports, lookup_df, ["mine"])),
        reports.join(lookup_df, "mine", "left"),
    )


def test_row_numbers_stay_consecutive_and_ordered(reports):
    expected = enumerate(sorted(row.mine for row in reports.collect()), start=1)
    assert_rows_equal(collect_with_executor_loss(sort_rows(reports, "mine")), expected)


@pytest.mark.parametrize("cut_lineage", [checkpointed, written])
def test_dataframe_with_truncated_lineage_survives_executor_loss(reports, cut_lineage):
    assert_rows_equal(collect_with_executor_loss(cut_lineage(reports)), reports)
