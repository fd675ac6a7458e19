"""Cluster mines by production volume, variability and grade so that charts compare similar mines."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.cluster.scratch import checkpointed
from seamline.cluster.session import run_concurrently
from seamline.functions.measures import GRADE_RANGE
from seamline.operators.production import (
    filter_positive_tons,
    log_total_aggs,
    mean_grade_from_totals,
)

CLUSTERING_FEATURES = ("mean_production", "variation", "mean_grade")

MIN_DAYS = 30


def build_mine_features(logs_df: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Compute mean daily output, its coefficient of variation and mean valid grade for mines with enough history."""
    grade = F.col("quality_grade")
    return (
        filter_positive_tons(logs_df)
        .withColumn("quality_grade", F.when(grade.between(*GRADE_RANGE), grade))
        .groupBy("mine_id", "date")
        .agg(*log_total_aggs())
        .groupBy("mine_id")
        .agg(
            F.count("*").alias("days"),
            F.avg("tons").alias("mean_production"),
            (F.stddev_pop("tons") / F.avg("tons")).alias("variation"),
            mean_grade_from_totals().alias("mean_grade"),
        )
        .filter((F.col("days") >= min_days) & F.col("mean_grade").isNotNull())
        .drop("days")
    )


def assign_peer_groups(
    features_df: DataFrame, num_groups: int = 4, num_inits: int = 3
) -> DataFrame:
    """Add ``peer_group`` using k-means on standardized features, keeping the lowest-cost of ``num_inits`` runs."""
    mines_df = checkpointed(features_df.sortWithinPartitions("mine_id"))
    stats = mines_df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in CLUSTERING_FEATURES)
    ).first()
    # Skip features that are constant up to floating-point error, since they cannot separate mines.
    standardized = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(CLUSTERING_FEATURES, stats)
        if stddev and stddev > 1e-12 * (1 + abs(mean))
    ]
    if not standardized:
        return mines_df.withColumn("peer_group", F.lit(0))
    vectors_df = mines_df.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    fit_jobs = [
        partial(
            KMeans(k=num_groups, seed=seed, predictionCol="peer_group").fit, vectors_df
        )
        for seed in range(num_inits)
    ]
    best_model = min(
        run_concurrently(features_df.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(vectors_df).drop("features")
