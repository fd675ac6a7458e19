"""Helpers for creating a Spark session, reading its configuration and running jobs concurrently."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning defaults. They do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce a small cached batch into a few partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("seamline").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Check whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_conf_bytes(spark: SparkSession, name: str, default: str) -> int:
    """Read a size config, such as ``10MB`` or ``4g``, and convert it to bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name, default).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def heap_per_task(spark: SparkSession) -> int:
    """Return the executor heap available to each concurrent task, in bytes."""
    if is_local_mode(spark):
        return (
            get_conf_bytes(spark, "spark.driver.memory", "1g")
            // spark.sparkContext.defaultParallelism
        )
    return get_conf_bytes(spark, "spark.executor.memory", "1g") // int(
        spark.conf.get("spark.executor.cores", "8")
    )


def get_num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session config for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def override_shuffle_partitions(
    spark: SparkSession, num_partitions: int | None
) -> AbstractContextManager[None]:
    """Override the shuffle partition count within a ``with`` block, unless ``num_partitions`` is ``None``.

    A streaming query started in the block keeps that many state partitions for the lifetime of its checkpoint.
    """
    return setting(
        spark, _SHUFFLE_PARTITIONS, num_partitions or get_num_shuffle_partitions(spark)
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int | None = None
) -> list[T]:
    """Run a few independent actions concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
