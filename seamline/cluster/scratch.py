"""Materialize intermediate results so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from seamline.cluster import paths
from seamline.cluster.session import is_local_mode

# Tracks the scratch table paths that ``written`` creates while ``materialize_and_clean_up`` builds a DataFrame.
_new_tables: ContextVar[list[str]] = ContextVar("new_tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder for as long as the process lives.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="seamline-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving its partitions and their row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back. The table is deleted when the application exits.

    Unlike a checkpoint, the result is compressed, supports column pruning and has accurate size statistics.
    """
    spark = df.sparkSession
    path = paths.create_temp_folder(spark, get_checkpoint_dir(spark), "table")
    _new_tables.get([]).append(path)
    df.write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    build: Callable[[], DataFrame], keep: Callable[[DataFrame], DataFrame] = written
) -> DataFrame:
    """Build a DataFrame, materialize it with ``keep``, then delete the scratch tables that ``build`` created."""
    scratch_paths: list[str] = []
    token = _new_tables.set(scratch_paths)
    try:
        df = build()
    finally:
        _new_tables.reset(token)
    result = keep(df)
    for path in scratch_paths:
        file_system, jvm_path = paths.resolve(df.sparkSession, path)
        file_system.delete(jvm_path, True)
    return result


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed from its lineage."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()
