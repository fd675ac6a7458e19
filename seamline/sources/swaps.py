"""Atomic, crash-safe overwrites of warehouse tables.

Overwriting a Parquet partition deletes the old files before the new ones are moved in. To avoid data loss, new
rows for one or more tables are written to a staging directory and then committed with a single marker file.
Tables are unchanged until the commit. After it, reads see the staged rows, and if this run does not apply
a table's change, the next write to that table does.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seamline.cluster import paths

_COMMITTED = "committed"


@dataclass(frozen=True)
class StagedChange:
    """The change to one table in a swap: its new rows and the partitions to drop without replacement."""

    spark: SparkSession
    folder: str

    def save(self, df: DataFrame) -> None:
        df.write.parquet(f"{self.folder}/rows")

    def rows(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/rows")

    def save_dropped(self, partitions: Iterable[str]) -> None:
        paths.write_bytes(
            self.spark, f"{self.folder}/dropped", "\n".join(partitions).encode()
        )

    def dropped(self) -> list[str]:
        return (
            paths.read_bytes(self.spark, f"{self.folder}/dropped").decode().splitlines()
        )

    def save_refilled(self, partitions: Iterable[str]) -> None:
        paths.write_bytes(
            self.spark, f"{self.folder}/refilled", "\n".join(partitions).encode()
        )

    def refilled(self) -> list[str]:
        """Return the partitions marked for overwrite that receive new rows, or ``[]`` if no list was saved."""
        path = f"{self.folder}/refilled"
        return (
            paths.read_bytes(self.spark, path).decode().splitlines()
            if paths.exists(self.spark, path)
            else []
        )

    def mark_applied(self) -> None:
        paths.touch(self.spark, f"{self.folder}/applied")

    def is_pending(self) -> bool:
        return paths.exists(self.spark, self.folder) and not paths.exists(
            self.spark, f"{self.folder}/applied"
        )


class Swap:
    """An overwrite transaction staged under a warehouse's ``swaps`` directory.

    Exiting the context manager deletes the staging directory, unless a committed change is still pending.
    """

    def __init__(self, spark: SparkSession, swaps_dir: str):
        self.spark = spark
        self._folder = f"{swaps_dir}/swap-{uuid.uuid4().hex}"
        self._changes: list[StagedChange] = []

    def __enter__(self) -> "Swap":
        return self

    def __exit__(self, *_) -> None:
        file_system, commit_marker = paths.resolve(
            self.spark, f"{self._folder}/{_COMMITTED}"
        )
        if not (
            file_system.exists(commit_marker)
            and any(change.is_pending() for change in self._changes)
        ):
            file_system.delete(commit_marker, False)
            file_system.delete(commit_marker.getParent(), True)

    def change_of(self, table_name: str) -> StagedChange:
        self._changes.append(StagedChange(self.spark, f"{self._folder}/{table_name}"))
        return self._changes[-1]

    def commit(self) -> None:
        """Commit all staged changes atomically."""
        paths.touch(self.spark, f"{self._folder}/{_COMMITTED}")


def get_pending_change(
    spark: SparkSession, swaps_dir: str, table_name: str
) -> StagedChange | None:
    """Return the table's committed but unapplied change, if any.

    There is at most one, because every write applies the pending change first.
    """
    for swap_name in paths.list_child_names(spark, swaps_dir):
        change = StagedChange(spark, f"{swaps_dir}/{swap_name}/{table_name}")
        if (
            paths.exists(spark, f"{swaps_dir}/{swap_name}/{_COMMITTED}")
            and change.is_pending()
        ):
            return change
    return None
