"""The warehouse: a catalog database of partitioned Parquet tables and their write operations.

Existing rows are only replaced through a swap (see ``swaps``), so a failed job or an interrupted write
cannot lose data. There is no locking: each table must have only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seamline.cluster import paths
from seamline.cluster.scratch import cached, scratch_path
from seamline.functions.dates import Day, calendar_date, date_literal
from seamline.schemas import STORED_DATE_COL
from seamline.sources.swaps import Swap, get_pending_change

LOAD_ID_COL = "load_id"

# Fan-in for tiered compaction: numbered loads are merged in groups of this size at each tier.
LOADS_PER_MERGE = 16

# A partition is worth compacting if it has multiple files with an average size below this threshold.
SMALL_FILE_BYTES = 8 << 20


@dataclass(frozen=True)
class TimePartitioning:
    """Partitions a table by the month or year of a date or timestamp column."""

    column: str
    period: str = "month"
    type = "date"

    @property
    def name(self) -> str:
        return f"{self.period}_start"

    def value(self) -> Column:
        return F.trunc(calendar_date(self.column), self.period)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    ``order_by`` sorts rows within each file, so range scans can skip data using Parquet statistics.
    Spark pushes down filters on dates but not on TIMESTAMP_NTZ, so ``date_of`` names a timestamp column whose
    date is also stored. ``by_load`` partitions the table by load ID, which makes ``Table.append_once``
    idempotent. With ``combine``, a key may appear in multiple loads, and its rows are merged into one on
    read. Updating such a table writes only the new rows, however old their dates are.
    """

    name: str
    schema: str
    order_by: tuple[str, ...] = ()
    divided: TimePartitioning | None = None
    by_load: bool = False
    date_of: str | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None

    @property
    def stored_schema(self) -> str:
        return f"{self.schema}, {STORED_DATE_COL} date" if self.date_of else self.schema

    @property
    def partition_types(self) -> dict[str, str]:
        types = {self.divided.name: self.divided.type} if self.divided else {}
        return {**types, LOAD_ID_COL: "string"} if self.by_load else types


class Table:
    """A warehouse table. Writes resolve columns by name and ignore any that are not in the schema.

    Partitions are identified by their Hive-style path, such as ``month_start=2024-03-01/load_id=batch-7``.
    """

    def __init__(self, warehouse: "Warehouse", spec: TableSpec):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.name = f"{warehouse.database}.{spec.name}"
        self.location = f"{warehouse.location}/{spec.name}"
        self.spec = spec
        self.schema = StructType.fromDDL(spec.schema)

    def create(self) -> None:
        """Create the table if it is not in the catalog, recovering any data written by earlier runs."""
        if self.spark.catalog.tableExists(self.name):
            return
        has_files = bool(paths.list_child_names(self.spark, self.location))
        paths.make_folder(self.spark, self.location)
        partition_ddl = ", ".join(
            f"{name} {data_type}"
            for name, data_type in self.spec.partition_types.items()
        )
        partition_clause = f"PARTITIONED BY ({partition_ddl})" if partition_ddl else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.spec.stored_schema}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} LOCATION :location",
            args={"location": self.location},
        )
        if partition_ddl and has_files:
            self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        """Return all current rows."""
        return self._combined(self.scan())

    def scan(self) -> DataFrame:
        """Return the rows as stored, including the layout columns used for partition pruning and data skipping."""
        stored_df = self.spark.table(self.name)
        change = get_pending_change(
            self.spark, self.warehouse.swaps_folder, self.spec.name
        )
        if change is None:
            return stored_df
        staged_df = change.rows(stored_df.schema)
        if not self.spec.partition_types:
            return staged_df
        replaced = self._partitions_in(staged_df).union(change.dropped())
        return stored_df.filter(
            ~_build_in_predicate(self._partition_name(), "string", replaced)
        ).unionByName(staged_df)

    def scan_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """Like ``scan``, but restricted to the given partitions."""
        return self.scan().filter(
            _build_in_predicate(self._partition_name(), "string", partitions)
        )

    def read_alongside(self, batch_df: DataFrame) -> DataFrame:
        """Return all rows in the time partitions that ``batch_df`` touches."""
        (period_starts,) = _collect_distinct_strings(
            batch_df, self.spec.divided.value()
        )
        return self._combined(self._scan_divisions(period_starts))

    def read_same_days(self, batch_df: DataFrame) -> DataFrame:
        """Return all rows for the dates present in ``batch_df``. The table spec must set ``date_of``."""
        period_starts, dates = _collect_distinct_strings(
            batch_df, self.spec.divided.value(), calendar_date(self.spec.date_of)
        )
        return self._combined(
            self._scan_divisions(period_starts).filter(
                _build_in_predicate(STORED_DATE_COL, "date", dates)
            )
        )

    def is_empty(self) -> bool:
        """Return whether the table is empty, stopping at the first row found."""
        return self.scan().isEmpty()

    def partitions(self) -> set[str]:
        """Return the partitions registered in the catalog."""
        if not self.spec.partition_types:
            return set()
        return {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def periods(self) -> DataFrame:
        """Return the start date of each period of a time-partitioned table, using only catalog metadata."""
        name = self.spec.divided.name
        period_starts = {
            partition.split("/")[0].removeprefix(f"{name}=")
            for partition in self.partitions()
        }
        start_dates = (
            F.lit(sorted(period_starts)).cast("array<string>").try_cast("array<date>")
        )
        return self.spark.range(1, numPartitions=1).select(
            F.explode(start_dates).alias(name)
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that ``df`` would be written to. The table must be partitioned by time only."""
        if self.spec.by_load or not self.spec.divided:
            raise ValueError(
                f"The partitions of {self.name} do not follow from its rows"
            )
        return self._partitions_in(
            df.select(self.spec.divided.value().alias(self.spec.divided.name))
        )

    def partitions_between(self, start: Day, end: Day) -> set[str]:
        """Return the existing partitions whose period overlaps the date range."""
        partitioning = self.spec.divided
        overlaps = F.col(partitioning.name).between(
            F.trunc(date_literal(start), partitioning.period), date_literal(end)
        )
        return self._partitions_in(self.scan().filter(overlaps))

    def fragmented_partitions(self) -> set[str]:
        """Return the partitions that consist of multiple small files."""
        stats = {
            name: paths.get_file_count_and_size(self.spark, f"{self.location}/{name}")
            for name in self.partitions()
        }
        return {
            name
            for name, (num_files, size) in stats.items()
            if num_files > 1 and size < num_files * SMALL_FILE_BYTES
        }

    def append_rows(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append rows without deduplicating.

        Without ``rebalance``, each task writes its own rows, so it should hold many rows from few table partitions.
        """
        self.finish_swap()
        self._write(
            self._laid_out(df, uuid.uuid4().hex), overwrite=False, rebalance=rebalance
        )

    def append_once(self, df: DataFrame, load_id: str, rebalance: bool = True) -> None:
        """Append a load idempotently: writing the same load again overwrites it instead of duplicating it."""
        if not self.spec.by_load:
            raise ValueError(f"{self.name} does not keep loads apart")
        if not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
            raise ValueError(f"Not a plain name for a load: {load_id!r}")
        self.finish_swap()
        self._write(self._laid_out(df, load_id), overwrite=True, rebalance=rebalance)

    def append_batch(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        series: str = "batch",
        rebalance: bool = True,
    ) -> None:
        """Idempotently append to a series of loads in which only the latest can be replayed, as in a stream.

        ``batch_id`` starts at 0 and defaults to the next ID. Earlier loads are compacted in tiers,
        so both the number of loads and the write amplification grow only logarithmically.
        """
        if batch_id is None:
            batch_id = 1 + max(self._numbered_loads(series), default=-1)
        tier_size = 1
        while batch_id and batch_id % (tier_size * LOADS_PER_MERGE) == 0:
            tier_size *= LOADS_PER_MERGE
        if tier_size > 1:
            loads_to_compact = [
                load
                for load in self._numbered_loads(series)
                if batch_id - tier_size <= load < batch_id
            ]
            self.compact(
                [f"{series}-{load}" for load in loads_to_compact],
                f"{series}-{batch_id - 1}",
            )
        self.append_once(df, f"{series}-{batch_id}", rebalance)

    def compact(self, load_ids: Sequence[str], target_load_id: str) -> None:
        """Compact the given loads into one with fewer files. They must not be replayed afterwards."""
        self.finish_swap()
        source_partitions = {
            name
            for name in self.partitions()
            if _parse_load_id(name) in (*load_ids, target_load_id)
        }
        self._swap_in(
            self._combined(self.scan_partitions(source_partitions)),
            source_partitions,
            target_load_id,
        )

    def replace_partitions(
        self, df: DataFrame, extra_partitions: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions that ``df`` touches and drop any ``extra_partitions`` that receive no rows."""
        if self.spec.by_load or not self.spec.divided:
            raise ValueError(f"{self.name} has no partitions that can be replaced")
        self._swap_in(df, extra_partitions)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.finish_swap()
        self._swap_in(df, self.partitions(), uuid.uuid4().hex)

    def merge(
        self, batch_df: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions that ``batch_df`` touches with ``combine(existing rows, batch_df)``.

        ``combine`` must return a row for every key in the batch. The swap is skipped if all partitions are new.
        """
        self.finish_swap()
        with cached(batch_df):
            affected_partitions = self.partitions_of(batch_df)
            merged_df = combine(
                self._combined(self.scan_partitions(affected_partitions)), batch_df
            )
            if affected_partitions & self.partitions():
                self.replace_partitions(merged_df)
            else:
                self._write(self._laid_out(merged_df), overwrite=True)

    def upsert(self, batch_df: DataFrame, key: Sequence[str]) -> None:
        """Insert ``batch_df``, replacing existing rows with a matching key and preserving all others.

        The key must be non-null and include the source column of the time partitioning.
        """
        if self.spec.divided.column not in key:
            raise ValueError(
                f"A key of {self.name} must include {self.spec.divided.column}"
            )
        self.merge(
            batch_df,
            lambda target, source: target.join(source, list(key), "left_anti").union(
                self._conform(source)
            ),
        )

    def replace_dates(self, batch_df: DataFrame) -> None:
        """Overwrite the dates present in ``batch_df``. Other dates are preserved, including those in between."""
        self.upsert(batch_df, ["date"])

    def stage(
        self,
        swap: Swap,
        df: DataFrame,
        replacing: Iterable[str] = (),
        load_id: str | None = None,
    ) -> None:
        """Stage ``df`` to replace the partitions it touches and those listed in ``replacing``."""
        self.finish_swap()
        change = swap.change_of(self.spec.name)
        storage_df = self._laid_out(df, load_id)
        replacing = set(replacing)
        if replacing:
            # Observe which partitions receive rows during the write to avoid reading the data back.
            observation = Observation()
            partition_cols = ", ".join(self.spec.partition_types)
            names_sql = f"transform(collect_set(struct({partition_cols})), found -> {self._partition_name('found.')}) AS names"
            change.save(storage_df.observe(observation, F.expr(names_sql)))
            rewritten_partitions = replacing.intersection(observation.get["names"])
        else:
            change.save(storage_df)
            rewritten_partitions = set()
        change.save_refilled(rewritten_partitions)
        change.save_dropped(replacing - rewritten_partitions)

    def finish_swap(self) -> set[str]:
        """Apply any pending committed swap to the table's files. Safe to retry after an interruption.

        Returns the partitions in the swap's ``replacing`` set that were rewritten rather than dropped.
        """
        change = get_pending_change(
            self.spark, self.warehouse.swaps_folder, self.spec.name
        )
        if change is None:
            return set()
        self._write(change.rows(self.spark.table(self.name).schema), overwrite=True)
        for partition in change.dropped():
            self._drop_partition(partition)
        change.mark_applied()
        return set(change.refilled())

    def _swap_in(
        self, df: DataFrame, replacing: Iterable[str] = (), load_id: str | None = None
    ) -> None:
        """Write ``df`` through a swap, or directly if the table is partitioned and has no files to protect."""
        self.finish_swap()
        if self.spec.partition_types and not paths.list_child_names(
            self.spark, self.location
        ):
            self._write(self._laid_out(df, load_id), overwrite=True)
            return
        with self.warehouse.swap() as swap:
            self.stage(swap, df, replacing, load_id)
            swap.commit()
            self.finish_swap()

    def _combined(self, stored_df: DataFrame) -> DataFrame:
        df = stored_df.select(*self.schema.names)
        return self.spec.combine(df) if self.spec.combine else df

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )

    def _laid_out(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Conform ``df`` to the table schema and add the derived date and partition columns."""
        layout_cols = (
            {STORED_DATE_COL: calendar_date(self.spec.date_of)}
            if self.spec.date_of
            else {}
        )
        if self.spec.divided:
            layout_cols[self.spec.divided.name] = self.spec.divided.value()
        if self.spec.by_load:
            layout_cols[LOAD_ID_COL] = F.lit(load_id)
        return self._conform(df).withColumns(layout_cols)

    def _partition_name(self, prefix: str = "") -> str:
        """Build a SQL expression for a row's partition name. ``prefix`` qualifies the column references."""
        return " || '/' || ".join(
            f"'{name}=' || string({prefix}{name})" for name in self.spec.partition_types
        )

    def _partitions_in(self, storage_df: DataFrame) -> set[str]:
        partitions_df = storage_df.select(*self.spec.partition_types).distinct()
        return {
            row[0] for row in partitions_df.selectExpr(self._partition_name()).collect()
        }

    def _numbered_loads(self, series: str) -> set[int]:
        load_id_parts = (
            _parse_load_id(name).rpartition("-") for name in self.partitions()
        )
        return {
            int(batch_id) for prefix, _, batch_id in load_id_parts if prefix == series
        }

    def _scan_divisions(self, period_starts: Iterable[str]) -> DataFrame:
        return self.scan().filter(
            _build_in_predicate(
                self.spec.divided.name, self.spec.divided.type, period_starts
            )
        )

    def _drop_partition(self, name: str) -> None:
        """Empty and drop a partition. Dropping alone would leave files that partition recovery could restore."""
        partition_spec = ", ".join(
            "{} = '{}'".format(*level.split("=")) for level in name.split("/")
        )
        null_values = ", ".join(
            "NULL" for _ in StructType.fromDDL(self.spec.stored_schema)
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) SELECT {null_values} WHERE false"
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({partition_spec})"
        )

    def _write(
        self, storage_df: DataFrame, overwrite: bool, rebalance: bool = True
    ) -> None:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rebalance_cols = [self.spec.divided.name] if self.spec.divided else []
        df = storage_df.hint("rebalance", *rebalance_cols) if rebalance else storage_df
        if sort_cols := (*self.spec.partition_types, *self.spec.order_by):
            df = df.sortWithinPartitions(*sort_cols)
        df.write.insertInto(self.name, overwrite=overwrite)
        # A micro-batch writes through a cloned session, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)


class Warehouse:
    """A database whose tables, models and streaming checkpoints are stored under one shared directory."""

    def __init__(self, spark: SparkSession, location: str, database: str = "seamline"):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"Not a plain database name: {database!r}")
        self.spark = spark
        self.database = database
        self.location = paths.qualify_path(spark, location)
        self.swaps_folder = f"{self.location}/swaps"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :location",
            args={"location": self.location},
        )
        catalog_location = unquote(spark.catalog.getDatabase(database).locationUri)
        if paths.qualify_path(spark, catalog_location) != self.location:
            raise ValueError(
                f"Database {database} already lives at {catalog_location}, not at {self.location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        return cls(
            spark, scratch_path(spark, "warehouse"), f"seamline_{uuid.uuid4().hex}"
        )

    def table(self, spec: TableSpec) -> Table:
        """Return the table, creating it if it does not exist."""
        table = Table(self, spec)
        table.create()
        return table

    def swap(self) -> Swap:
        """Create a swap for staging changes to one or more tables and committing them together."""
        return Swap(self.spark, self.swaps_folder)

    def model_path(self, name: str) -> str:
        """Return the directory that holds a model's saved versions."""
        return f"{self.location}/models/{name}"

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location, kept with its tables because neither is valid without the other."""
        return f"{self.location}/checkpoints/{name}"


def _parse_load_id(partition: str) -> str:
    return partition.partition(f"{LOAD_ID_COL}=")[2]


def _collect_distinct_strings(df: DataFrame, *cols: Column) -> list[set[str]]:
    """Collect the distinct values of low-cardinality columns, such as dates or partition values.

    Values are collected as strings because PySpark cannot round-trip a date with a mistyped year such as 0224.
    """
    distinct_df = df.select(
        *(col.alias(f"value_{i}") for i, col in enumerate(cols))
    ).distinct()
    rows = distinct_df.selectExpr(
        *(f"string({name})" for name in distinct_df.columns)
    ).collect()
    return [{row[i] for row in rows} for i in range(len(cols))]


def _build_in_predicate(
    expression: str, data_type: str, values: Iterable[str]
) -> Column:
    in_list = ", ".join(f"CAST('{value}' AS {data_type})" for value in sorted(values))
    return F.expr(f"({expression}) IN ({in_list})" if in_list else "false")
