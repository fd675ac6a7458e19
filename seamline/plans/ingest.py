"""Ingest raw files into the warehouse. Invalid lines are quarantined, and a missing file only logs a warning."""

import logging
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline import schemas
from seamline.cluster import paths
from seamline.cluster.scratch import written
from seamline.cluster.session import run_concurrently
from seamline.sources import dump, tables
from seamline.sources.literals import create_literal_df
from seamline.sources.sensor_csv import read_sensor_csv
from seamline.sources.text import ParsedLines
from seamline.sources.warehouse import LOAD_ID_COL, Table, TableSpec, Warehouse

log = logging.getLogger(__name__)

MineRows = Sequence[tuple[int, str | None, str | None, str | None, str | None]]


def create_tables(warehouse: Warehouse) -> list[Table]:
    """Return the five core tables, creating any that do not exist."""
    return [warehouse.table(spec) for spec in tables.CORE]


def get_row_counts(warehouse: Warehouse) -> dict[str, int]:
    """Return the row count of each core table."""
    core_tables = create_tables(warehouse)
    counts = run_concurrently(
        warehouse.spark, [table.read().count for table in core_tables]
    )
    return {table.spec.name: count for table, count in zip(core_tables, counts)}


def read_refresh_inputs(warehouse: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the stored inputs of a refresh: production logs, sensor readings (batch and streamed) and weather."""
    streamed = (
        warehouse.table(tables.STREAMED_READINGS).scan().drop("file_name", LOAD_ID_COL)
    )
    return (
        warehouse.table(tables.PRODUCTION_LOGS).scan(),
        warehouse.table(tables.EQUIPMENT_SENSORS).scan().unionByName(streamed),
        warehouse.table(tables.WEATHER_DATA).read(),
    )


def build_default_mines(spark: SparkSession, rows: MineRows) -> DataFrame:
    """Build a mines DataFrame from literal rows, for a site that has no dump yet."""
    return create_literal_df(spark, rows, schemas.MINES)


def load_logs(
    warehouse: Warehouse, dump_path: str | None, load_name: str | None = None
) -> int:
    """Append production logs from dump files and return the number of rows loaded."""
    if not _input_exists(warehouse.spark, dump_path, "production logs"):
        return 0
    parsed = dump.read_insert_dump(warehouse.spark, dump_path, dump.LOGS)
    return _load_parsed_lines(warehouse, parsed, tables.PRODUCTION_LOGS, load_name)


def load_mines(
    warehouse: Warehouse,
    dump_path: str | None,
    defaults: MineRows = (),
    load_name: str | None = None,
) -> int:
    """Append mines from dump files, or ``defaults`` if there is no dump, and return the number of rows loaded."""
    if _input_exists(warehouse.spark, dump_path, "mines"):
        parsed = dump.read_insert_dump(warehouse.spark, dump_path, dump.MINES)
        return _load_parsed_lines(warehouse, parsed, tables.MINES, load_name)
    if defaults:
        warehouse.table(tables.MINES).append_rows(
            build_default_mines(warehouse.spark, defaults)
        )
    return len(defaults)


def load_readings(
    warehouse: Warehouse, csv_path: str | None, load_name: str | None = None
) -> int:
    """Append sensor readings from CSV files and return the number of rows loaded."""
    if not _input_exists(warehouse.spark, csv_path, "readings"):
        return 0
    return _load_parsed_lines(
        warehouse,
        read_sensor_csv(warehouse.spark, csv_path),
        tables.EQUIPMENT_SENSORS,
        load_name,
    )


def seed_if_empty(
    warehouse: Warehouse,
    dump_path: str | None,
    csv_path: str | None,
    defaults: MineRows = (),
) -> dict[str, int]:
    """Create the core tables and seed the empty ones; return the number of rows added to each.

    Each table is checked independently, so files that were missing on one run are loaded on the next,
    and nothing is loaded twice.
    """
    loaders = {
        tables.MINES: partial(
            load_mines, warehouse, dump_path, defaults, load_name="seed"
        ),
        tables.PRODUCTION_LOGS: partial(
            load_logs, warehouse, dump_path, load_name="seed"
        ),
        tables.EQUIPMENT_SENSORS: partial(
            load_readings, warehouse, csv_path, load_name="seed"
        ),
    }

    def seed_table(table: Table) -> tuple[str, int]:
        loader = loaders.get(table.spec)
        return table.spec.name, loader() if loader and table.is_empty() else 0

    warehouse.table(tables.REJECTED_LINES)
    return dict(
        run_concurrently(
            warehouse.spark,
            [partial(seed_table, table) for table in create_tables(warehouse)],
        )
    )


def load_once(
    warehouse: Warehouse, dump_path: str | None, csv_path: str | None
) -> None:
    """Append rows from dump and CSV files, unless the same set of files has already been loaded.

    Completion is tracked per table, so retrying a partially failed load processes only the remaining tables.
    """
    load_history = warehouse.table(tables.FINISHED_LOADS)
    for spec, loader, path in (
        (tables.MINES, load_mines, dump_path),
        (tables.PRODUCTION_LOGS, load_logs, dump_path),
        (tables.EQUIPMENT_SENSORS, load_readings, csv_path),
    ):
        if not path or not _input_exists(warehouse.spark, path, spec.name):
            continue
        fingerprint = _fingerprint_files(warehouse.spark, path)
        if (
            load_history.read()
            .filter(
                (F.col("table_name") == spec.name) & (F.col("load_name") == fingerprint)
            )
            .isEmpty()
        ):
            loader(warehouse, path, load_name=fingerprint)
            load_history.append_rows(
                create_literal_df(
                    warehouse.spark,
                    [(spec.name, fingerprint)],
                    load_history.spec.schema,
                )
            )
        else:
            log.info("%s already holds the rows of %s", spec.name, path)


def _fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the files' paths, sizes and modification times from a listing, without reading their contents."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return (
        files.agg(
            F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        or "0"
    )


def _input_exists(spark: SparkSession, path: str | None, dataset_name: str) -> bool:
    if path and paths.exists(spark, path):
        return True
    log.warning("No files with %s at %s", dataset_name, path)
    return False


def _load_parsed_lines(
    warehouse: Warehouse, parsed: ParsedLines, spec: TableSpec, load_name: str | None
) -> int:
    """Quarantine rejected lines, append the accepted rows and return the number of rows loaded.

    Rejected lines are written first, keyed by load name, so retrying a failed load does not duplicate them.
    The text is parsed once into a compressed, columnar scratch table from which both outputs are read.
    """
    table = warehouse.table(spec)
    quarantine = warehouse.table(tables.REJECTED_LINES)
    parsed = ParsedLines(written(parsed.frame))
    write_rejected = partial(
        quarantine.append_once,
        parsed.rejected,
        f"{spec.name}-{load_name or uuid.uuid4().hex}",
    )
    count_rows = parsed.frame.agg(
        F.count_if(F.col("reason").isNull()), F.count("reason")
    ).first
    _, (accepted_count, rejected_count) = run_concurrently(
        warehouse.spark, [write_rejected, count_rows]
    )
    table.append_rows(parsed.accepted)
    log.info("Loaded %d rows into %s", accepted_count, spec.name)
    if rejected_count:
        log.warning(
            "Refused %d lines meant for %s; see %s",
            rejected_count,
            spec.name,
            quarantine.name,
        )
    return accepted_count
