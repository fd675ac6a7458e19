"""Tests for warehouse table layout and write semantics."""

import uuid
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seamline import schemas
from seamline.operators.scans import scan_sensors
from seamline.plans import corrections
from seamline.sources import tables
from seamline.sources import warehouse as storage
from seamline.sources.datasets import Datasets
from seamline.sources.warehouse import TimePartitioning, Table, TableSpec, Warehouse
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    frame,
    make_date,
    collect_sorted_rows,
)

SCHEMA = "date date, tons double"
PARTITIONED_TABLE = TableSpec("days", SCHEMA, ("date",), TimePartitioning("date"))
UNPARTITIONED_TABLE = TableSpec("undivided", SCHEMA)
LOAD_PARTITIONED_TABLE = TableSpec(
    "loads", SCHEMA, divided=TimePartitioning("date"), by_load=True
)

ROWS = [
    (make_date("2024-01-01"), 1.0),
    (make_date("2024-01-31"), 2.0),
    (make_date("2024-02-01"), 3.0),
]


def inject_failure(df, column):
    return df.repartition(2).withColumn(
        column, F.when(F.col(column) < 0, 0.0).otherwise(F.raise_error("lost"))
    )


def test_append_resolves_columns_by_name_and_keeps_duplicates(warehouse):
    table = warehouse.table(PARTITIONED_TABLE)
    table.append_rows(frame(ROWS, SCHEMA))
    table.append_rows(frame(ROWS, SCHEMA).select("tons", F.lit("ignored"), "date"))
    assert_rows_equal(table.read(), ROWS * 2)


def test_append_once_is_idempotent_per_load_id(warehouse):
    table = warehouse.table(LOAD_PARTITIONED_TABLE)
    for load_id in ("first", "second", "second"):
        table.append_once(frame(ROWS, SCHEMA), load_id)
    assert_rows_equal(table.read(), ROWS * 2)


def test_replace_dates_preserves_other_dates_within_and_across_partitions(warehouse):
    table = warehouse.table(PARTITIONED_TABLE)
    table.append_rows(frame(ROWS + ROWS[:1], SCHEMA))
    table.replace_dates(
        frame([(make_date("2024-01-01"), 9.0), (make_date("2024-03-01"), 4.0)], SCHEMA)
    )
    table.replace_dates(frame([], SCHEMA))
    assert_rows_equal(
        table.read(),
        [(make_date("2024-01-01"), 9.0), *ROWS[1:], (make_date("2024-03-01"), 4.0)],
    )


@pytest.mark.parametrize(
    "spec", [PARTITIONED_TABLE, UNPARTITIONED_TABLE], ids=lambda spec: spec.name
)
def test_replace_all_overwrites_table_and_preserves_data_on_failure(warehouse, spec):
    table = warehouse.table(spec)
    table.replace_all(frame(ROWS, SCHEMA))
    with pytest.raises(Exception, match="lost"):
        table.replace_all(inject_failure(table.read(), "tons"))
    assert_rows_equal(table.read(), ROWS)

    table.replace_all(table.read().filter("tons = 3"))
    assert_rows_equal(table.read(), ROWS[2:])
    table.replace_all(frame([], SCHEMA))
    assert table.is_empty()


def test_replace_all_drops_stale_sensor_partitions(warehouse):
    readings = [
        (make_timestamp(f"2024-0{month}-05"), "A", "active", 1.0, False)
        for month in (1, 2)
    ]
    table = warehouse.table(tables.EQUIPMENT_SENSORS)
    table.replace_all(frame(readings, schemas.EQUIPMENT_SENSORS))
    table.replace_all(frame(readings[1:] * 2, schemas.EQUIPMENT_SENSORS))
    assert_rows_equal(table.read(), readings[1:] * 2)


def test_interrupted_partition_swap_recovers_without_data_loss(
    spark, warehouse, monkeypatch
):
    def drop_partition_and_interrupt(table, *args, **kwargs):
        table._drop_partition("month_start=2024-01-01")
        raise KeyboardInterrupt

    warehouse.table(PARTITIONED_TABLE).append_rows(frame(ROWS, SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_write", drop_partition_and_interrupt)
        warehouse.table(PARTITIONED_TABLE).replace_dates(
            frame([(make_date("2024-01-01"), 9.0)], SCHEMA)
        )

    recovered_table = Warehouse(
        spark, warehouse.location, f"after_{uuid.uuid4().hex}"
    ).table(PARTITIONED_TABLE)
    expected = [(make_date("2024-01-01"), 9.0), *ROWS[1:]]
    assert_rows_equal(recovered_table.read(), expected)
    recovered_table.replace_dates(frame([(make_date("2024-01-02"), 5.0)], SCHEMA))
    assert_rows_equal(
        spark.read.parquet(recovered_table.location).drop("month_start"),
        [*expected, (make_date("2024-01-02"), 5.0)],
    )


def test_append_batch_compacts_loads_and_is_idempotent_for_latest_batch(
    warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "LOADS_PER_MERGE", 2)
    table = warehouse.table(LOAD_PARTITIONED_TABLE)
    table.append_once(frame(ROWS[:1], SCHEMA), "other-1")
    for batch_id in (0, 1, 2, 2, 3, None, 4):
        table.append_batch(frame(ROWS, SCHEMA), batch_id)
    assert_rows_equal(
        table.scan().groupBy("load_id").count(),
        [("batch-3", 12), ("batch-4", 3), ("other-1", 1)],
    )
    assert not any(Path(urlparse(warehouse.swaps_folder).path).iterdir())


def test_rejects_writes_that_would_cause_data_loss(warehouse):
    df = frame(ROWS, SCHEMA)
    with pytest.raises(ValueError):
        warehouse.table(PARTITIONED_TABLE).append_once(df, "load")
    with pytest.raises(ValueError):
        warehouse.table(PARTITIONED_TABLE).upsert(df, ["tons"])
    with pytest.raises(ValueError):
        warehouse.table(UNPARTITIONED_TABLE).replace_partitions(df)


def test_reregistering_table_in_catalog_recovers_only_current_rows(spark, tmp_path):
    location = str(tmp_path / "the mine's warehouse")
    table = Warehouse(spark, location, f"before_{uuid.uuid4().hex}").table(
        PARTITIONED_TABLE
    )
    table.replace_all(frame(ROWS, SCHEMA))
    table.replace_all(frame(ROWS[:2], SCHEMA))
    assert_rows_equal(
        Warehouse(spark, location, f"after_{uuid.uuid4().hex}")
        .table(PARTITIONED_TABLE)
        .read(),
        ROWS[:2],
    )


def test_rejects_invalid_database_name_or_conflicting_location(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="plain"):
        Warehouse(spark, str(tmp_path), "two words")
    with pytest.raises(ValueError, match="already lives"):
        Warehouse(spark, str(tmp_path), warehouse.database)


def test_sensor_files_are_sorted_and_range_scan_prunes_partitions(
    spark, warehouse, awkward_data
):
    sensors = Datasets(spark, awkward_data).sensors
    table = warehouse.table(tables.EQUIPMENT_SENSORS)
    table.append_rows(sensors)

    files = list(Path(urlparse(table.location).path).glob("*/*.parquet"))
    assert len({path.parent for path in files}) > 3
    for path in files:
        arrow_table = pq.read_table(path)
        sort_keys = list(
            zip(
                arrow_table["timestamp"].to_pylist(),
                arrow_table["equipment_id"].to_pylist(),
            )
        )
        assert sort_keys == sorted(sort_keys)
        assert {
            f"month_start={timestamp.date().replace(day=1)}"
            for timestamp, _ in sort_keys
        } == {path.parent.name}
        if path.parent.name != "month_start=2024-03-01":
            # Corrupt the file so the scan below fails unless this partition is pruned.
            path.write_bytes(b"x" * path.stat().st_size)

    date_range = ("2024-03-05", "2024-03-31")
    assert_rows_equal(
        scan_sensors(table.scan(), *date_range), scan_sensors(sensors, *date_range)
    )


def test_single_day_read_avoids_full_partition_scan(spark, warehouse):
    def count_scanned_rows(df):
        df.toArrow()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    rows_per_day = 17_280
    timestamp_col = F.expr(
        "TIMESTAMP_NTZ '2024-06-01' + id * INTERVAL 5 SECONDS"
    ).alias("timestamp")
    null_cols = [F.lit(None).alias(name) for name in schemas.SENSOR_COLUMNS[1:]]
    table = warehouse.table(tables.EQUIPMENT_SENSORS)
    table.append_rows(spark.range(30 * rows_per_day).select(timestamp_col, *null_cols))

    late_reading = frame(
        [(make_timestamp("2024-06-10 23:59:59"),)], "timestamp timestamp_ntz"
    )
    for single_day_df in (
        scan_sensors(table.scan(), "2024-06-10", "2024-06-10"),
        table.read_same_days(late_reading),
    ):
        assert single_day_df.count() == rows_per_day
        assert count_scanned_rows(single_day_df) < 3 * rows_per_day


def test_merge_corrections_is_idempotent_and_failed_merge_preserves_data(
    spark, warehouse, awkward_data
):
    datasets = Datasets(spark, awkward_data)
    table = corrections.store_logs(warehouse, datasets.logs)
    merged_rows = collect_sorted_rows(
        corrections.merge_corrections(warehouse, table, datasets.corrections).read()
    )
    assert {row[-1] for row in merged_rows} == {"kept", "updated", "inserted"}
    assert_rows_equal(
        corrections.merge_corrections(warehouse, table, datasets.corrections).read(),
        merged_rows,
    )

    with pytest.raises(Exception, match="lost"):
        table.merge(
            datasets.corrections,
            lambda existing_df, _: inject_failure(existing_df, "tons_extracted"),
        )
    assert_rows_equal(table.read(), merged_rows)


def test_only_corrected_days_are_recomputed(warehouse):
    jan_1 = make_date("2024-01-01")
    jan_2 = make_date("2024-01-02")
    logs = frame(
        [
            (jan_1, 1, "Day", 1.0, 2.0),
            (jan_1, 1, "Night", 2.0, 4.0),
            (jan_1, 2, "Day", 5.0, None),
        ],
        schemas.PRODUCTION_LOGS,
    )
    corrections_df = frame(
        [
            (1, make_timestamp("2024-02-01"), jan_1, 1, "Day", 10.0, 6.0),
            (2, make_timestamp("2024-02-01"), jan_2, 1, "Day", -3.0, 1.0),
        ],
        schemas.LOG_CORRECTIONS,
    )
    corrections.store_daily_mine_totals(warehouse, logs)
    expected = [
        (1, jan_1, 2, 12.0, 5.0, True),
        (1, jan_2, 1, 0.0, 1.0, True),
        (2, jan_1, 1, 5.0, None, False),
    ]
    for source_df in (logs, logs.filter("mine_id = 1")):
        assert_rows_equal(
            corrections.refresh_corrected_days(
                warehouse, source_df, corrections_df
            ).read(),
            expected,
        )


def test_out_of_order_corrections_do_not_overwrite_newer_values_across_runs(warehouse):
    date = make_date("2024-01-01")
    logs = frame(
        [(date, 1, "Day", 1.0, 1.0), (date, 1, "Night", 2.0, 1.0)],
        schemas.PRODUCTION_LOGS,
    )
    table = warehouse.table(tables.PRODUCTION_LOGS)
    table.append_rows(logs)
    daily_totals = corrections.store_daily_mine_totals(warehouse, logs)
    for correction in (
        (3, make_timestamp("2024-02-03"), date, 1, "Day", 30.0, 3.0),
        (1, make_timestamp("2024-02-01"), date, 1, "Day", 10.0, 9.0),
        (2, make_timestamp("2024-02-02"), date, 1, "Night", 20.0, 2.0),
    ):
        corrections_df = frame([correction], schemas.LOG_CORRECTIONS)
        corrections.merge_corrections(warehouse, table, corrections_df)
        corrections.refresh_corrected_days(warehouse, logs, corrections_df)
    assert_rows_equal(
        table.read(), [(date, 1, "Day", 30.0, 3.0), (date, 1, "Night", 20.0, 2.0)]
    )
    assert_rows_equal(daily_totals.read(), [(1, date, 2, 50.0, 2.5, True)])
