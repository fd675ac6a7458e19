"""Tests that expired readings are summarized exactly once, even if the retention job is interrupted."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from seamline import schemas
from seamline.plans.retention import (
    read_daily_equipment_history,
    run_retention,
    iter_retention_steps,
)
from seamline.queries.metrics_sql import DEFINITION_COMPARISON
from seamline.sources import tables
from seamline.sources.datasets import Datasets
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    make_timestamp,
    frame,
    make_date,
    count_input_rows,
)

CUTOFF = "2024-03-15"

DAILY_METRICS_SQL = f"""
SELECT date, readings, utilization_pooled, utilization_per_machine, fuel_pooled, fuel_per_machine
FROM ({DEFINITION_COMPARISON})
JOIN (SELECT timestamp::DATE AS date, count(*) AS readings FROM equipment_sensors GROUP BY ALL) USING (date)
"""


def test_metrics_stay_correct_when_data_arrives_between_interruption_and_restart(
    spark, warehouse, awkward_data
):
    sensors = Datasets(spark, awkward_data).sensors
    sensor_table = warehouse.table(tables.EQUIPMENT_SENSORS)
    in_first_batch = F.xxhash64("timestamp") % 2 == 0
    sensor_table.append_rows(sensors.filter(in_first_batch))
    assert (
        next(iter_retention_steps(warehouse, CUTOFF)).spec
        is tables.MACHINE_DAY_SUMMARIES
    )
    assert (
        read_daily_equipment_history(warehouse).agg(F.sum("readings")).first()[0]
        == sensors.filter(in_first_batch).count()
    )

    sensor_table.append_rows(sensors.filter(~in_first_batch))
    run_retention(warehouse, CUTOFF)
    history_df = read_daily_equipment_history(warehouse)
    assert_matches_sql(
        history_df.drop("raw_rows", "summary_rows", "alerts"),
        DAILY_METRICS_SQL,
        awkward_data,
    )
    retained_df = sensors.filter(f"to_date(timestamp) >= '{CUTOFF}'")
    assert_rows_equal(
        sensor_table.read().drop("fuel_consumption"),
        retained_df.drop("fuel_consumption"),
    )

    partition_dirs = [
        path.parent.name
        for path in Path(urlparse(sensor_table.location).path).glob("*/*.parquet")
    ]
    assert (
        len(partition_dirs) == len(set(partition_dirs))
        and min(partition_dirs) == "month_start=2024-03-01"
    )
    assert list(iter_retention_steps(warehouse, CUTOFF)) == []


def make_minute_readings(start, days):
    rows = [
        (make_timestamp(start, minutes=offset), "A", "active", 1.0, False)
        for offset in range(1440 * days)
    ]
    return frame(rows, schemas.EQUIPMENT_SENSORS)


def test_reads_expired_rows_once_and_compacted_rows_twice(warehouse):
    sensor_table = warehouse.table(tables.EQUIPMENT_SENSORS)
    expired_df = make_minute_readings("2024-01-30", days=4)
    retained_df = make_minute_readings("2024-04-01", days=2)
    sensor_table.append_rows(expired_df.union(retained_df))
    sensor_table.append_rows(retained_df)
    min_rows_read = expired_df.count() + 2 * retained_df.union(retained_df).count()
    assert (
        min_rows_read
        <= count_input_rows(lambda: run_retention(warehouse, CUTOFF))
        < 1.01 * min_rows_read
    )
    assert_rows_equal(sensor_table.read(), retained_df.union(retained_df))
    assert len(sensor_table.scan().inputFiles()) == 1


def test_restart_skips_already_compacted_partitions(warehouse, settings):
    settings({"spark.sql.files.maxRecordsPerFile": "1000"})
    sensor_table = warehouse.table(tables.EQUIPMENT_SENSORS)
    retained_df = make_minute_readings("2024-04-01", days=2)
    sensor_table.append_rows(retained_df)
    next(iter_retention_steps(warehouse, CUTOFF))
    assert (
        count_input_rows(lambda: run_retention(warehouse, CUTOFF))
        < 1.01 * retained_df.count()
    )
    assert_rows_equal(sensor_table.read(), retained_df)


@pytest.mark.parametrize("march_days", [(), (14,), (15,), (14, 15)], ids=str)
def test_mid_month_cutoff_splits_edge_case_readings(warehouse, march_days):
    sensor_table = warehouse.table(tables.EQUIPMENT_SENSORS)
    summary_table = warehouse.table(tables.MACHINE_DAY_SUMMARIES)
    assert list(iter_retention_steps(warehouse, CUTOFF)) == []
    dates = [
        "0224-03-01",
        "2024-02-29",
        *(f"2024-03-{day}" for day in march_days),
        "2024-04-01",
    ]
    sensor_table.append_rows(
        frame(
            [(make_timestamp(date), None, None, NAN, None) for date in dates] * 2,
            schemas.EQUIPMENT_SENSORS,
        )
    )
    run_retention(warehouse, CUTOFF)

    retained_dates = [date for date in dates if date >= CUTOFF]
    assert_rows_equal(
        summary_table.read(),
        [(make_date(date), None, 2, 0, None, 0, 0) for date in dates if date < CUTOFF],
    )
    assert_rows_equal(
        sensor_table.read().select("timestamp"),
        [(make_timestamp(date),) for date in retained_dates] * 2,
    )
    assert sensor_table.partitions() == {
        f"month_start={date[:7]}-01" for date in retained_dates
    }
    assert list(iter_retention_steps(warehouse, CUTOFF)) == []
