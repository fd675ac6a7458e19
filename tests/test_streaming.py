"""Tests comparing streaming jobs to plain Python results, with late data and micro-batch replay after a crash."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from seamline import schemas
from seamline.operators.metrics import daily_metrics_full
from seamline.sources import tables
from seamline.sources.datasets import SCHEMAS
from seamline.sources.warehouse import Table
from seamline.streaming import equipment, incidents, logs, metrics, readings
from seamline.streaming.runner import read_dataset_stream
from tests.awkward_data import VALID_LINE, HEADER, make_edge_case_datasets
from tests.support import (
    NAN,
    make_arrow_table,
    assert_rows_equal,
    make_timestamp,
    frame,
    get_physical_plan,
    write_lines,
)

DATA = make_edge_case_datasets()


def finite(row):
    return tuple(
        None if isinstance(value, float) and not math.isfinite(value) else value
        for value in row
    )


def split_into_thirds(rows):
    return [rows[start::3] for start in range(3)]


def group_rows_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


READINGS = [finite(row) for row in DATA["equipment_sensors"]]


class StreamSourceFolder:
    """Input directory for a dataset's file stream source."""

    def __init__(self, spark, parent_dir, name):
        self.name, self.folder = name, parent_dir / name
        self.folder.mkdir()
        self.stream = read_dataset_stream(spark, name, str(self.folder))

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[self.name]),
            self.folder / f"{file_index}.parquet",
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda name: StreamSourceFolder(spark, tmp_path, name)


@pytest.fixture
def drive(monkeypatch):
    """Return a helper that runs a job after each batch, crashing after a table write and restarting on the second."""
    original_write = Table._write

    def write_and_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("crashed after writing")

    def run_batches(start_query, write_batch, batches):
        for batch_index, batch in enumerate(batches):
            write_batch(batch)
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="crashed"
                ):
                    patch.setattr(Table, "_write", write_and_crash)
                    start_query().awaitTermination()
            start_query().awaitTermination()

    return run_batches


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of every table write."""
    plans = []
    original_insert = DataFrameWriter.insertInto

    def capture_plan_and_insert(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_insert(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "insertInto", capture_plan_and_insert)
    return plans


def test_files_are_ingested_exactly_once(warehouse, tmp_path, drive):
    reordered_csv = [
        "equipment_id,timestamp,status,fuel_consumption,maintenance_alert",
        "B,2020-01-01 00:00:00,,,",
    ]
    files = [
        ("a.csv", [HEADER, VALID_LINE]),
        ("b.csv", [HEADER, VALID_LINE, VALID_LINE, HEADER]),
        ("c.csv", reordered_csv),
    ]
    drive(
        lambda: readings.ingest_sensor_files(warehouse, str(tmp_path)),
        lambda file: write_lines(tmp_path / file[0], file[1]),
        files,
    )
    recent_ts = make_timestamp("2024-03-10 02:30")
    old_ts = make_timestamp("2020-01-01")
    assert_rows_equal(
        readings.summarize_ingested_files(warehouse),
        [
            ("a.csv", 1, 0, 1, recent_ts, recent_ts),
            ("b.csv", 2, 1, 2, recent_ts, recent_ts),
            ("c.csv", 1, 0, 0, old_ts, old_ts),
        ],
    )


def test_readings_are_deduplicated_across_batches(warehouse, inbox, drive):
    sensors = inbox("equipment_sensors")
    batches = [*split_into_thirds(DATA["equipment_sensors"]), DATA["equipment_sensors"]]
    drive(
        lambda: readings.store_distinct_readings(warehouse, sensors.stream),
        sensors.deliver,
        batches,
    )
    assert_rows_equal(warehouse.table(tables.DISTINCT_READINGS).read(), set(READINGS))


@pytest.mark.parametrize("small_batches", [False, True])
def test_batch_is_deduplicated_and_written_with_one_shuffle(
    warehouse, inbox, settings, write_plans, small_batches
):
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": "10MB" if small_batches else "-1"}
    )
    sensors = inbox("equipment_sensors")
    for batch in (DATA["equipment_sensors"][::2], DATA["equipment_sensors"]):
        sensors.deliver(batch)
        readings.store_distinct_readings(warehouse, sensors.stream).awaitTermination()
    assert [len(re.findall(r"\bExchange ", plan)) for plan in write_plans] == [1, 1]
    assert ("LeftSemi" in write_plans[1]) == small_batches
    assert_rows_equal(warehouse.table(tables.DISTINCT_READINGS).read(), set(READINGS))


def test_large_batch_is_scanned_once_for_dates_and_once_for_rows(
    warehouse, inbox, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sensors = inbox("equipment_sensors")
    for batch in split_into_thirds(DATA["equipment_sensors"])[:2]:
        sensors.deliver(batch)
        query = readings.store_distinct_readings(warehouse, sensors.stream)
        query.awaitTermination()
        assert sum(
            progress.numInputRows for progress in query.recentProgress
        ) == 2 * len(batch)


def test_deduplicates_edge_case_readings_when_days_span_partitions(
    warehouse, inbox, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("seamline.cluster.sizing.MOST_TASK_ROWS", 100)
    sensors = inbox("equipment_sensors")
    timestamps = [make_timestamp("2024-03-10", minutes=offset) for offset in range(200)]
    originals = [
        (ts, None, None, fuel, None) for ts in timestamps for fuel in (0.0, None)
    ]
    duplicates = [
        (ts, None, None, fuel, None) for ts in timestamps for fuel in (-0.0, NAN)
    ]
    for batch in (
        [],
        DATA["equipment_sensors"][::2] + originals,
        DATA["equipment_sensors"] + duplicates,
    ):
        sensors.deliver(batch)
        readings.store_distinct_readings(warehouse, sensors.stream).awaitTermination()
    assert_rows_equal(
        warehouse.table(tables.DISTINCT_READINGS).read(), {*READINGS, *originals}
    )


def test_skewed_day_is_split_evenly_and_files_are_range_partitioned(
    warehouse, inbox, monkeypatch
):
    monkeypatch.setattr("seamline.cluster.sizing.MOST_TASK_ROWS", 500)
    sensors = inbox("equipment_sensors")
    timestamps = [make_timestamp("2024-06-01", minutes=20 * n) for n in range(2000)] + [
        make_timestamp("2024-06-10", seconds=n) for n in range(2000)
    ]
    sensors.deliver([(ts, "A", "active", 1.0, False) for ts in timestamps])
    readings.store_distinct_readings(warehouse, sensors.stream).awaitTermination()
    files = warehouse.table(tables.DISTINCT_READINGS).scan().inputFiles()
    dates_per_file = sorted(
        pq.read_table(file)[schemas.STORED_DATE_COL].to_pylist() for file in files
    )
    assert len(dates_per_file) == 8 and max(map(len, dates_per_file)) < 600
    assert all(
        max(dates) <= min(next_dates)
        for dates, next_dates in zip(dates_per_file, dates_per_file[1:])
    )


def test_daily_metrics_match_full_refresh_regardless_of_arrival_order(
    warehouse, inbox, drive
):
    production_logs = inbox("production_logs")
    sensors = inbox("equipment_sensors")
    all_logs = DATA["production_logs"]
    all_readings = DATA["equipment_sensors"]
    weather = frame(DATA["weather_data"], schemas.WEATHER_DATA)
    drive(
        lambda: metrics.upsert_daily_metrics(
            warehouse, production_logs.stream, sensors.stream, weather
        ),
        lambda source_and_rows: source_and_rows[0].deliver(source_and_rows[1]),
        [
            (sensors, all_readings[:50]),
            (production_logs, all_logs[:600]),
            (production_logs, all_logs[600:]),
            (sensors, all_readings[50:]),
        ],
    )
    full_inputs = (
        frame(all_logs, schemas.PRODUCTION_LOGS),
        frame(all_readings, schemas.EQUIPMENT_SENSORS),
    )
    assert_rows_equal(
        warehouse.table(tables.DAILY_METRICS).read(),
        daily_metrics_full(*full_inputs, weather),
    )


def test_daily_metrics_state_uses_fixed_partition_count(
    spark, settings, warehouse, inbox
):
    settings({"spark.sql.shuffle.partitions": "500"})
    production_logs = inbox("production_logs")
    sensors = inbox("equipment_sensors")
    production_logs.deliver(DATA["production_logs"])
    query = metrics.upsert_daily_metrics(
        warehouse,
        production_logs.stream,
        sensors.stream,
        frame([], schemas.WEATHER_DATA),
    )
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == metrics.STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_each_reading_counts_in_four_sliding_windows_for_its_mine(
    warehouse, inbox, drive
):
    sensors = inbox("equipment_sensors")
    units = frame(DATA["equipment_units"], schemas.EQUIPMENT_UNITS)
    drive(
        lambda: equipment.maintain_utilization_windows(
            warehouse, sensors.stream, units
        ),
        sensors.deliver,
        split_into_thirds(DATA["equipment_sensors"]),
    )
    mine_by_equipment = {
        equipment_id: mine_id
        for equipment_id, mine_id, _ in DATA["equipment_units"]
        if mine_id is not None
    }
    windows = defaultdict(list)
    for ts, equipment_id, status, fuel, _ in READINGS:
        slide_start = dt.datetime.combine(ts.date(), dt.time(ts.hour // 6 * 6))
        for hours in (0, 6, 12, 18) if equipment_id in mine_by_equipment else ():
            windows[
                mine_by_equipment[equipment_id], slide_start - dt.timedelta(hours=hours)
            ].append((status, fuel))
    expected = []
    for key, rows in windows.items():
        fuel_values = [fuel for _, fuel in rows if fuel is not None]
        utilization = 100 * fmean(status == "active" for status, _ in rows)
        expected.append(
            (*key, len(rows), utilization, fmean(fuel_values) if fuel_values else None)
        )
    assert_rows_equal(equipment.utilization_windows(warehouse), expected)


@pytest.mark.parametrize("days", [15, 30])
def test_window_aggregation_bounds_partition_size(
    warehouse, inbox, monkeypatch, write_plans, days
):
    sensors = inbox("equipment_sensors")
    units = frame([("A", 1, "pump")], schemas.EQUIPMENT_UNITS)
    num_slides = 4 * days
    sensors.deliver(
        [
            (make_timestamp("2024-03-01", hours=6 * slide), "A", "active", 2.0, None)
            for slide in range(num_slides)
        ]
    )
    monkeypatch.setattr("seamline.cluster.sizing.MOST_TASK_ROWS", 20)
    equipment.maintain_utilization_windows(
        warehouse, sensors.stream, units
    ).awaitTermination()
    windows = equipment.utilization_windows(warehouse)
    for plan in (*write_plans, get_physical_plan(windows)):
        _, num_partitions, pre_shuffle_plan = re.split(
            r"Exchange hashpartitioning\(.*, (\d+)\)", plan, maxsplit=1
        )
        assert (
            int(num_partitions) >= num_slides / 20
            and "Aggregate" not in pre_shuffle_plan
        )
    counts = Counter(
        slide - offset for slide in range(num_slides) for offset in range(4)
    )
    assert_rows_equal(
        windows,
        [
            (1, make_timestamp("2024-03-01", hours=6 * slide), count, 100.0, 2.0)
            for slide, count in counts.items()
        ],
    )


def test_equipment_state_holds_latest_reading_per_machine(warehouse, inbox, drive):
    sensors = inbox("equipment_sensors")
    latest_ts = make_timestamp("2024-12-01")
    ties = [
        (latest_ts, "A", None, 9.0, True),
        (latest_ts, "A", "é", None, True),
        (latest_ts, "A", "é", -1.0, None),
    ]
    drive(
        lambda: equipment.maintain_latest_state(warehouse, sensors.stream),
        sensors.deliver,
        split_into_thirds(DATA["equipment_sensors"] + ties),
    )
    expected = []
    for equipment_id, rows in group_rows_by_key(
        READINGS + ties, lambda row: row[1]
    ).items():
        ts, _, *values = max(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )
        expected.append(
            (
                equipment_id,
                ts,
                *values,
                len(rows),
                max((row[0] for row in rows if row[4]), default=None),
            )
        )
    assert_rows_equal(warehouse.table(tables.EQUIPMENT_STATE).read(), expected)


def test_incidents_match_reference_sessionization(warehouse, inbox, drive):
    sensors = inbox("equipment_sensors")
    batches = split_into_thirds(DATA["equipment_sensors"])
    drive(
        lambda: incidents.maintain_incidents(warehouse, sensors.stream),
        sensors.deliver,
        batches,
    )
    expected = []
    for equipment_id, ts in sorted((row[1], row[0]) for row in READINGS if row[4]):
        if (
            expected
            and expected[-1][0] == equipment_id
            and ts - expected[-1][2] <= dt.timedelta(hours=12)
        ):
            expected[-1][2:] = ts, expected[-1][3] + 1
        else:
            expected.append([equipment_id, ts, ts, 1])
    assert_rows_equal(incidents.incidents(warehouse), expected)


def test_late_alert_merges_incidents_spanning_months(warehouse, inbox, drive):
    def make_alerts(half_day_offsets):
        return [
            (make_timestamp("2024-01-20", hours=12 * offset), "A", None, None, True)
            for offset in half_day_offsets
        ]

    sensors = inbox("equipment_sensors")
    batches = [
        make_alerts(range(82)),
        make_alerts(range(82, 120)),
        make_alerts(range(121, 220)),
        make_alerts([222]),
        make_alerts([120]),
    ]
    drive(
        lambda: incidents.maintain_incidents(warehouse, sensors.stream),
        sensors.deliver,
        batches,
    )
    start_ts, end_ts, isolated_ts = (alert[0] for alert in make_alerts([0, 219, 222]))
    assert_rows_equal(
        incidents.incidents(warehouse),
        [("A", start_ts, end_ts, 220), ("A", isolated_ts, isolated_ts, 1)],
    )


def test_late_row_does_not_rewrite_existing_files(warehouse, inbox):
    sensors = inbox("equipment_sensors")
    corrections = inbox("log_corrections")
    units = frame([("A", 1, "pump")], schemas.EQUIPMENT_UNITS)
    jobs = {
        tables.ALERT_SPANS: lambda: incidents.maintain_incidents(
            warehouse, sensors.stream
        ),
        tables.UTILIZATION_WINDOWS: lambda: equipment.maintain_utilization_windows(
            warehouse, sensors.stream, units
        ),
        tables.EQUIPMENT_STATE: lambda: equipment.maintain_latest_state(
            warehouse, sensors.stream
        ),
        tables.LATEST_CORRECTIONS: lambda: logs.upsert_latest_corrections(
            warehouse, corrections.stream
        ),
    }

    def run_job_and_list_files(spec):
        jobs[spec]().awaitTermination()
        return set(warehouse.table(spec).scan().inputFiles())

    sensors.deliver(DATA["equipment_sensors"])
    corrections.deliver(DATA["log_corrections"])
    files_before = {spec: run_job_and_list_files(spec) for spec in jobs}
    sensors.deliver([(make_timestamp("2024-01-02 03:00"), "A", "active", 1.0, True)])
    corrections.deliver(DATA["log_corrections"][:1])
    for spec, rows_written in zip(jobs, (1, 4, 1, 1)):
        files_after = run_job_and_list_files(spec)
        assert files_before[spec] < files_after
        assert (
            warehouse.spark.read.parquet(*(files_after - files_before[spec])).count()
            == rows_written
        )


def test_upsert_keeps_latest_correction_regardless_of_arrival_order(
    warehouse, inbox, drive
):
    corrections = inbox("log_corrections")
    batches = split_into_thirds(DATA["log_corrections"])
    drive(
        lambda: logs.upsert_latest_corrections(warehouse, corrections.stream),
        corrections.deliver,
        batches,
    )
    versions = group_rows_by_key(
        map(finite, DATA["log_corrections"]), lambda row: row[2:5]
    ).values()
    latest_rows = [max(rows, key=lambda row: (row[1], row[0])) for rows in versions]
    assert_rows_equal(
        warehouse.table(tables.LATEST_CORRECTIONS).read(),
        [row[2:] + row[:2] for row in latest_rows],
    )


def test_logs_are_validated_and_stored_exactly_once(warehouse, inbox, drive):
    def validate_log(mine_id, tons, grade):
        if mine_id not in {row[0] for row in DATA["mines"]}:
            return "unknown_mine"
        if tons is None or tons < 0:
            return "missing_tons" if tons is None else "negative_tons"
        return "ok" if grade is None or 0 <= grade <= 10 else "invalid_grade"

    production_logs = inbox("production_logs")
    mines = frame(DATA["mines"], schemas.MINES)
    drive(
        lambda: logs.validate_and_store_logs(warehouse, production_logs.stream, mines),
        production_logs.deliver,
        split_into_thirds(DATA["production_logs"]),
    )
    cleaned_rows = map(finite, DATA["production_logs"])
    counts = Counter(
        (date, validate_log(mine_id, tons, grade))
        for date, mine_id, _, tons, grade in cleaned_rows
    )
    assert_rows_equal(
        logs.count_logs_by_verdict(warehouse),
        [(*key, count) for key, count in counts.items()],
    )
