"""Shared test helpers for building small DataFrames and comparing results."""

import datetime as dt
import os
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seamline import schemas
from seamline.sources.datasets import SCHEMAS

NAN = float("nan")
INF = float("inf")


def sample_dir(name: str) -> str:
    """Return the path of a sample data directory under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_date(text: str, offset_days: int = 0) -> dt.date:
    return dt.date.fromisoformat(text) + dt.timedelta(days=offset_days)


def make_timestamp(text: str, **offset: float) -> dt.datetime:
    return dt.datetime.fromisoformat(text) + dt.timedelta(**offset)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(rows: Iterable[Sequence], schema: str) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema), schema)


def write_datasets(data_dir: Path, datasets: Mapping[str, Iterable[Sequence]]) -> str:
    """Write rows as Parquet datasets readable by ``Datasets`` and return the directory path."""
    for name, rows in datasets.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_lines(path: Path, lines: Iterable[str], line_end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path)


def make_daily_metrics_ramp(days: int) -> DataFrame:
    """Build daily metrics from Monday 1 July 2024, with production rising by 1 a day and other metrics constant."""
    rows = [
        (make_date("2024-07-01", offset), offset + 1.0, 4.0, 80.0, 2.0, 10.0, "")
        for offset in range(days)
    ]
    return frame(rows, schemas.DAILY_METRICS)


def write_history_dump(path: Path, days: int) -> str:
    """Write a synthetic SQL dump with one log per day from 1 March 2024 and one deliberately malformed statement."""
    lines = [
        f"INSERT INTO production_logs VALUES ('{make_date('2024-03-01', n)}', 1, 'Day', {100 + n % 7}, 4);"
        for n in range(days)
    ]
    return write_lines(path, [*lines, "INSERT INTO mines VALUES (broken"])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each dataset in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as sorted tuples, ignoring floating-point rounding error when ordering."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, comparing floats with a tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    actual_table = actual.toArrow()
    expected_table = run_sql(sql, data_dir)
    actual_columns, expected_columns = (
        [(f.name, f.type) for f in table.schema]
        for table in (actual_table, expected_table)
    )
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert_rows_equal(actual_table, expected_table)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``collect``, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows read from it across all jobs."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def count_input_rows(action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    sc = SparkSession.active().sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]
