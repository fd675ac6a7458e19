"""End-to-end CLI tests, from raw file ingestion to chart output."""

import datetime as dt
import json
import uuid
from pathlib import Path

import pytest

from seamline import cli
from seamline.cli import main, get_builtin_queries
from seamline.sources.weather_service import WeatherResponse
from tests.awkward_data import VALID_LINE, HEADER
from tests.support import (
    make_timestamp,
    write_history_dump,
    make_date,
    collect_sorted_rows,
    write_datasets,
    write_lines,
)

# Synthetic SQL dump statements.
DUMP = [
    "INSERT INTO mines VALUES (1, 'M1', 'North', 'Valley', 'Active');",
    "INSERT INTO production_logs VALUES ('2024-03-10', 1, 'Day', 100, 4);",
    "INSERT INTO production_logs VALUES ('2024-04-01', 1, 'Day', 50, 5);",
]


@pytest.fixture
def seamline(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its sorted output rows."""

    def run_command(*args):
        output_path = str(tmp_path / uuid.uuid4().hex)
        main([*args, "--output", output_path])
        return collect_sorted_rows(spark.read.parquet(output_path))

    return run_command


@pytest.fixture
def place(warehouse):
    return "--warehouse", warehouse.location, "--database", warehouse.database


def test_warehouse_commands(seamline, place, tmp_path):
    dump_path = write_lines(tmp_path / "office.sql", DUMP)
    csv_path = write_lines(tmp_path / "loggers" / "a.csv", [HEADER, VALID_LINE])

    assert [row[4] for row in seamline("run", *place, "--dump", dump_path)] == [85, 85]
    assert ("equipment_sensors", 1) in seamline("load", *place, "--sensors", csv_path)
    assert [row[3] for row in seamline("refresh", *place)] == [100, 85]
    assert [
        row[1]
        for row in seamline("refresh", *place, "--range", "2024-04-01", "2024-04-30")
    ] == [50]
    assert [row[1] for row in seamline("backfill", *place)] == [100, 50]
    assert seamline("forecast", *place) == []
    for command in ("forecast-log", "model-report"):
        with pytest.raises(SystemExit, match="train one first"):
            seamline(command, *place)
    assert [row[:4] for row in seamline("upkeep", "2024-04-01", *place)] == [
        (make_date("2024-03-10"), 0, 1, 1)
    ]
    assert seamline("chart", "trend", *place) == [
        (1, make_date("2024-03-10"), 100),
        (2, make_date("2024-04-01"), 50),
    ]
    assert seamline("chart", "mines", *place) == [(1, "North (M1)", 4.5, 2, 150)]
    assert len(seamline("chart", "rain", *place)) == 2
    assert [
        row[:3] for row in seamline("watch", str(tmp_path / "loggers"), *place)
    ] == [("a.csv", 1, 0)]


def test_refresh_includes_streamed_readings_and_corrections(seamline, place, tmp_path):
    seamline("load", *place, "--dump", write_lines(tmp_path / "office.sql", DUMP))
    write_lines(tmp_path / "loggers" / "a.csv", [HEADER, VALID_LINE])
    write_datasets(
        tmp_path,
        {
            "log_corrections": [
                (
                    1,
                    make_timestamp("2024-05-01"),
                    make_date("2024-03-10"),
                    1,
                    "Day",
                    70.0,
                    3.0,
                )
            ]
        },
    )

    seamline("watch", str(tmp_path / "loggers"), *place)
    seamline("correct", str(tmp_path / "log_corrections.parquet"), *place)
    assert [row[1:4] for row in seamline("refresh", *place)] == [
        (70, 3, 100),
        (50, 5, 85),
    ]
    assert [
        row[1:4]
        for row in seamline("refresh", *place, "--range", "2024-03-10", "2024-03-10")
    ] == [(70, 3, 100)]


def test_refresh_first_fetches_weather_for_selected_site(
    seamline, place, tmp_path, monkeypatch
):
    yesterday = dt.date.today() - dt.timedelta(days=1)

    class StubWeatherService:
        """Weather service stub that returns the requested latitude as the precipitation value."""

        def answers(self, request, timeout_seconds):
            daily = {
                "time": [str(yesterday)],
                "temperature_2m_mean": [20],
                "precipitation_sum": [request["latitude"]],
            }
            yield WeatherResponse(200, json.dumps({"daily": daily}))

    monkeypatch.setattr(cli, "HttpWeatherService", lambda url: StubWeatherService())
    dump_path = write_lines(
        tmp_path / "office.sql", [DUMP[1].replace("2024-03-10", str(yesterday))]
    )
    seamline("load", *place, "--dump", dump_path)
    (metrics_row,) = seamline(
        "refresh", *place, "--weather-url", "unused", "--site", "47.5,8.5,Europe/Zurich"
    )
    assert metrics_row[-2:] == (47.5, "Heavy Rain")


def test_default_mine_requires_numeric_id(place, capsys):
    with pytest.raises(SystemExit):
        main(
            ["run", *place, "--default-mine", "seven", "M7", "West", "Hills", "Active"]
        )
    assert "whole number" in capsys.readouterr().err


def test_forecast_mines_reuses_saved_model(seamline, place, tmp_path):
    write_datasets(tmp_path, {"equipment_units": [("A", 1, "pump")]})
    seamline("load", *place, "--dump", write_history_dump(tmp_path / "office.sql", 30))
    assert (
        len(
            seamline(
                "refresh",
                *place,
                "--by-mine",
                str(tmp_path / "equipment_units.parquet"),
            )
        )
        == 30
    )

    with pytest.raises(SystemExit, match="train one first"):
        seamline("forecast-mines", *place)
    forecasts = seamline("forecast-mines", *place, "--train")
    assert [row[:3] for row in forecasts] == [(1, make_date("2024-03-31"), 101)]
    assert seamline("forecast-mines", *place) == forecasts


def test_builtin_queries_run_by_name_and_print_results(awkward_data, capsys):
    main(["query", "validation_report", "--data", awkward_data])
    assert "invalid equipment utilization" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", awkward_data])


def test_all_builtin_queries_are_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name for name in get_builtin_queries() if f"`{name}`" not in query_docs
    ] == []
