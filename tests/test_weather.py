"""Tests for fetching and caching weather data. All services and responses are faked; no network is used."""

import io
import json
import urllib.error
import urllib.request
from dataclasses import dataclass
from itertools import islice, repeat
from pathlib import Path
from urllib.parse import parse_qs, urlparse

import pytest
from pyspark.sql import functions as F

from seamline import schemas
from seamline.plans.weather import (
    fetch_and_store_responses,
    upsert_weather_responses,
    update_company_weather,
    update_site_weather,
)
from seamline.queries.weather_sql import WEATHER_CACHE
from seamline.sources import tables
from seamline.sources.datasets import Datasets
from seamline.sources.weather_json import (
    read_saved_payloads,
    read_weather_json,
    extract_weather_for_date,
)
from seamline.sources.weather_service import (
    WeatherResponse,
    HttpWeatherService,
    RetryPolicy,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_timestamp,
    frame,
    make_date,
)

NOW = make_timestamp("2024-09-30 06:00")
TODAY = NOW.date()
NO_BACKOFF_POLICY = RetryPolicy(first_wait_seconds=0)


def body(dates, temperatures, precipitation):
    return json.dumps(
        {
            "daily": {
                "time": dates,
                "temperature_2m_mean": temperatures,
                "precipitation_sum": precipitation,
            }
        }
    )


@dataclass
class ExecutorCallLog:
    """File-backed log of calls made on Spark executors."""

    path: Path

    def note(self, entry):
        with self.path.open("a") as log_file:
            log_file.write(json.dumps(entry) + "\n")

    def entries(self):
        return [json.loads(line) for line in self.path.read_text().splitlines()]


@dataclass
class ConstantWeatherService:
    """Fake service that returns 25 degrees Celsius and fixed precipitation for every requested day."""

    journal: ExecutorCallLog
    rain: float | None = 2.0

    def answers(self, request, timeout_seconds):
        self.journal.note([request["location"], request["past_days"], timeout_seconds])
        dates = [
            make_date(str(request["request_date"]), -days_ago).isoformat()
            for days_ago in range(request["past_days"])
        ]
        yield WeatherResponse(
            200, body(dates, [25] * len(dates), [self.rain] * len(dates))
        )


class ScenarioWeatherService:
    """Fake service that selects a failure scenario based on the request's location name."""

    def answers(self, request, timeout_seconds):
        if request["location"] == "recovers":
            return iter(
                [
                    WeatherResponse(None, None),
                    WeatherResponse(200, "<html>"),
                    WeatherResponse(200, "{}"),
                ]
            )
        if request["location"] == "crashes":
            raise KeyError("latitude")
        return repeat(WeatherResponse(503, "{}"))


@pytest.fixture
def journal(tmp_path):
    return ExecutorCallLog(tmp_path / "journal")


def make_logs_by_age(*mine_age_pairs):
    return frame(
        [
            (make_date(str(TODAY), -days_ago), mine_id, "Day", 1.0, 1.0)
            for mine_id, days_ago in mine_age_pairs
        ],
        schemas.PRODUCTION_LOGS,
    )


def test_invalid_array_elements_do_not_affect_or_misalign_valid_values():
    raw_dates = [
        "2024-02-30",
        "2024-03-01",
        20240302,
        "2024-03-03",
        "2024-03-01",
        "2024-03-04",
        "2024-03-05",
    ]
    payloads = frame(
        [(body(raw_dates, [1, 2, 3, "4", 5, 6e0], [1, 0.25, 3, 4, 5, True, None]),)],
        "body string",
    )
    assert_rows_equal(
        read_weather_json(payloads),
        [
            (make_date("2024-03-01"), 2.0, 0.25),
            (make_date("2024-03-03"), None, 4.0),
            (make_date("2024-03-04"), 6.0, None),
            (make_date("2024-03-05"), None, None),
        ],
    )
    for date, expected in {
        make_date("2024-03-01"): (2.0, 0.25),
        make_date("2024-03-02"): (None, None),
    }.items():
        assert_rows_equal(
            extract_weather_for_date(payloads, F.lit(date)), [(date, *expected)]
        )


def test_rejects_response_bodies_that_are_not_strict_json_objects():
    valid_body = body(["2024-03-01"], [1], [2])
    invalid_bodies = [
        valid_body + "]",
        valid_body + valid_body,
        valid_body + ",1",
        valid_body[:-1],
        f"[{valid_body}]",
        valid_body.replace("2]", "NaN]"),
    ]
    assert read_weather_json(
        frame([(text,) for text in invalid_bodies], "body string")
    ).isEmpty()
    assert not any(WeatherResponse(200, text).is_good for text in invalid_bodies)
    assert (
        WeatherResponse(399, valid_body).is_good
        and not WeatherResponse(400, valid_body).is_good
    )


def test_read_saved_payloads_supports_multiline_json(spark, tmp_path):
    (tmp_path / "pit.json").write_text(
        body(["2024-03-01"], [1], [2]).replace(",", ",\n")
    )
    assert_rows_equal(
        read_weather_json(read_saved_payloads(spark, str(tmp_path))),
        [("pit.json", make_date("2024-03-01"), 1, 2)],
    )


def test_fetch_retries_with_backoff_up_to_max_attempts_and_isolates_failures(
    warehouse, journal, caplog
):
    requests = frame(
        [(location, TODAY) for location in ("recovers", "crashes", "down")],
        "location string, request_date date",
    )
    responses = fetch_and_store_responses(
        warehouse,
        requests.coalesce(1),
        ScenarioWeatherService(),
        NOW,
        sleep=journal.note,
    )
    for _ in range(2):
        assert_rows_equal(
            responses.select(
                "location", "attempts", "outcome", "backoff_seconds", "body"
            ),
            [
                ("recovers", 3, "fetched", 3, "{}"),
                ("crashes", 1, "fallback", 0, None),
                ("down", 5, "fallback", 15, None),
            ],
        )
    assert journal.entries() == [1, 2, 1, 2, 4, 8]
    assert "2 weather requests got no good answer" in caplog.text


def test_http_errors_and_timeouts_are_converted_to_responses(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    side_effects = iter(
        [
            TimeoutError(),
            urllib.error.HTTPError("", 429, "slow down", None, None),
            FakeResponse(b"{}"),
        ]
    )
    calls = []

    def fake_urlopen(url, timeout):
        calls.append((parse_qs(urlparse(url).query), timeout))
        result = next(side_effects)
        if isinstance(result, Exception):
            raise result
        return result

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    request = {
        "latitude": 1.5,
        "longitude": 2.5,
        "timezone": "Etc/GMT+1",
        "past_days": 3,
        "forecast_days": 0,
    }
    responses = HttpWeatherService("https://weather.invalid/daily?units=si").answers(
        request, 15
    )
    assert list(islice(responses, 3)) == [
        WeatherResponse(None, None),
        WeatherResponse(429, None),
        WeatherResponse(200, "{}"),
    ]
    expected_params = request | {
        "units": "si",
        "daily": "temperature_2m_mean,precipitation_sum",
    }
    assert (
        calls
        == [({name: [str(value)] for name, value in expected_params.items()}, 15)] * 3
    )


def test_company_weather_is_refetched_until_complete(warehouse, journal):
    logs = make_logs_by_age((1, 1), (1, 93), (1, -1))
    assert update_company_weather(
        warehouse, logs, ScenarioWeatherService(), NOW, policy=NO_BACKOFF_POLICY
    ).is_empty()
    for rain, expected_rain in ((None, None), (2.0, 2.0), (9.0, 2.0)):
        weather_df = update_company_weather(
            warehouse, logs, ConstantWeatherService(journal, rain), NOW
        ).read()
        assert_rows_equal(
            weather_df,
            [
                (make_date("2024-09-29"), 25.0, expected_rain),
                (TODAY, 25.0, expected_rain),
            ],
        )
    assert journal.entries() == [["default", 2, 15]] * 2


def test_site_weather_is_fetched_once_per_site_on_cache_miss(warehouse, journal):
    mines = frame(
        [(1, "", "", "near", ""), (2, "", "", "far", ""), (3, "", "", "lost", "")],
        schemas.MINES,
    )
    site_rows = [
        ("near", 1.0, 1.0, None),
        ("far", 2.0, 2.0, "UTC"),
        ("lost", None, 3.0, None),
    ]
    sites = frame(site_rows, schemas.WEATHER_SITES)
    logs = make_logs_by_age((1, 0), (1, 2), (2, 91), (3, 0))
    for _ in range(2):
        cache = update_site_weather(
            warehouse, logs, mines, sites, ConstantWeatherService(journal), NOW
        )
        assert_rows_equal(
            cache.read().groupBy("location").count(), [("near", 3), ("far", 92)]
        )
    assert sorted(journal.entries()) == [["far", 92, 15], ["near", 3, 15]]


def test_cache_upsert_is_independent_of_batch_order(spark, warehouse, awkward_data):
    responses = Datasets(spark, awkward_data).responses
    is_later_fetch = F.hour("fetched_at") > 0
    for batch in (
        responses.filter(is_later_fetch),
        responses.filter(~is_later_fetch),
        responses.filter(~is_later_fetch),
    ):
        upsert_weather_responses(warehouse, batch)
    assert_matches_sql(
        warehouse.table(tables.WEATHER_CACHE).read(), WEATHER_CACHE, awkward_data
    )
