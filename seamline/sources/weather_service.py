"""Call a weather service from the executors, with retries and exponential backoff."""

import http.client
import json
import logging
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from seamline.functions.dates import calendar_date
from seamline.sources.weather_json import MIN_HTTP_ERROR_STATUS

log = logging.getLogger(__name__)

# Query parameters taken from each request row, and the daily series to request.
REQUEST_PARAMETERS = ("latitude", "longitude", "timezone", "past_days", "forecast_days")
DAILY_SERIES = "temperature_2m_mean,precipitation_sum"

_OUTCOME_SCHEMA = pa.schema(
    {
        "location": pa.string(),
        "request_date": pa.date32(),
        "attempts": pa.int32(),
        "outcome": pa.string(),
        "backoff_seconds": pa.int32(),
        "response_id": pa.int64(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)

Request = Mapping[str, Any]


class WeatherResponse(NamedTuple):
    """The response to a single attempt. The status is ``None`` after a timeout or connection error."""

    http_status: int | None
    body: str | None
    response_id: int | None = None

    @property
    def is_good(self) -> bool:
        """Whether the call succeeded and its body is a JSON object, with or without daily data."""
        if (
            self.http_status is None
            or self.http_status >= MIN_HTTP_ERROR_STATUS
            or self.body is None
        ):
            return False
        try:
            return isinstance(
                json.loads(self.body, parse_constant=_reject_json_constant), dict
            )
        except (ValueError, RecursionError):
            return False


class WeatherService(Protocol):
    """Interface for weather service clients. Implementations must be picklable."""

    def answers(
        self, request: Request, timeout_seconds: float
    ) -> Iterator[WeatherResponse]:
        """Lazily yield one response per attempt, stopping when no further attempt is possible."""


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings. Defaults to five attempts with a 15-second timeout and backoffs of 1, 2, 4 and 8 seconds."""

    attempts: int = 5
    timeout_seconds: float = 15
    first_wait_seconds: int = 1

    def wait_after(self, attempt: int) -> int:
        """Return the backoff in seconds after the given failed attempt (1-based)."""
        return self.first_wait_seconds * 2 ** (attempt - 1)


@dataclass(frozen=True)
class HttpWeatherService:
    """A weather service client that uses HTTP GET."""

    url: str

    def answers(
        self, request: Request, timeout_seconds: float
    ) -> Iterator[WeatherResponse]:
        parameters = {name: request[name] for name in REQUEST_PARAMETERS} | {
            "daily": DAILY_SERIES
        }
        separator = "&" if "?" in self.url else "?"
        url = f"{self.url}{separator}{urllib.parse.urlencode(parameters)}"
        while True:
            yield self._get(url, timeout_seconds)

    @staticmethod
    def _get(url: str, timeout_seconds: float) -> WeatherResponse:
        try:
            with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
                return WeatherResponse(
                    response.status, response.read().decode(errors="replace")
                )
        except urllib.error.HTTPError as error:
            return WeatherResponse(error.code, None)
        except (OSError, http.client.HTTPException):
            return WeatherResponse(None, None)


class RecordedWeatherService:
    """Replays a call log to evaluate a retry policy. Use with ``build_recorded_requests``."""

    def answers(
        self, request: Request, timeout_seconds: float
    ) -> Iterator[WeatherResponse]:
        return (
            WeatherResponse(call["http_status"], call["body"], call["response_id"])
            for call in request["calls"]
        )


@dataclass(frozen=True)
class ReplayedRequest:
    """Responds to every request by replaying one row from ``build_recorded_requests``."""

    recorded: Request

    def answers(
        self, request: Request, timeout_seconds: float
    ) -> Iterator[WeatherResponse]:
        return RecordedWeatherService().answers(self.recorded, timeout_seconds)


def build_recorded_requests(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Group a call log into one request per location and day, keeping calls up to the policy's attempt limit."""
    attempt_window = Window.partitionBy("location", "request_date").orderBy(
        "fetched_at", "response_id"
    )
    call = F.struct("attempt", "response_id", "http_status", "body")
    return (
        responses.withColumn("request_date", calendar_date("fetched_at"))
        .withColumn("attempt", F.row_number().over(attempt_window))
        .where(F.col("attempt") <= policy.attempts)
        .groupBy("location", "request_date")
        .agg(F.sort_array(F.collect_list(call)).alias("calls"))
    )


def fetch_weather(
    requests: DataFrame,
    service: WeatherService,
    policy: RetryPolicy = RetryPolicy(),
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Fetch one result per request. Requests need ``location``, ``request_date`` and any columns the service reads.

    ``outcome`` is either ``fetched``, with the successful response, or ``fallback``. Every action on the result
    calls the service again, so materialize it before use.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcomes = [
                _fetch_with_retries(request, service, policy, sleep)
                for request in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(outcomes, _OUTCOME_SCHEMA)

    return requests.mapInArrow(fetch_batches, from_arrow_schema(_OUTCOME_SCHEMA))


def _fetch_with_retries(
    request: Request,
    service: WeatherService,
    policy: RetryPolicy,
    sleep: Callable[[float], None],
) -> dict[str, Any]:
    attempts, result = 0, {"outcome": "fallback"}
    try:
        for attempts, response in enumerate(
            service.answers(request, policy.timeout_seconds), start=1
        ):
            if response.is_good:
                result = {"outcome": "fetched", **response._asdict()}
                break
            if attempts == policy.attempts:
                break
            sleep(policy.wait_after(attempts))
    except Exception:
        attempts += 1
        log.exception("Giving up on the weather of %s", request["location"])
    return {
        "location": request["location"],
        "request_date": request["request_date"],
        "attempts": attempts,
        "backoff_seconds": sum(
            policy.wait_after(attempt) for attempt in range(1, attempts)
        ),
        **result,
    }


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
