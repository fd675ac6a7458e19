"""Warehouse table definitions.

Tables that grow with the number of mines or machines are partitioned by month. Company-wide daily tables
have one row per day and are partitioned by year, unless they are written one month at a time.
"""

from functools import partial

from pyspark.sql import functions as F

from seamline import schemas
from seamline.cluster.sizing import repartition_by_key
from seamline.operators.equipment import READING_TOTAL_COLUMNS
from seamline.operators.ordering import newest_per_key, totals_per_key
from seamline.sources.warehouse import TimePartitioning, TableSpec

_BY_MONTH = TimePartitioning("date")
_BY_YEAR = TimePartitioning("date", "year")
_READING_LAYOUT = {
    "order_by": ("timestamp", "equipment_id"),
    "divided": TimePartitioning("timestamp"),
    "date_of": "timestamp",
}
_READING_TOTALS_SCHEMA = (
    "readings bigint, active_readings bigint, fuel_sum double, fuel_readings bigint"
)

# The five core tables.
MINES = TableSpec("mines", schemas.MINES, ("mine_id",))
PRODUCTION_LOGS = TableSpec(
    "production_logs", schemas.PRODUCTION_LOGS, schemas.SHIFT_KEY, _BY_MONTH
)
EQUIPMENT_SENSORS = TableSpec(
    "equipment_sensors", schemas.EQUIPMENT_SENSORS, **_READING_LAYOUT
)
WEATHER_DATA = TableSpec("weather_data", schemas.WEATHER_DATA, ("date",), _BY_YEAR)
DAILY_METRICS = TableSpec(
    "daily_production_metrics", schemas.DAILY_METRICS, ("date",), _BY_YEAR
)
CORE = (MINES, PRODUCTION_LOGS, EQUIPMENT_SENSORS, WEATHER_DATA, DAILY_METRICS)

# Additional metrics. The range refresh has its own table because its units and labels differ from the full refresh.
RANGE_METRICS = TableSpec(
    "daily_production_metrics_range", schemas.DAILY_METRICS, ("date",), _BY_MONTH
)
BACKFILL_METRICS = TableSpec(
    "daily_production_metrics_backfill",
    f"{schemas.DAILY_METRICS}, run_no int",
    ("date",),
    _BY_MONTH,
)
BACKFILL_PRECOMPUTED = TableSpec(
    "backfill_computed_ahead", schemas.DAILY_METRICS, ("date",), _BY_YEAR
)
BACKFILL_PROGRESS = TableSpec("backfill_progress", "finished_month date, run_no int")
MINE_METRICS = TableSpec(
    "mine_daily_metrics",
    f"mine_id bigint, {schemas.DAILY_METRICS}",
    ("mine_id", "date"),
    _BY_MONTH,
)
MINE_DAYS = TableSpec(
    "mine_daily_production",
    "mine_id bigint, date date, log_rows bigint, total_production_daily double, "
    "average_quality_grade double, refreshed boolean",
    ("mine_id", "date"),
    _BY_MONTH,
)
MACHINE_DAY_SUMMARIES = TableSpec(
    "machine_day_summaries",
    f"date date, equipment_id string, {_READING_TOTALS_SCHEMA}, alerts bigint",
    ("date", "equipment_id"),
    _BY_MONTH,
)
FORECAST_LOG = TableSpec(
    "forecast_log",
    "as_of date, split string, total_production_daily double, date date, predicted_production double, "
    "actual_production double, confidence string",
    ("as_of",),
    TimePartitioning("as_of", "year"),
)

# Corrected and deduplicated logs.
CORRECTED_LOGS = TableSpec(
    "corrected_logs",
    f"{schemas.PRODUCTION_LOGS}, origin string",
    schemas.SHIFT_KEY,
    _BY_MONTH,
)
DISTINCT_LOGS = TableSpec(
    "distinct_logs",
    f"{schemas.PRODUCTION_LOGS}, copies bigint, has_conflict boolean",
    schemas.SHIFT_KEY,
    _BY_MONTH,
)

# Audit tables: rejected and skipped records with reasons, validation messages and completed loads.
REJECTED_LINES = TableSpec(
    "rejected_lines",
    "feed string, file_name string, line_text string, reason string",
    ("feed", "file_name"),
    by_load=True,
)
SKIPPED_DAYS = TableSpec(
    "skipped_metric_days",
    "date date, reason string, shifts_count bigint, total_production_daily double",
    ("date",),
    _BY_YEAR,
)
VALIDATION_LOG = TableSpec("validation_log", "logged_at timestamp_ntz, messages string")
FINISHED_LOADS = TableSpec("finished_loads", "table_name string, load_name string")

# Weather API call log and cache.
WEATHER_CALLS = TableSpec(
    "weather_calls",
    "location string, request_date date, attempts int, outcome string, backoff_seconds int, "
    "response_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    ("request_date", "location"),
    by_load=True,
)
WEATHER_CACHE = TableSpec(
    "weather_cache",
    f"location string, {schemas.WEATHER_DATA}, fetched_at timestamp_ntz, response_id bigint",
    ("location", "date"),
    _BY_MONTH,
)

# Tables maintained by streaming queries.
STREAMED_READINGS = TableSpec(
    "streamed_readings",
    f"{schemas.EQUIPMENT_SENSORS}, file_name string",
    by_load=True,
    **_READING_LAYOUT,
)
DISTINCT_READINGS = TableSpec(
    "distinct_readings", schemas.EQUIPMENT_SENSORS, **_READING_LAYOUT
)
CLEAN_LOGS = TableSpec(
    "clean_logs", schemas.PRODUCTION_LOGS, schemas.SHIFT_KEY, _BY_MONTH, by_load=True
)
QUARANTINED_LOGS = TableSpec(
    "quarantined_logs",
    f"{schemas.PRODUCTION_LOGS}, verdict string",
    schemas.SHIFT_KEY,
    by_load=True,
)
LATEST_CORRECTIONS = TableSpec(
    "latest_corrections",
    f"{schemas.PRODUCTION_LOGS}, correction_id bigint, received_at timestamp_ntz",
    schemas.SHIFT_KEY,
    _BY_MONTH,
    by_load=True,
    combine=partial(
        newest_per_key, key=schemas.SHIFT_KEY, version=("received_at", "correction_id")
    ),
)
EQUIPMENT_STATE = TableSpec(
    "equipment_state",
    "equipment_id string, last_seen_at timestamp_ntz, status string, fuel_consumption double, "
    "maintenance_alert boolean, readings bigint, last_alert_at timestamp_ntz",
    ("equipment_id",),
    by_load=True,
    combine=partial(newest_per_key, key=("equipment_id",), version=("readings",)),
)
UTILIZATION_WINDOWS = TableSpec(
    "utilization_windows",
    f"mine_id bigint, window_start timestamp_ntz, {_READING_TOTALS_SCHEMA}",
    ("window_start", "mine_id"),
    by_load=True,
    combine=lambda df: totals_per_key(
        repartition_by_key(df, "mine_id", "window_start"),
        **dict.fromkeys(READING_TOTAL_COLUMNS, F.sum),
    ),
)
ALERT_SPANS = TableSpec(
    "alert_spans",
    "equipment_id string, span_start timestamp_ntz, first_alert_at timestamp_ntz, "
    "last_alert_at timestamp_ntz, alerts bigint",
    ("equipment_id", "span_start"),
    by_load=True,
    combine=partial(
        totals_per_key, first_alert_at=F.min, last_alert_at=F.max, alerts=F.sum
    ),
)
