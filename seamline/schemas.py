"""Schemas of the input datasets and output metrics.

Timestamps are in site-local time with no time zone. Missing values are null; NaN and infinities in
the input are treated as null wherever a measure is used.
"""

MINES = "mine_id bigint, mine_code string, mine_name string, location string, operational_status string"

PRODUCTION_LOGS = "date date, mine_id bigint, shift string, tons_extracted double, quality_grade double"

LOG_CORRECTIONS = f"correction_id bigint, received_at timestamp_ntz, {PRODUCTION_LOGS}"

EQUIPMENT_SENSORS = (
    "timestamp timestamp_ntz, equipment_id string, status string, "
    "fuel_consumption double, maintenance_alert boolean"
)

EQUIPMENT_UNITS = "equipment_id string, mine_id bigint, equipment_type string"

WEATHER_DATA = "date date, temperature_mean double, precipitation_sum double"

WEATHER_SITES = "location string, latitude double, longitude double, timezone string"

WEATHER_RESPONSES = "response_id bigint, location string, fetched_at timestamp_ntz, http_status int, body string"

NUMBERED_LINES = "file_name string, line_no bigint, line_text string"

DAILY_METRICS = (
    "date date, total_production_daily double, average_quality_grade double, "
    "equipment_utilization double, fuel_efficiency double, rainfall_mm double, weather_impact string"
)


def get_column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a flat DDL schema, in order."""
    return tuple(field.split()[0] for field in schema.split(","))


LOG_COLUMNS = get_column_names(PRODUCTION_LOGS)
SENSOR_COLUMNS = get_column_names(EQUIPMENT_SENSORS)
METRIC_COLUMNS = get_column_names(DAILY_METRICS)

SHIFT_KEY = ("date", "mine_id", "shift")

# Date column that the warehouse derives from a timestamp; see ``TableSpec.date_of``.
STORED_DATE_COL = "calendar_date"
