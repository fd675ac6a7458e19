"""DuckDB SQL equivalents of the queries in ``queries.upkeep``."""

from seamline.queries.cleaning_sql import FINITE_CORRECTIONS, FINITE_LOGS

LATEST_CORRECTIONS = f"""
SELECT date, mine_id, shift, tons_extracted, quality_grade, correction_id, received_at
FROM ({FINITE_CORRECTIONS})
QUALIFY row_number() OVER (PARTITION BY date, mine_id, shift ORDER BY received_at DESC, correction_id DESC) = 1
"""

MERGED_LOGS = f"""
WITH winners AS ({LATEST_CORRECTIONS}),
     reported AS (SELECT DISTINCT date, mine_id, shift, 'updated' AS origin FROM production_logs)
SELECT *, 'kept' AS origin FROM ({FINITE_LOGS}) ANTI JOIN winners USING (date, mine_id, shift)
UNION ALL
SELECT date, mine_id, shift, tons_extracted, quality_grade, coalesce(origin, 'inserted')
FROM winners LEFT JOIN reported USING (date, mine_id, shift)
"""

RESTATED_DAYS = f"""
WITH earlier AS (SELECT date, sum(greatest(tons_extracted, 0)) AS tons FROM ({FINITE_LOGS}) GROUP BY ALL)
SELECT date, count(*) FILTER (origin <> 'kept') AS corrected_shifts, coalesce(tons, 0) AS tons_before,
       sum(greatest(tons_extracted, 0)) AS tons_after,
       100 * (tons_after - tons_before) / nullif(tons_before, 0) AS change_percent
FROM ({MERGED_LOGS}) LEFT JOIN earlier USING (date)
GROUP BY date, tons HAVING corrected_shifts > 0
"""

CORRECTED_MINE_DAYS = f"""
SELECT mine_id, date, count(*) AS log_rows, sum(greatest(tons_extracted, 0)) AS total_production_daily,
       avg(quality_grade) AS average_quality_grade, bool_or(origin <> 'kept') AS refreshed
FROM ({MERGED_LOGS}) GROUP BY ALL
"""

DISTINCT_LOGS = f"""
SELECT *, count(*) OVER (PARTITION BY date, mine_id, shift) > 1 AS has_conflict
FROM (SELECT *, count(*) AS copies FROM ({FINITE_LOGS}) GROUP BY ALL)
"""

DAY_AND_NIGHT_LOGS = f"""
SELECT * REPLACE (if(lower(trim(shift, ' ')) = 'day', 'Day', 'Night') AS shift)
FROM ({FINITE_LOGS}) WHERE lower(trim(shift, ' ')) IN ('day', 'night')
"""

MISSING_SHIFTS = f"""
WITH logs AS ({DAY_AND_NIGHT_LOGS}), owed AS (
    SELECT mine_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date,
           list(DISTINCT shift) AS shifts
    FROM logs GROUP BY mine_id
)
SELECT mine_id, date, unnest(shifts) AS shift FROM owed
EXCEPT
SELECT mine_id, date, shift FROM logs
"""

_UNMATCHED_MINES = """
SELECT '{}' AS check_name, mine_id, NULL::VARCHAR AS text_key, count(*) AS row_count
FROM {} ANTI JOIN {} USING (mine_id) WHERE mine_id IS NOT NULL GROUP BY mine_id
"""
_UNMATCHED_TEXT = """
SELECT '{0}', NULL, {3}, count(*) FROM {1} ANTI JOIN {2} USING ({3}) WHERE {3} IS NOT NULL GROUP BY {3}
"""

UNMATCHED_KEYS = " UNION ALL ".join(
    [
        _UNMATCHED_MINES.format("logs_without_mine", "production_logs", "mines"),
        _UNMATCHED_MINES.format("mine_without_logs", "mines", "production_logs"),
        _UNMATCHED_MINES.format("unit_without_mine", "equipment_units", "mines"),
        _UNMATCHED_TEXT.format(
            "readings_without_unit",
            "equipment_sensors",
            "equipment_units",
            "equipment_id",
        ),
        _UNMATCHED_TEXT.format(
            "unit_without_readings",
            "equipment_units",
            "equipment_sensors",
            "equipment_id",
        ),
        _UNMATCHED_TEXT.format(
            "location_without_site", "mines", "weather_sites", "location"
        ),
    ]
)

_PROFILE = """
SELECT '{0}' AS table_name, '{1}' AS column_name, count(*) AS row_count, count(*) - count({1}) AS null_count,
       0::BIGINT AS non_finite_count, count(DISTINCT {1}) AS distinct_count,
       NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value
FROM {0}
"""
_MEASURE_PROFILE = """
SELECT '{0}', '{1}', count(*), count(*) - count({1}), count(*) FILTER (NOT isfinite({1})),
       count(DISTINCT {1}) FILTER (isfinite({1})), min({1}) FILTER (isfinite({1})), max({1}) FILTER (isfinite({1}))
FROM {0}
"""

SOURCE_PROFILE = " UNION ALL ".join(
    [
        _PROFILE.format("production_logs", "date"),
        _PROFILE.format("production_logs", "mine_id"),
        _PROFILE.format("production_logs", "shift"),
        _MEASURE_PROFILE.format("production_logs", "tons_extracted"),
        _MEASURE_PROFILE.format("production_logs", "quality_grade"),
        _PROFILE.format("equipment_sensors", "timestamp"),
        _PROFILE.format("equipment_sensors", "equipment_id"),
        _PROFILE.format("equipment_sensors", "status"),
        _MEASURE_PROFILE.format("equipment_sensors", "fuel_consumption"),
        _PROFILE.format("equipment_sensors", "maintenance_alert"),
    ]
)
