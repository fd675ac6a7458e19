"""Shared DuckDB SQL fragments: the raw tables with non-finite values replaced by null."""

FINITE_LOGS = """
SELECT * REPLACE (if(isfinite(tons_extracted), tons_extracted, NULL) AS tons_extracted,
                  if(isfinite(quality_grade), quality_grade, NULL) AS quality_grade)
FROM production_logs
"""

FINITE_CORRECTIONS = FINITE_LOGS.replace("production_logs", "log_corrections")

FINITE_READINGS = """
SELECT * REPLACE (if(isfinite(fuel_consumption), fuel_consumption, NULL) AS fuel_consumption)
FROM equipment_sensors
"""

FINITE_WEATHER = """
SELECT date,
       if(isfinite(temperature_mean), temperature_mean, NULL) AS temperature,
       if(isfinite(precipitation_sum), precipitation_sum, NULL) AS rain
FROM weather_data
"""

POSITIVE_LOGS = f"SELECT * FROM ({FINITE_LOGS}) WHERE tons_extracted > 0"

DATED_READINGS = f"""
SELECT *, timestamp::DATE AS date, if(status = 'active', 100.0, 0.0)::DOUBLE AS active_percent
FROM ({FINITE_READINGS})
"""

MINE_PRODUCTION = f"""
SELECT mine_id, date, sum(tons_extracted) AS total_production_daily FROM ({POSITIVE_LOGS}) GROUP BY ALL
"""
