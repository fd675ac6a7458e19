"""DuckDB SQL equivalents of the queries in ``queries.metrics``."""

from seamline.queries.cleaning_sql import (
    DATED_READINGS,
    FINITE_LOGS,
    FINITE_WEATHER,
    MINE_PRODUCTION,
    POSITIVE_LOGS,
)
from seamline.queries.weather_sql import (
    BUSIEST_SITE_RECENT_DAYS,
    ROUND_ONE_DECIMAL,
    UNROUNDED_CALENDAR,
    WEATHER_CACHE,
    WEATHER_LABEL,
)

_FULL_METRICS_TEMPLATE = f"""
WITH production AS (
    SELECT {{key}}, sum(tons_extracted) AS total, coalesce(avg(quality_grade), 0) AS grade
    FROM ({POSITIVE_LOGS}) GROUP BY ALL
), equipment AS (
    SELECT {{key}}, avg(active_percent) AS utilization, coalesce(avg(fuel_consumption), 0) AS fuel
    FROM ({DATED_READINGS}) LEFT JOIN equipment_units USING (equipment_id) GROUP BY ALL
)
SELECT {{key}}, total AS total_production_daily, grade AS average_quality_grade,
       coalesce(utilization, 85) AS equipment_utilization,
       if(coalesce(fuel, 20) > 0, 1000 * coalesce(fuel, 20) / total, 2.5) AS fuel_efficiency,
       {ROUND_ONE_DECIMAL.format("rain")} AS rainfall_mm, {WEATHER_LABEL} AS weather_impact
FROM production LEFT JOIN equipment USING ({{key}}) JOIN ({UNROUNDED_CALENDAR}) USING (date)
WHERE rain IS NOT NULL AND temperature IS NOT NULL
"""

FULL_METRICS = _FULL_METRICS_TEMPLATE.format(key="date")

MINE_METRICS = _FULL_METRICS_TEMPLATE.format(key="mine_id, date")

METRICS_WITH_FETCHED_WEATHER = f"""
WITH weather_data AS ({BUSIEST_SITE_RECENT_DAYS})
SELECT metrics.*, if(response_id IS NULL, 'imputed', 'observed') AS weather_source, response_id
FROM ({FULL_METRICS}) metrics LEFT JOIN weather_data USING (date)
"""

ASSUMPTION_COUNTS = f"""
WITH equipment AS (
    SELECT mine_id, date, coalesce(avg(fuel_consumption), 0) AS fuel
    FROM ({DATED_READINGS}) JOIN equipment_units USING (equipment_id) GROUP BY ALL
), days AS (
    SELECT *, rain IS NOT NULL AND temperature IS NOT NULL AS kept
    FROM ({MINE_PRODUCTION}) LEFT JOIN equipment USING (mine_id, date) JOIN ({UNROUNDED_CALENDAR}) USING (date)
)
SELECT mine_id, date_trunc('month', date)::DATE AS month_start,
       count(*) FILTER (kept) AS metric_days, count(*) FILTER (NOT kept) AS skipped_days,
       count(*) FILTER (kept AND fuel IS NULL) AS assumed_equipment_days,
       count(*) FILTER (kept AND fuel <= 0) AS assumed_efficiency_days,
       count(*) FILTER (kept AND weather_source = 'imputed') AS imputed_weather_days
FROM days GROUP BY ALL
"""

MACHINE_DAYS = f"""
SELECT date, equipment_id, count(*) AS readings, avg(active_percent) AS utilization,
       avg(fuel_consumption) AS avg_fuel_consumption, count(*) FILTER (maintenance_alert) AS alerts
FROM ({DATED_READINGS}) GROUP BY ALL
"""

_CLAMPED_TOTALS = (
    "sum(greatest(tons_extracted, 0)) AS total, avg(quality_grade) AS grade"
)
_FLEET_MEANS = "avg(utilization) AS utilization, avg(avg_fuel_consumption) AS fuel"
_RANGE_COLUMNS = f"""
total AS total_production_daily, grade AS average_quality_grade, utilization AS equipment_utilization,
if(total > 0, fuel / total, 0) AS fuel_efficiency, {ROUND_ONE_DECIMAL.format("coalesce(rain, 0)")} AS rainfall_mm,
CASE WHEN rainfall_mm > 10 THEN 'High Rain' WHEN rainfall_mm > 0 THEN 'Low Rain' ELSE 'No Rain' END
    AS weather_impact
"""

RANGE_METRICS_OF_ALL_DATES = f"""
WITH production AS (SELECT date, {_CLAMPED_TOTALS} FROM ({FINITE_LOGS}) GROUP BY ALL),
     equipment AS (SELECT date, {_FLEET_MEANS} FROM ({MACHINE_DAYS}) GROUP BY ALL)
SELECT date, {_RANGE_COLUMNS}
FROM production LEFT JOIN equipment USING (date) JOIN ({UNROUNDED_CALENDAR}) USING (date)
"""

RANGE_METRICS = f"SELECT * FROM ({RANGE_METRICS_OF_ALL_DATES}) WHERE date BETWEEN '2024-01-01' AND '2024-06-14'"

BACKFILLED_METRICS = f"""
SELECT * EXCLUDE (month_no), if(month_no <= 2, 1, 2) AS run_no
FROM (SELECT *, dense_rank() OVER (ORDER BY date_trunc('month', date)) AS month_no
      FROM ({RANGE_METRICS_OF_ALL_DATES}))
"""

MINE_LOCATIONS = "SELECT mine_id, min(location) AS location FROM mines WHERE location IS NOT NULL GROUP BY mine_id"

SITE_METRICS = f"""
WITH production AS (
    SELECT location, date, {_CLAMPED_TOTALS}
    FROM ({FINITE_LOGS}) JOIN ({MINE_LOCATIONS}) USING (mine_id) GROUP BY ALL
), equipment AS (
    SELECT location, date, {_FLEET_MEANS}
    FROM ({MACHINE_DAYS}) JOIN equipment_units USING (equipment_id) JOIN ({MINE_LOCATIONS}) USING (mine_id)
    GROUP BY ALL
), observed AS (SELECT location, date, precipitation_sum AS rain FROM ({WEATHER_CACHE}))
SELECT location, date, {_RANGE_COLUMNS}
FROM production LEFT JOIN equipment USING (location, date) LEFT JOIN observed USING (location, date)
"""

SKIPPED_DAYS = f"""
SELECT date, if(rain IS NULL, 'null_rain', 'null_temperature') AS reason,
       count(*) AS shifts_count, sum(tons_extracted) AS total_production_daily
FROM ({POSITIVE_LOGS}) JOIN ({FINITE_WEATHER}) USING (date)
WHERE rain IS NULL OR temperature IS NULL
GROUP BY ALL
"""

_RULE_VIOLATIONS_TEMPLATE = """
SELECT {key}, 1 AS rule_no, 'negative production' AS problem, total_production_daily AS found_value
FROM days WHERE total_production_daily < 0
UNION ALL
SELECT {key}, 2, 'invalid equipment utilization', equipment_utilization
FROM days WHERE equipment_utilization NOT BETWEEN 0 AND 100
UNION ALL
SELECT {key}, 3, 'missing weather data', rainfall_mm FROM days WHERE rainfall_mm IS NULL
UNION ALL
SELECT {key}, 4, 'invalid quality grades', average_quality_grade
FROM days WHERE average_quality_grade NOT BETWEEN 0 AND 10
"""

VALIDATION_REPORT = f"""
WITH days AS ({RANGE_METRICS_OF_ALL_DATES}), rules(rule_no, problem) AS (
    VALUES (1, 'negative production'), (2, 'invalid equipment utilization'),
           (3, 'missing weather data'), (4, 'invalid quality grades')
)
SELECT rule_no, problem, count(date) AS violations,
       if(violations > 0, 'Found ' || violations || ' days with ' || problem, NULL) AS message,
       sum(count(date)) OVER () = 0 AS is_valid
FROM rules LEFT JOIN ({_RULE_VIOLATIONS_TEMPLATE.format(key="date")}) USING (rule_no, problem)
GROUP BY rule_no, problem
"""

MINE_DAY_VIOLATIONS = f"""
WITH production AS (
    SELECT mine_id, date, round(sum(tons_extracted), 6) AS total_production_daily,
           round(avg(quality_grade), 6) AS average_quality_grade
    FROM ({FINITE_LOGS}) GROUP BY ALL
), equipment AS (
    SELECT mine_id, date, round(avg(active_percent), 6) AS equipment_utilization
    FROM ({DATED_READINGS}) JOIN equipment_units USING (equipment_id) GROUP BY ALL
), days AS (
    SELECT *, rain AS rainfall_mm
    FROM production LEFT JOIN equipment USING (mine_id, date) LEFT JOIN ({FINITE_WEATHER}) USING (date)
)
{_RULE_VIOLATIONS_TEMPLATE.format(key="mine_id, date")}
"""

DEFINITION_COMPARISON = f"""
WITH production AS (
    SELECT date, count(*) AS logs, count(*) FILTER (tons_extracted > 0) AS positive_logs,
           avg(quality_grade) FILTER (tons_extracted > 0) AS grade_positive, avg(quality_grade) AS grade_all
    FROM ({FINITE_LOGS}) GROUP BY ALL
), pooled AS (
    SELECT date, avg(active_percent) AS utilization_pooled, avg(fuel_consumption) AS fuel_pooled
    FROM ({DATED_READINGS}) GROUP BY ALL
), fleet AS (SELECT date, {_FLEET_MEANS} FROM ({MACHINE_DAYS}) GROUP BY ALL)
SELECT date, coalesce(logs, 0) AS log_rows, coalesce(positive_logs, 0) AS shifts_count,
       grade_positive, grade_all, utilization_pooled, utilization AS utilization_per_machine,
       fuel_pooled, fuel AS fuel_per_machine
FROM pooled JOIN fleet USING (date) FULL JOIN production USING (date)
"""
