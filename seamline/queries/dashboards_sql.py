"""DuckDB reference SQL for ``queries.dashboards``."""

from seamline.queries.cleaning_sql import (
    FINITE_LOGS,
    FINITE_READINGS,
    FINITE_WEATHER,
    MINE_PRODUCTION,
    POSITIVE_LOGS,
)
from seamline.queries.metrics_sql import FULL_METRICS, MINE_LOCATIONS
from seamline.queries.upkeep_sql import DAY_AND_NIGHT_LOGS
from seamline.queries.weather_sql import WEATHER_LABEL

PRODUCTION_TREND = f"""
SELECT row_number() OVER (ORDER BY date) AS row_no, date, total_production_daily
FROM ({FULL_METRICS}) WHERE date BETWEEN '2024-04-01' AND '2024-04-30'
"""

MINE_PERFORMANCE = f"""
SELECT row_number() OVER (ORDER BY mine_id, mine_name NULLS FIRST, mine_code NULLS FIRST) AS row_no,
       mine_name || ' (' || mine_code || ')' AS mine_name_with_code,
       avg(quality_grade) AS average_quality_grade, count(*) AS total_records,
       sum(tons_extracted) AS total_production
FROM ({POSITIVE_LOGS}) JOIN mines USING (mine_id)
GROUP BY mine_id, mine_name, mine_code
"""

RAIN_VS_PRODUCTION = f"""
SELECT row_number() OVER (ORDER BY rainfall_mm, date) AS row_no, rainfall_mm, total_production_daily,
       weather_impact
FROM ({FULL_METRICS})
"""

PRODUCTION_ROLLUP = f"""
WITH placed AS (
    SELECT *, coalesce(location, 'unknown') AS place, strftime(date, '%Y-%m') AS month
    FROM ({POSITIVE_LOGS}) LEFT JOIN ({MINE_LOCATIONS}) USING (mine_id)
)
SELECT ['location_month', 'location', 'month', 'total'][1 + grouping(place, month)] AS level,
       coalesce(place, 'ALL') AS location, coalesce(month, 'ALL') AS year_month,
       count(DISTINCT mine_id) AS mines_count, count(*) AS total_records,
       sum(tons_extracted) AS total_production, avg(quality_grade) AS average_quality_grade
FROM placed GROUP BY CUBE (place, month) HAVING count(*) > 0
"""

MONTHLY_LEADERS = f"""
WITH totals AS (
    SELECT date_trunc('month', date)::DATE AS month_start, mine_id, sum(tons_extracted) AS tons
    FROM ({POSITIVE_LOGS}) GROUP BY ALL
), ranked AS (
    SELECT month_start,
           row_number() OVER (PARTITION BY month_start ORDER BY round(tons, 2) DESC, mine_id)::INT AS rank_no,
           mine_id, round(tons, 2) AS total_production, tons / sum(tons) OVER (PARTITION BY month_start) AS share
    FROM totals
)
SELECT ranked.*, earlier.rank_no AS previous_rank
FROM ranked LEFT JOIN ranked AS earlier
    ON earlier.mine_id = ranked.mine_id AND earlier.month_start + INTERVAL 1 MONTH = ranked.month_start
WHERE ranked.rank_no <= 10
"""

SHIFT_COMPARISON = f"""
SELECT mine_id,
       count(*) FILTER (shift = 'Day') AS day_records,
       count(*) FILTER (shift = 'Night') AS night_records,
       avg(tons_extracted) FILTER (shift = 'Day') AS day_mean_tons,
       avg(tons_extracted) FILTER (shift = 'Night') AS night_mean_tons,
       avg(quality_grade) FILTER (shift = 'Day') AS day_mean_grade,
       avg(quality_grade) FILTER (shift = 'Night') AS night_mean_grade,
       night_mean_tons / day_mean_tons AS night_to_day
FROM ({DAY_AND_NIGHT_LOGS}) WHERE tons_extracted > 0 GROUP BY mine_id
"""

FUEL_PER_TON = f"""
WITH mined AS (
    SELECT mine_id, date_trunc('month', date)::DATE AS month_start, sum(tons_extracted) AS tons
    FROM ({POSITIVE_LOGS}) GROUP BY ALL
), burnt AS (
    SELECT mine_id, date_trunc('month', timestamp)::DATE AS month_start, sum(fuel_consumption) AS fuel
    FROM ({FINITE_READINGS}) JOIN equipment_units USING (equipment_id)
    WHERE fuel_consumption > 0 AND mine_id IS NOT NULL GROUP BY ALL
)
SELECT mine_id, month_start, coalesce(tons, 0) AS total_production, coalesce(fuel, 0) AS total_fuel,
       fuel / tons AS fuel_per_ton
FROM mined FULL JOIN burnt USING (mine_id, month_start)
"""

_CLAMPED_MINE_PRODUCTION = f"""
SELECT mine_id, date, sum(greatest(tons_extracted, 0)) AS tons FROM ({FINITE_LOGS}) GROUP BY ALL
"""

MONTH_TO_DATE = f"""
WITH calendar AS (
    SELECT mine_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM production_logs GROUP BY mine_id
)
SELECT mine_id, date, tons IS NOT NULL AS reported, coalesce(tons, 0) AS total_production_daily,
       sum(coalesce(tons, 0)) OVER (PARTITION BY mine_id, date_trunc('month', date) ORDER BY date)
           AS month_to_date
FROM calendar LEFT JOIN ({_CLAMPED_MINE_PRODUCTION}) USING (mine_id, date)
"""

ANOMALY_DAYS = f"""
SELECT mine_id, date, tons AS total_production_daily, (count(*) OVER fortnight)::INT AS baseline_days,
       avg(tons) OVER fortnight AS baseline_mean, stddev_samp(tons) OVER fortnight AS baseline_stddev,
       if(tons > baseline_mean, 'high', 'low') AS direction
FROM ({_CLAMPED_MINE_PRODUCTION})
WINDOW fortnight AS (
    PARTITION BY mine_id ORDER BY date RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY baseline_days >= 7 AND baseline_stddev > 1e-6 AND abs(tons - baseline_mean) > 3 * baseline_stddev
"""

SMOOTHED_PRODUCTION = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY mine_id ORDER BY date) AS step FROM ({MINE_PRODUCTION})
), smoothed AS (
    SELECT *, total_production_daily AS level, 0::DOUBLE AS trend FROM days WHERE step = 1
    UNION ALL
    SELECT days.*, 0.3 * days.total_production_daily + 0.7 * (level + trend) AS new_level,
           0.1 * (new_level - level) + 0.9 * trend
    FROM smoothed JOIN days ON days.mine_id = smoothed.mine_id AND days.step = smoothed.step + 1
)
SELECT mine_id, date, total_production_daily, level, level + trend AS next_forecast FROM smoothed
"""

PRODUCTION_WITH_RAINFALL = f"""
SELECT mine_id, date, total_production_daily, rain AS rainfall_mm, {WEATHER_LABEL} AS weather_impact
FROM ({MINE_PRODUCTION}) JOIN ({FINITE_WEATHER}) USING (date) WHERE rain IS NOT NULL
"""

PRODUCTION_BY_WEATHER = f"""
SELECT *, mean_production / max(mean_production) FILTER (weather_impact = 'Clear') OVER (PARTITION BY mine_id)
              AS ratio_to_clear
FROM (SELECT mine_id, weather_impact, count(*) AS days_count, avg(total_production_daily) AS mean_production,
             avg(rainfall_mm) AS mean_rainfall_mm
      FROM ({PRODUCTION_WITH_RAINFALL}) GROUP BY ALL)
"""

RAIN_REGRESSION = f"""
WITH lagged AS (
    SELECT mine_id, date, total_production_daily AS tons, unnest([0, 1, 2, 3]) AS lag_days FROM ({MINE_PRODUCTION})
), fitted AS (
    SELECT mine_id, lag_days, count(*) AS pairs, corr(tons, rain) AS r,
           regr_slope(tons, rain) AS slope, regr_intercept(tons, rain) AS intercept,
           pairs >= 3 AND max(rain) - min(rain) >= 1e-9 AND max(tons) - min(tons) >= 1e-9 AS fits
    FROM lagged JOIN ({FINITE_WEATHER}) AS weather ON weather.date = lagged.date - lag_days
    WHERE rain IS NOT NULL GROUP BY mine_id, lag_days
)
SELECT mine_id, lag_days, pairs, if(fits, r, NULL) AS correlation, if(fits, slope, NULL) AS tons_per_mm,
       if(fits, intercept, NULL) AS dry_day_tons
FROM fitted
"""
