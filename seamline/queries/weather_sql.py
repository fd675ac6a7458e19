"""DuckDB SQL equivalents of the queries in ``queries.weather``."""

from seamline.queries.cleaning_sql import FINITE_WEATHER

_UNIFORM_DRAW = (
    "(('0x' || md5(strftime(date, '%Y-%m-%d') || ':{}')[:8])::BIGINT / 4294967296.0)"
)
_BY_SEASON = "(CASE WHEN month(date) IN (12, 1, 2) THEN {} WHEN month(date) IN (6, 7, 8) THEN {} ELSE {} END)::DOUBLE"

SEASONAL_TEMPERATURE = (
    f"{_BY_SEASON.format(26.0, 27.0, 26.5)} - 2 + 5 * {_UNIFORM_DRAW.format(1)}"
)
SEASONAL_RAIN = (
    f"if({_UNIFORM_DRAW.format(2)} < {_BY_SEASON.format(0.7, 0.2, 0.4)}, "
    f"{_BY_SEASON.format(25, 8, 15)} * {_UNIFORM_DRAW.format(3)}, 0)"
)

ROUND_ONE_DECIMAL = "round(({})::DECIMAL(24, 12), 1)::DOUBLE"
WEATHER_LABEL = "CASE WHEN rain > 10 THEN 'Heavy Rain' WHEN rain > 0 THEN 'Light Rain' WHEN rain <= 0 THEN 'Clear' END"

UNROUNDED_CALENDAR = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM production_logs
), observed AS (SELECT *, true AS is_observed FROM ({FINITE_WEATHER}))
SELECT date,
       if(is_observed, temperature, {SEASONAL_TEMPERATURE}) AS temperature,
       if(is_observed, rain, {SEASONAL_RAIN}) AS rain,
       if(is_observed, 'observed', 'imputed') AS weather_source
FROM calendar LEFT JOIN observed USING (date)
"""

_ROUNDED_WEATHER = f"""
{ROUND_ONE_DECIMAL.format("temperature")} AS temperature_mean, {ROUND_ONE_DECIMAL.format("rain")} AS precipitation_sum,
{WEATHER_LABEL} AS weather_impact, weather_source
"""

WEATHER_CALENDAR = f"SELECT date, {_ROUNDED_WEATHER} FROM ({UNROUNDED_CALENDAR})"

_PARSE_JSON_NUMBER = "if(json_type({0}) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast({0} AS DOUBLE), NULL)"

RESPONSE_DAYS = f"""
WITH answers AS MATERIALIZED (
    SELECT * FROM weather_responses WHERE http_status < 400 AND json_valid(body)
), elements AS (
    SELECT response_id, location, fetched_at,
           unnest(json_extract(body, '$.daily.time[*]')) AS time,
           unnest(range(len(json_extract(body, '$.daily.time[*]')))) AS position,
           unnest(json_extract(body, '$.daily.temperature_2m_mean[*]')) AS temperature,
           unnest(json_extract(body, '$.daily.precipitation_sum[*]')) AS rain
    FROM answers
)
SELECT response_id, location, fetched_at, try_cast(time ->> '$' AS DATE) AS date,
       {_PARSE_JSON_NUMBER.format("temperature")} AS temperature_mean, {_PARSE_JSON_NUMBER.format("rain")} AS precipitation_sum
FROM elements
WHERE regexp_full_match(time ->> '$', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY response_id, date ORDER BY position) = 1
"""

_IS_LATEST = "row_number() OVER (PARTITION BY location, date ORDER BY fetched_at DESC, response_id DESC) = 1"

WEATHER_CACHE = f"""
SELECT location, date, temperature_mean, precipitation_sum, fetched_at, response_id
FROM ({RESPONSE_DAYS})
WHERE temperature_mean IS NOT NULL AND precipitation_sum IS NOT NULL
QUALIFY {_IS_LATEST}
"""

REQUEST_PLAN = f"""
WITH missing AS (
    SELECT location, date FROM production_logs JOIN mines USING (mine_id)
    WHERE DATE '2024-09-30' - date BETWEEN 0 AND 92
    EXCEPT
    SELECT location, date FROM ({WEATHER_CACHE})
)
SELECT location, latitude, longitude, coalesce(timezone, 'Asia/Jakarta') AS timezone,
       count(*) AS missing_days, least(DATE '2024-09-30' - min(date) + 1, 92)::INT AS past_days,
       0 AS forecast_days
FROM weather_sites JOIN missing USING (location)
WHERE isfinite(latitude) AND isfinite(longitude)
GROUP BY ALL
"""

FETCH_OUTCOMES = """
WITH calls AS (
    SELECT location, fetched_at::DATE AS request_date, response_id,
           row_number() OVER (PARTITION BY location, request_date ORDER BY fetched_at, response_id) AS attempt,
           http_status < 400 AND json_type(if(json_valid(body), body, NULL)) = 'OBJECT' AS is_good
    FROM weather_responses
    QUALIFY attempt <= 5
)
SELECT location, request_date,
       coalesce(min(attempt) FILTER (is_good), max(attempt))::INT AS attempts,
       if(bool_or(is_good), 'fetched', 'fallback') AS outcome,
       arg_min(response_id, attempt) FILTER (is_good) AS response_id,
       (2 ** (attempts - 1) - 1)::INT AS backoff_seconds
FROM calls
GROUP BY location, request_date
"""

SITE_WEATHER = f"""
WITH answered AS (
    SELECT *, temperature_mean IS NOT NULL AND precipitation_sum IS NOT NULL AS is_complete
    FROM ({RESPONSE_DAYS}) WHERE DATE '2024-09-30' - date BETWEEN 0 AND 92 QUALIFY {_IS_LATEST}
), site_days AS (
    SELECT location, unnest((SELECT list(DISTINCT date) FROM production_logs)) AS date FROM weather_sites
), filled AS (
    SELECT location, date,
           CASE is_complete WHEN true THEN temperature_mean WHEN false THEN NULL
                ELSE {SEASONAL_TEMPERATURE} END AS temperature,
           CASE is_complete WHEN true THEN precipitation_sum WHEN false THEN NULL
                ELSE {SEASONAL_RAIN} END AS rain,
           CASE is_complete WHEN true THEN 'observed' WHEN false THEN 'rejected'
                ELSE 'imputed' END AS weather_source
    FROM site_days LEFT JOIN answered USING (location, date)
)
SELECT location, date, {_ROUNDED_WEATHER} FROM filled
"""

RAIN_REVISIONS = f"""
WITH days AS MATERIALIZED ({RESPONSE_DAYS}), figures AS (
    SELECT location, date,
           first(precipitation_sum ORDER BY fetched_at, response_id) FILTER (date = fetched_at::DATE - 1)
               AS first_rain_mm,
           last(precipitation_sum ORDER BY fetched_at, response_id) FILTER (temperature_mean IS NOT NULL)
               AS final_rain_mm
    FROM days WHERE precipitation_sum IS NOT NULL GROUP BY location, date
)
SELECT *, final_rain_mm - first_rain_mm AS revision_mm,
       (first_rain_mm > 0, first_rain_mm > 10) <> (final_rain_mm > 0, final_rain_mm > 10) AS label_changed
FROM figures WHERE revision_mm IS NOT NULL
"""

BUSIEST_SITE_RECENT_DAYS = f"""
WITH site AS (
    SELECT location FROM weather_sites JOIN weather_responses USING (location)
    WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY location ORDER BY count(*) DESC, location LIMIT 1
), runs AS (
    SELECT request_date, response_id FROM ({FETCH_OUTCOMES}) JOIN site USING (location)
    ORDER BY request_date DESC LIMIT 3
)
SELECT date, temperature_mean, precipitation_sum, response_id
FROM ({RESPONSE_DAYS}) JOIN runs USING (response_id)
WHERE request_date - date BETWEEN 0 AND 92 AND temperature_mean IS NOT NULL AND precipitation_sum IS NOT NULL
QUALIFY {_IS_LATEST}
"""
