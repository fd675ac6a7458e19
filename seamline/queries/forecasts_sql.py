"""DuckDB SQL equivalents of the queries in ``queries.forecasts`` that do not need a fitted model."""

from seamline.queries.metrics_sql import FULL_METRICS, MINE_METRICS, SITE_METRICS

_SERIES = (
    ("production", "total_production_daily"),
    ("quality", "average_quality_grade"),
    ("utilization", "equipment_utilization"),
)
_LAGS = ", ".join(
    f"lag({column}, {offset}) OVER series AS {prefix}_lag_{offset}"
    for offset in (1, 2, 3, 7)
    for prefix, column in _SERIES
)
_ROLLING_MEANS = ", ".join(
    f"if(count({column}) OVER (series ROWS {window_size - 1} PRECEDING) = {window_size}, "
    f"avg({column}) OVER (series ROWS {window_size - 1} PRECEDING), NULL) AS {prefix}_rolling_{window_size}"
    for window_size in (3, 7, 14)
    for prefix, column in _SERIES
)

_FEATURES = f"""
SELECT * FROM (
    SELECT * EXCLUDE (weather_impact), {_LAGS}, {_ROLLING_MEANS},
           (isodow(date) - 1)::INT AS day_of_week, day(date)::INT AS day_of_month, month(date)::INT AS month,
           (rainfall_mm > 0)::INT AS is_rainy, (rainfall_mm > 10)::INT AS heavy_rain
    FROM ({{metrics}}) WINDOW series AS ({{partition}} ORDER BY date)
) WHERE COLUMNS(*) IS NOT NULL
"""

COMPANY_FEATURES = _FEATURES.format(
    metrics=f"SELECT * FROM ({FULL_METRICS}) QUALIFY date >= max(date) OVER () - 90",
    partition="",
)

SITE_FEATURES = _FEATURES.format(
    metrics=SITE_METRICS, partition="PARTITION BY location"
)

MINE_FEATURES = _FEATURES.format(metrics=MINE_METRICS, partition="PARTITION BY mine_id")

_LABELLED_FEATURES = f"""
WITH labels AS (SELECT mine_id, date - 1 AS date, total_production_daily AS label FROM ({MINE_METRICS}))
SELECT *, if(row_number() OVER (PARTITION BY mine_id ORDER BY date DESC)
                 <= (count(*) OVER (PARTITION BY mine_id) + 4) // 5, 'test', 'train') AS split
FROM ({MINE_FEATURES}) JOIN labels USING (mine_id, date)
"""

TRAINING_SPLIT = f"SELECT mine_id, date, total_production_daily, label, split FROM ({_LABELLED_FEATURES})"

BASELINE_SCORES = f"""
WITH errors AS (
    SELECT mine_id, label, unnest(['last_value', 'rolling_7', 'rolling_14']) AS baseline,
           unnest([total_production_daily, production_rolling_7, production_rolling_14]) - label AS error
    FROM ({_LABELLED_FEATURES}) WHERE split = 'test'
)
SELECT mine_id, baseline, count(*) AS test_rows, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
       if(max(label) - min(label) >= 1e-9, 1 - avg(error * error) / var_pop(label), NULL) AS r2
FROM errors GROUP BY ALL
"""
