"""DuckDB SQL equivalents of the queries in ``queries.equipment``."""

_STATUS_BY_TIMESTAMP = """
SELECT equipment_id, timestamp, coalesce(bool_or(status = 'active'), false) AS is_up,
       coalesce(bool_or(maintenance_alert), false) AS has_alert,
       lead(timestamp) OVER (PARTITION BY equipment_id ORDER BY timestamp) AS following
FROM equipment_sensors GROUP BY equipment_id, timestamp
"""

DOWNTIME_EPISODES = f"""
WITH outlook AS (
    SELECT *, min(timestamp) FILTER (is_up) OVER (PARTITION BY equipment_id ORDER BY timestamp DESC) AS resumed_at
    FROM ({_STATUS_BY_TIMESTAMP})
)
SELECT equipment_id, min(timestamp) AS started_at, max(timestamp) AS last_down_at, resumed_at,
       count(*) AS instants, epoch(resumed_at - started_at) AS down_seconds, bool_or(has_alert) AS had_alert
FROM outlook WHERE NOT is_up GROUP BY equipment_id, resumed_at
"""

TIME_WEIGHTED_UTILIZATION = f"""
WITH held AS (
    SELECT *, least(following, timestamp + INTERVAL 6 HOURS) AS ends_at,
           unnest([timestamp::DATE, timestamp::DATE + 1]) AS date
    FROM ({_STATUS_BY_TIMESTAMP}) WHERE following IS NOT NULL
), shares AS (
    SELECT *, epoch(least(ends_at, (date + 1)::TIMESTAMP) - greatest(timestamp, date::TIMESTAMP)) AS seconds
    FROM held
)
SELECT equipment_id, date, sum(seconds) AS covered_seconds, sum(if(is_up, seconds, 0)) AS active_seconds,
       100 * active_seconds / covered_seconds AS utilization
FROM shares WHERE seconds > 0 GROUP BY equipment_id, date
"""

REPORTING_GAPS = f"""
SELECT * FROM (
    SELECT equipment_id, timestamp AS silent_from, following AS silent_until,
           epoch(coalesce(following, max(timestamp) OVER ()) - timestamp) AS silent_seconds
    FROM ({_STATUS_BY_TIMESTAMP})
) WHERE silent_seconds > 86400
"""

MAINTENANCE_DELAYS = """
WITH alerts AS (SELECT DISTINCT equipment_id, timestamp AS alert_at FROM equipment_sensors WHERE maintenance_alert),
     services AS (SELECT equipment_id AS serviced, timestamp FROM equipment_sensors WHERE status = 'maintenance')
SELECT equipment_id, alert_at, min(timestamp) AS maintenance_at, epoch(maintenance_at - alert_at) AS delay_seconds
FROM alerts LEFT JOIN services
    ON serviced = equipment_id AND timestamp BETWEEN alert_at AND alert_at + INTERVAL 7 DAYS
GROUP BY equipment_id, alert_at
"""

DOMINANT_MACHINES = """
WITH counts AS (
    SELECT date_trunc('month', timestamp)::DATE AS month_start, equipment_id, count(*) AS est_readings
    FROM equipment_sensors GROUP BY ALL
)
SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY est_readings DESC, equipment_id)::INT AS rank_no,
       (sum(est_readings) OVER (PARTITION BY month_start))::BIGINT AS month_readings, equipment_id, est_readings
FROM counts QUALIFY rank_no <= 5
"""

MAINTENANCE_SURVIVAL = """
WITH instants AS (
    SELECT equipment_id, timestamp, coalesce(bool_or(status = 'maintenance'), false) AS serviced
    FROM equipment_sensors GROUP BY ALL
), runs AS (
    SELECT equipment_id, timestamp, min(timestamp) FILTER (serviced) OVER from_last AS ended_at,
           max(timestamp) OVER from_last AS last_at
    FROM instants
    WINDOW from_last AS (PARTITION BY equipment_id ORDER BY timestamp DESC)
    QUALIFY NOT serviced AND lead(serviced) OVER from_last
), counts AS (
    SELECT coalesce(equipment_type, 'unknown') AS equipment_type,
           date_sub('hour', timestamp, coalesce(ended_at, last_at)) AS run_hours,
           count(ended_at) AS ended_runs, count(*) - count(ended_at) AS censored_runs
    FROM runs LEFT JOIN equipment_units USING (equipment_id) GROUP BY 1, 2
)
SELECT *, product(1 - ended_runs / at_risk) OVER (PARTITION BY equipment_type ORDER BY run_hours) AS survival
FROM (
    SELECT equipment_type, run_hours,
           sum(ended_runs + censored_runs) OVER (PARTITION BY equipment_type ORDER BY run_hours DESC)::BIGINT
               AS at_risk, ended_runs, censored_runs
    FROM counts
)
"""
