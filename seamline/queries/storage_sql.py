"""DuckDB SQL equivalents of the queries in ``queries.storage`` and of the loaders' parsing of archived lines."""

from seamline.queries.cleaning_sql import FINITE_LOGS, FINITE_READINGS

_NORMALIZED_LINES = r"""
SELECT *, regexp_replace(if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text), '\r\z', '') AS line
FROM {}
"""

_VALUE_PATTERN = r"((?i:null)|-?\d+(?:\.\d+)?|'(?:[^']|'')*')"
_STATEMENTS_TEMPLATE = rf"""
SELECT file_name, line_text, regexp_extract(
    line,
    $$^ *(?i:insert +into) +(?:[^ .(]+\.)?{{table}} *(?:\( *{{columns}} *\))? *(?i:values) *$$
        || $$\( *{" *, *".join([_VALUE_PATTERN] * 5)} *\) *;? *\z$$,
    ['v1', 'v2', 'v3', 'v4', 'v5']) AS found
FROM ({_NORMALIZED_LINES.format("dump_lines")})
WHERE regexp_matches(line, $$^ *(?i:insert +into) +([^ .(]+\.)?{{table}}[ (]$$)
"""
_PARSE_STRING = "if(starts_with({0}, $$'$$), replace({0}[2:-2], $$''$$, $$'$$), NULL)"
_PARSE_MINE_ID = (
    r"if(regexp_full_match({0}, '\d+'), try_cast({0} AS UINTEGER)::BIGINT, NULL)"
)

_LOG_STATEMENTS = _STATEMENTS_TEMPLATE.format(
    table="production_logs",
    columns="date *, *mine_id *, *shift *, *tons_extracted *, *quality_grade",
)
_MINE_STATEMENTS = _STATEMENTS_TEMPLATE.format(
    table="mines",
    columns="mine_id *, *mine_code *, *mine_name *, *location *, *operational_status",
)

PARSED_LOG_LINES = rf"""
SELECT if(regexp_full_match(found.v1, $$'\d\d\d\d-\d\d-\d\d'$$), try_cast(found.v1[2:-2] AS DATE), NULL) AS date,
       {_PARSE_MINE_ID.format("found.v2")} AS mine_id, {_PARSE_STRING.format("found.v3")} AS shift,
       try_cast(found.v4 AS DOUBLE) AS tons_extracted, try_cast(found.v5 AS DOUBLE) AS quality_grade,
       file_name, line_text,
       if(date IS NULL OR mine_id IS NULL OR shift IS NULL OR contains(found.v4 || found.v5, $$'$$),
          'bad_log', NULL) AS reason
FROM ({_LOG_STATEMENTS})
"""

PARSED_MINE_LINES = rf"""
SELECT {_PARSE_MINE_ID.format("found.v1")} AS mine_id,
       {_PARSE_STRING.format("found.v2")} AS mine_code, {_PARSE_STRING.format("found.v3")} AS mine_name,
       {_PARSE_STRING.format("found.v4")} AS location, {_PARSE_STRING.format("found.v5")} AS operational_status,
       file_name, line_text,
       if(mine_id IS NULL OR regexp_matches(found.v2[1] || found.v3[1] || found.v4[1] || found.v5[1], '[-0-9]'),
          'bad_mine', NULL) AS reason
FROM ({_MINE_STATEMENTS})
"""

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_FIELD_BY_NAME = "nullif(fields[list_position(header, '{}')], '')"

PARSED_SENSOR_LINES = rf"""
WITH split AS (
    SELECT *, if(regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'),
                 [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
                  FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)],
                 NULL) AS fields
    FROM ({_NORMALIZED_LINES.format("sensor_csv_lines")})
), headers AS (
    SELECT file_name, fields AS header FROM split
    WHERE line_no = 1 AND list_bool_and([
        len([name FOR name IN fields IF name = wanted]) = 1
        FOR wanted IN ['timestamp', 'equipment_id', 'status', 'fuel_consumption', 'maintenance_alert']])
), named AS (
    SELECT *, {_FIELD_BY_NAME.format("timestamp")} AS time, {_FIELD_BY_NAME.format("fuel_consumption")} AS fuel
    FROM split LEFT JOIN headers USING (file_name)
    WHERE line_no <> 1 AND line <> ''
)
SELECT if(regexp_full_match(time, '\d\d\d\d-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
          try_cast(time AS TIMESTAMP), NULL) AS timestamp,
       {_FIELD_BY_NAME.format("equipment_id")} AS equipment_id, {_FIELD_BY_NAME.format("status")} AS status,
       try_cast(nullif(fuel, 'NaN') AS DOUBLE) AS fuel_consumption,
       CASE lower({_FIELD_BY_NAME.format("maintenance_alert")}) WHEN 'true' THEN true WHEN 'false' THEN false END
           AS maintenance_alert,
       file_name, line_text,
       CASE WHEN header IS NULL THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
            WHEN timestamp IS NULL THEN 'bad_timestamp'
            WHEN equipment_id IS NULL THEN 'no_equipment'
            WHEN NOT regexp_full_match(fuel, 'NaN|-?\d+(\.\d+)?') THEN 'bad_fuel' END AS reason
FROM named
"""

REJECTED_LINES = f"""
SELECT * FROM (
    SELECT 'dump' AS feed, file_name, line_text, reason FROM ({PARSED_LOG_LINES})
    UNION ALL
    SELECT 'dump', file_name, line_text, reason FROM ({PARSED_MINE_LINES})
    UNION ALL
    SELECT 'sensor_csv', file_name, line_text, reason FROM ({PARSED_SENSOR_LINES})
) WHERE reason IS NOT NULL
"""

PRODUCTION_RANGE = f"""
SELECT row_number() OVER (ORDER BY date, mine_id, shift, tons_extracted NULLS FIRST, quality_grade NULLS FIRST)
           AS row_no, *
FROM ({FINITE_LOGS}) WHERE date BETWEEN '2024-03-15' AND '2024-06-14'
"""

SENSOR_RANGE = f"""
SELECT row_number() OVER (ORDER BY timestamp, equipment_id, status NULLS FIRST, fuel_consumption NULLS FIRST,
                                   maintenance_alert NULLS FIRST) AS row_no, *
FROM ({FINITE_READINGS}) WHERE timestamp::DATE BETWEEN '2024-03-15' AND '2024-06-14'
"""

MONTHLY_READINGS = """
SELECT date_trunc('month', timestamp)::DATE AS month_start, count(*) AS readings,
       count(DISTINCT equipment_id) AS machines, min(timestamp) AS first_reading, max(timestamp) AS last_reading
FROM equipment_sensors GROUP BY ALL
"""
