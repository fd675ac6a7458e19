"""Fuzz the loaders with thousands of corrupted inputs and compare them with Python reference parsers.

All SQL statements, CSV lines and weather responses are synthetic and deliberately corrupted.
"""

import csv
import datetime as dt
import json
import math
import random
import re

from seamline import schemas
from seamline.sources import dump
from seamline.sources.sensor_csv import parse_numbered_lines
from seamline.sources.weather_json import read_weather_json
from tests.awkward_data import HEADER, LOG_COLUMNS_SQL
from tests.support import assert_rows_equal, frame

DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def generate_corrupted_texts(seed_texts, fragments, count=20_000):
    """Yield seed texts mutated by up to three short deletions, or insertions or substitutions of ``fragments``."""
    rng = random.Random(1)
    for _ in range(count):
        text = rng.choice(seed_texts)
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(["", *fragments])
                + text[start + rng.choice([0, 0, 1, 1, 3]) :]
            )
        yield text


def make_numbered_lines(lines):
    return frame(
        [
            ("file", line_number, line)
            for line_number, line in enumerate(lines, start=1)
        ],
        schemas.NUMBERED_LINES,
    )


def parse_date_or_timestamp(target_type, text):
    """Parse a complete ISO date or timestamp without fractional seconds or a UTC offset, or return None."""
    try:
        value = target_type.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return value if str(value) == text.replace("T", " ") and len(text) <= 19 else None


def parse_expected_log(statement):
    """Parse the part of an INSERT after the table name into a log row, or return None if it is invalid."""
    tokens = re.findall(r"'(?:[^']|'')*'|[^ '(),;]+|[^ ]", statement)
    if "".join(tokens[:11]) == LOG_COLUMNS_SQL.replace(" ", ""):
        del tokens[:11]
    if tokens[-1:] == [";"]:
        tokens.pop()
    if (
        len(tokens) != 12
        or tokens[0].lower() != "values"
        or "".join(tokens[1::2]) != "(,,,,)"
    ):
        return None
    date, mine_id, shift, *measures = tokens[2::2]
    strings = [
        value[1:-1].replace("''", "'")
        for value in (date, shift)
        if value[0] == "'" and len(value) > 1
    ]
    if (
        len(strings) < 2
        or not parse_date_or_timestamp(dt.date, strings[0])
        or not mine_id.isdigit()
        or int(mine_id) >= 2**32
    ):
        return None
    if not all(
        DECIMAL.fullmatch(value) or value.lower() == "null" for value in measures
    ):
        return None
    numbers = [None if value.lower() == "null" else float(value) for value in measures]
    return (
        parse_date_or_timestamp(dt.date, strings[0]),
        int(mine_id),
        strings[1],
        *numbers,
    )


def parse_expected_csv_fields(line):
    """Return the ``csv.reader`` fields if re-serializing each, quoted or unquoted, reproduces the line, else ``[]``."""
    fields = next(csv.reader([line]))
    remaining = line + ","
    for field in fields:
        serialized = (
            '"{}",'.format(field.replace('"', '""'))
            if remaining.startswith('"') or '"' in field
            else field + ","
        )
        if not remaining.startswith(serialized):
            return []
        remaining = remaining.removeprefix(serialized)
    return fields


def parse_expected_reading(line):
    if len(fields := parse_expected_csv_fields(line)) != 5:
        return "bad_shape"
    timestamp, equipment_id, status, fuel, alert = fields
    if not parse_date_or_timestamp(dt.datetime, timestamp):
        return "bad_timestamp"
    if not equipment_id:
        return "no_equipment"
    if fuel not in ("", "NaN") and not DECIMAL.fullmatch(fuel):
        return "bad_fuel"
    fuel_value = float(fuel) if DECIMAL.fullmatch(fuel) else None
    return (
        parse_date_or_timestamp(dt.datetime, timestamp),
        equipment_id,
        status or None,
        fuel_value,
        {"true": True, "false": False}.get(alert.lower()),
    )


def parse_expected_weather_days(body):
    def get_daily_array(name):
        try:
            values = json.loads(body, parse_constant=int)["daily"][name]
        except (ValueError, KeyError, TypeError):
            return []
        return values if isinstance(values, list) else []

    def get_finite_number(name, index):
        value = dict(enumerate(get_daily_array(name))).get(index)
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )

    dates = [
        parse_date_or_timestamp(dt.date, element) for element in get_daily_array("time")
    ]
    first_index_by_date = {date: dates.index(date) for date in dates if date}
    return [
        (
            day,
            get_finite_number("temperature_2m_mean", index),
            get_finite_number("precipitation_sum", index),
        )
        for day, index in first_index_by_date.items()
    ]


def test_corrupted_sql_statements():
    seed_texts = [
        f"INSERT INTO ops.production_logs {LOG_COLUMNS_SQL} VALUES ('2024-02-29', 429496729, 'Day', 10.5, NULL);",
        "insert into production_logs values('2023-11-30',7,'it''s, (late);',-3,4.25)",
    ]
    lines = list(
        generate_corrupted_texts(seed_texts, [*" ',();.-09e\\\t", "''", "null", "  "])
    )
    insert_matches = [
        (
            line,
            re.match(r" *(?i:insert +into) +([^ .(]+\.)?production_logs([ (].*)", line),
        )
        for line in lines
    ]
    expected = [
        (line, parse_expected_log(match[2])) for line, match in insert_matches if match
    ]

    parsed = dump.parse_dump_lines(make_numbered_lines(lines), dump.LOGS)
    assert parsed.accepted.count() > 1000
    assert_rows_equal(
        parsed.accepted.drop("file_name"), [log for _, log in expected if log]
    )
    assert_rows_equal(
        parsed.rejected.select("line_text"),
        [(line,) for line, log in expected if not log],
    )


def test_corrupted_csv_lines():
    seed_texts = [
        "2024-02-29 23:59:59,A,active,1.5,True",
        '"2023-11-30T00:00:00","B","idle, ""cold""",NaN,"false"',
    ]
    lines = list(
        generate_corrupted_texts(seed_texts, [*' ",.:-069eTZ\\\t', '""', ",,"])
    )
    expected = [(line, parse_expected_reading(line)) for line in lines]

    parsed = parse_numbered_lines(make_numbered_lines([HEADER, *lines]))
    assert parsed.accepted.count() > 1000
    assert_rows_equal(
        parsed.accepted.drop("file_name"),
        [result for _, result in expected if isinstance(result, tuple)],
    )
    assert_rows_equal(
        parsed.rejected.select("line_text", "reason"),
        [pair for pair in expected if isinstance(pair[1], str)],
    )


def test_corrupted_weather_responses():
    arrays = {
        "time": ["2024-02-28", "2024-02-29", {"time": []}, "2024-02-28", "2024-03-01"],
        "temperature_2m_mean": [26.5, "1", [2], -3, 4e-7],
        "precipitation_sum": [0, 10.04, None, True, 120],
    }
    seed_texts = [
        json.dumps({"daily": dict(sorted(arrays.items())), "z": 1}),
        json.dumps({"z": [], "daily": arrays}),
    ]
    seed_texts += [
        json.dumps({"daily": arrays | {name: non_array}})
        for name in arrays
        for non_array in (arrays, "[1]", 5)
    ]
    bodies = list(
        enumerate(
            generate_corrupted_texts(
                seed_texts, [*" \n\",:[]{}.-09e\\'", "null", "NaN", "1,", '"x":1,']
            )
        )
    )

    expected = [
        (response_id, *day)
        for response_id, body in bodies
        for day in parse_expected_weather_days(body)
    ]
    assert len(expected) > 1000
    assert_rows_equal(
        read_weather_json(frame(bodies, "number int, body string")), expected
    )
