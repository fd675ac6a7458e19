"""Small versions of all datasets, dense with nulls, duplicates, ties, boundary values and malformed text.

All data here is synthetic, including the malformed SQL statements, CSV lines and API responses.
"""

import datetime as dt
import json
import random

from tests.support import INF, NAN, make_timestamp, make_date

# The dates span a year end, a leap day, a DST transition, the date range bounds and the weather API's coverage limit.
DATES = [
    make_date(start, offset)
    for start, days in (
        ("2023-12-29", 6),
        ("2024-02-27", 40),
        ("2024-06-12", 21),
        ("2024-09-08", 25),
    )
    for offset in range(days)
]
MISTYPED_DATES = [make_date("0224-03-01"), make_date("1969-12-31")]
MINE_IDS = [1, 2, 3, 4, 5, 4_000_000_000]
EQUIPMENT_IDS = ["A", "a", "A ", "B", "", "Ü-1", "stray"]
LOCATIONS = ["North", "north", "Söuth", "ALL", "unknown"]
SHIFTS = ["Day", "Night"] * 6 + ["day", " NIGHT ", "Day\t", "Swing", ""]
STATUSES = ["active"] * 8 + [
    "idle",
    "idle",
    "maintenance",
    "maintenance",
    "Active",
    "active ",
    "",
    "é",
    None,
]
RAINFALL_VALUES = [
    0.0,
    0.0,
    0.04,
    0.05,
    0.15,
    2.25,
    9.96,
    10.0,
    10.04,
    10.05,
    31.0,
    -0.25,
]
NULL_AND_NON_FINITE_VALUES = [None, NAN, INF, -INF]

LOG_COLUMNS_SQL = "(date, mine_id, shift, tons_extracted, quality_grade)"
DUMP_LINES = [
    f"INSERT INTO ops.production_logs {LOG_COLUMNS_SQL} VALUES ('2024-01-01', 1, 'Day', 10.5, 4);",
    f"INSERT INTO ops.production_logs {LOG_COLUMNS_SQL} VALUES ('2024-01-01', 1, 'Day', 10.5, 4);",
    "  insert  into production_logs values( '2024-02-29',4294967295,'it''s, (late);' ,-3,null )  ;  ",
    "INSERT INTO production_logs(date,mine_id,shift,tons_extracted,quality_grade)VALUES('2024-01-02',007,'',NULL,0)",
    "INSERT INTO production_logs VALUES ('2023-02-29', 1, 'Day', 1, 1);",
    "INSERT INTO production_logs VALUES ('2024-1-2', 1, 'Day', 1, 1);",
    "INSERT INTO production_logs VALUES ('2024-01-02', 4294967296, 'Day', 1, 1);",
    "INSERT INTO production_logs VALUES ('2024-01-02', 99999999999999999999999, 'Day', 1, 1);",
    "INSERT INTO production_logs VALUES ('2024-01-02', -1, 'Day', 1, 1);",
    "INSERT INTO production_logs VALUES ('2024-01-02', '1', 'Day', 1, 1);",
    "INSERT INTO production_logs VALUES ('2024-01-02', 1, NULL, 1, 1);",
    "INSERT INTO production_logs VALUES ('2024-01-02', 1, 'Day', '1', 1);",
    "INSERT INTO production_logs VALUES ('2024-01-02', 1, 'Day', 1e3, 1);",
    "INSERT INTO production_logs VALUES ('2024-01-02', 1, 'Day', 1., .5);",
    "INSERT INTO production_logs VALUES ('2024-01-02', 1, 'Day', 1, 1); DROP TABLE mines;",
    "INSERT INTO production_logs VALUES ('2024-01-02', 1, 'Day', 1, 1), ('2024-01-03', 1, 'Day', 1, 1);",
    "INSERT INTO production_logs (mine_id, date, shift, tons_extracted, quality_grade) VALUES (1, '', '', 1, 1);",
    "INSERT INTO production_logs VALUES ('2024-01-02', 1, 'Da",
    "INSERT INTO production_logs",
    "INSERT INTO Production_Logs VALUES ('2024-01-02', 1, 'Day', 1, 1);",
    "INSERT INTO production_logs_old VALUES ('2024-01-02', 1, 'Day', 1, 1);",
    "-- INSERT INTO production_logs VALUES ('2024-01-02', 1, 'Day', 1, 1);",
    "INSERT INTO notes VALUES ('INSERT INTO mines VALUES (1, NULL, NULL, NULL, NULL);');",
    "",
    "INSERT INTO mines VALUES (1, 'NULL', '''', '', NULL);",
    "INSERT INTO any_db.mines VALUES (2, 'M2', ' 北坑, (east); \\', 'a\rb', '"
    + "long ''text'' " * 3000
    + "')",
    "INSERT INTO mines VALUES (NULL, 'M3', 'x', 'y', 'z');",
    "INSERT INTO mines VALUES (3, 3, 'x', 'y', 'z');",
    "INSERT INTO mines VALUES (3, 'M3', 'x', 'y');",
]

HEADER = "timestamp,equipment_id,status,fuel_consumption,maintenance_alert"
VALID_LINE = "2024-03-10 02:30:00,A,active,1.5,True"
CSV_FILES = {
    "plain.csv": [
        HEADER,
        VALID_LINE,
        VALID_LINE,
        "",
        " ",
        HEADER,
        '2024-01-01T00:00:00,"B","idle, ""cold""",NaN,fAlSe',
        '2024-01-01 23:59:59, A,"","",yes',
        "2024-01-01 00:00:00,A,,-999,1",
        '2024-01-01 00:00:00,A,"idle,1,True',
        '2024-01-01 00:00:00,A,id"le,1,True',
        '2024-01-01 00:00:00,A,"idle"x,1,True',
        "2024-01-01 00:00:00,A,idle,1",
        "2024-01-01 00:00:00,A,idle,1,True,",
        "2024-01-01 24:00:00,,idle,x,True",
        "2024-01-01 00:00:60,A,idle,1,True",
        "2023-02-29 00:00:00,A,idle,1,True",
        "2024-01-01 00:00:00.5,A,idle,1,True",
        '2024-01-01 00:00:00,"",idle,x,True',
        "2024-01-01 00:00:00,A,idle,nan,True",
        "2024-01-01 00:00:00,A,idle, 1,True",
        "2024-01-01 00:00:00,A,idle,1e3,True",
    ],
    "_other order+ü%20[1].csv": [
        'note,"maintenance_alert",fuel_consumption,status,equipment_id,timestamp,note',
        '"' + 'a, ""b"" ' * 3000 + '",TRUE,2,Active,Ü-1,2024-11-03 01:30:00,',
    ],
    "short.csv": [
        "timestamp,equipment_id,status,fuel_consumption",
        "2024-01-01 00:00:00,A,idle,1",
    ],
    "twice.csv": [f"{HEADER},status", f"{VALID_LINE},idle"],
    "headless.csv": [VALID_LINE, VALID_LINE, HEADER],
    "blank_first.csv": ["", HEADER, VALID_LINE],
    "only_header.csv": [HEADER],
}

MALFORMED_BODIES = [
    None,
    "",
    "<html>down</html>",
    "{}",
    "null",
    '{"daily": 5}',
    '{"daily": {"time": "2024-09-29"}}',
    '{"daily": {"time": ["2024-09-29"], "precipitation_sum": [1.5]}}',
    '{"daily": {"time": [{"a": 1, "a": 2}, "0224-09-29"], "temperature_2m_mean": [1, 2], "precipitation_sum": [1, 2]}}',
    '{"daily": {"time": ["2024-09-28"], "temperature_2m_mean": 7, "precipitation_sum": {"0": 1}}}',
    '{"daily": {"time": ["2024-09-29"], "temperature_2m_mean": [1], "precipitation_sum": [1]}',
    '{"daily": {"time": ["2024-09-29"], "temperature_2m_mean": [1], "precipitation_sum": [1]}} trailing',
    '[{"daily": {"time": ["2024-09-29"], "temperature_2m_mean": [1], "precipitation_sum": [1]}}]',
    "{'daily': {'time': ['2024-09-29'], 'temperature_2m_mean': [1], 'precipitation_sum': [1]}}",
]


def make_edge_case_datasets(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    constant_output_logs = [(date, 6, "Day", 100.0, None) for date in DATES]
    return {
        "mines": [
            (1, "M1", "Ridge", "North", "Active"),
            (1, "M1", "Ridge", "North", "Active"),
            (1, "M1", "ridge", "Söuth", "Closed"),
            (1, None, None, None, None),
            (2, "M2", "Ridge", "north", "Active"),
            (3, None, "Émile's", None, "Active"),
            (4, "M4", "Flats", "ALL", "Planned"),
            (4_000_000_000, "M9", "Deep", "Söuth", "Active"),
            (77, "M77", "Idle", "Nowhere", "Planned"),
        ],
        "production_logs": _add_duplicates(rng, _generate_logs(rng))
        + constant_output_logs,
        "log_corrections": _add_duplicates(rng, _generate_corrections(rng)),
        "equipment_sensors": _add_duplicates(rng, _generate_readings(rng)),
        "equipment_units": [
            ("A", 1, "pump"),
            ("a", 1, None),
            ("A ", 2, "pump"),
            ("B", None, "unknown"),
            ("", 4_000_000_000, "truck"),
            ("Ü-1", 5, "truck"),
            ("silent", 3, "truck"),
        ],
        "weather_data": [
            (
                date,
                _maybe_null_or_non_finite(rng, rng.randrange(2000, 3000) / 100),
                _maybe_null_or_non_finite(rng, rng.choice(RAINFALL_VALUES)),
            )
            for date in DATES
            if rng.random() < 0.8
        ],
        "weather_sites": [
            ("North", 1.0, 100.0, None),
            ("north", NAN, 100.0, "UTC"),
            ("Söuth", -1.0, 101.0, "Etc/GMT-7"),
            ("ALL", None, None, None),
            ("Unused", 0.0, 0.0, "UTC"),
        ],
        "weather_responses": _generate_responses(rng),
        "dump_lines": [
            (file_name, line_number, line)
            for file_name in ("a.sql", ".b c.sql")
            for line_number, line in enumerate(DUMP_LINES, start=1)
        ],
        "sensor_csv_lines": [
            (file_name, line_number, line)
            for file_name, lines in CSV_FILES.items()
            for line_number, line in enumerate(lines, start=1)
        ],
    }


def _maybe_null_or_non_finite(rng: random.Random, value: float) -> float | None:
    return rng.choice(NULL_AND_NON_FINITE_VALUES) if rng.random() < 0.06 else value


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _generate_measures(rng: random.Random) -> tuple:
    tons = rng.choice([rng.randrange(400, 1200) / 4] * 16 + [0.0, -0.0, -500.0, 4000.0])
    grade = rng.choice([rng.randrange(12, 24) / 4] * 12 + [0.0, 10.0, -99.0, 55.0])
    return _maybe_null_or_non_finite(rng, tons), _maybe_null_or_non_finite(rng, grade)


def _generate_logs(rng: random.Random) -> list[tuple]:
    random_logs = [
        (date, mine_id, rng.choice(SHIFTS), *_generate_measures(rng))
        for date in DATES
        for mine_id in MINE_IDS
        for _ in range(rng.choice([0, 1, 2, 2, 2, 2, 3]))
    ]
    invalid_tonnage_logs = [
        (make_date("2024-04-20"), 1, "Day", -1.0, None),
        (make_date("2024-04-21"), 8, "Swing", None, 20.0),
    ]
    return [
        *random_logs,
        *invalid_tonnage_logs,
        (make_date("2024-04-22"), 9, "Night", 5.0, None),
    ]


def _generate_corrections(rng: random.Random) -> list[tuple]:
    dates = [*DATES[::12], make_date("2024-08-01")]
    shift_keys = [
        (date, mine_id, shift)
        for date in dates
        for mine_id in (1, 2, 99)
        for shift in ("Day", "day")
    ]
    return [
        (
            correction_id,
            make_timestamp("2024-10-01", hours=rng.randrange(3)),
            *rng.choice(shift_keys),
            *_generate_measures(rng),
        )
        for correction_id in rng.sample(range(1000), 120)
    ]


def _generate_readings(rng: random.Random) -> list[tuple]:
    time_offsets = [dt.timedelta(hours=hours) for hours in (0, 0, 2.5, 6, 12, 12, 18)]
    time_offsets += [
        dt.timedelta(hours=12, microseconds=1),
        dt.timedelta(days=1, microseconds=-1),
    ]
    return [
        (
            make_timestamp(date.isoformat()) + rng.choice(time_offsets),
            equipment_id,
            rng.choice(STATUSES),
            _maybe_null_or_non_finite(
                rng,
                rng.choice(
                    [rng.randrange(40, 120) / 4] * 40 + [0.0, -0.0, -999.0, 400.0]
                ),
            ),
            rng.choice([True, False, False, None]),
        )
        for date in [*DATES[3:], make_date("2024-05-05"), *MISTYPED_DATES]
        for equipment_id in EQUIPMENT_IDS
        for _ in range(rng.choice([0, 1, 2, 5] if equipment_id != "A" else [3, 12]))
    ]


def _generate_responses(rng: random.Random) -> list[tuple]:
    def make_series(values: list, length: int) -> list:
        return [
            rng.choice(values * 3 + [None, "3.5", True, [1]])
            for _ in range(length - rng.choice([0, 0, 0, 1]))
        ]

    def make_well_formed_body(date: dt.date) -> str:
        dates = [
            make_date(date.isoformat(), -days_ago).isoformat()
            for days_ago in range(rng.randrange(6))
        ]
        dates.insert(
            rng.randrange(len(dates) + 1),
            rng.choice([*dates, "2024-02-30", "2024-9-1", 20240901, None]),
        )
        temperatures = make_series([25, 26.25, 27.05], len(dates))
        precipitation = make_series(RAINFALL_VALUES, len(dates))
        daily = {
            "precipitation_sum": precipitation,
            "time": dates,
            "temperature_2m_mean": temperatures,
        }
        return json.dumps(
            {"extra": {"daily": 1}, "daily": daily}, indent=rng.choice([None, 2])
        )

    api_calls = [
        (rng.choice(LOCATIONS), date)
        for date in DATES[::2]
        for _ in range(rng.choice([1, 4, 8]))
    ] + [("North", make_date("2024-09-30"))] * 12
    return [
        (
            response_id,
            location,
            make_timestamp(date.isoformat(), hours=rng.randrange(2)),
            rng.choice([200, 200, 200, 399, 400, 503, None]),
            (
                make_well_formed_body(date)
                if rng.random() < 0.6
                else rng.choice(MALFORMED_BODIES)
            ),
        )
        for response_id, (location, date) in zip(
            rng.sample(range(10_000), len(api_calls)), api_calls
        )
    ]
