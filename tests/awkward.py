"""Small input tables full of edge cases. All values are synthetic and deliberately corrupted.

They preserve only the invariants the library relies on: staging and dimension keys are unique,
ids and dates of facts and deliveries are never null, and rows sharing an id are exact duplicates.
"""

from __future__ import annotations

from datetime import date
from random import Random

from rosterlake.schema import (
    CSV_LINES,
    DIM_EMPLOYEE,
    DIM_TIME,
    EXTRACT_HISTORY,
    PERFORMANCE_FACT,
    RETENTION_FACT,
    STAGING,
    Table,
)
from tests.helpers import TODAY, make_csv_rows, csv_text, delivered

HOT_EMPLOYEE_ID = 7
EMPLOYEE_IDS = [-(2**63), -5, 0, *range(1, 90), 2**32 + 1, 2**53 + 1, 2**63 - 1]
LABELS = [
    "a",
    "A",
    "a ",
    " ",
    "",
    "é",
    "e\u0301",
    "～",
    "😀",
    "NULL",
    'x,"y"',
    "\\",
    "it's",
]
NUMBERS = [
    -1,
    0,
    1,
    2,
    3,
    4,
    5,
    6,
    7,
    10,
    11,
    600,
    2024,
    2025,
    -7974,
    -7975,
    2**31 - 1,
    -(2**31),
]
DAYS = [
    date(1500, 3, 1),
    date(2023, 12, 31),
    date(2024, 2, 29),
    date(2025, 2, 27),
    date(2025, 2, 28),
    date(2025, 6, 15),
    date(2025, 8, 30),
    TODAY,
    TODAY,
    date(2025, 9, 1),
    date(2026, 1, 2),
    *(date(2022, month, 1) for month in range(1, 13, 2)),
]


def generate_tables(seed: int = 1) -> dict[Table, list]:
    rng = Random(seed)
    return {
        CSV_LINES: _generate_csv_lines(rng),
        EXTRACT_HISTORY: _generate_deliveries(rng),
        STAGING: [
            {**_generate_extract_values(rng), "EmployeeNumber": employee_id}
            for employee_id in _sample_employee_ids(rng)
        ],
        DIM_EMPLOYEE: [
            _generate_employee_row(rng, employee_id)
            for employee_id in _sample_employee_ids(rng)
        ],
        DIM_TIME: [_make_calendar_row(day) for day in set(DAYS) - {date(2025, 6, 15)}],
        PERFORMANCE_FACT: _generate_facts(
            rng, [None, -1, 0, 1, 2, 3, 4, 5, 9, 2**31 - 1]
        ),
        RETENTION_FACT: _generate_facts(
            rng, ["hire", "hire", "exit", "Exit", "exit ", "", "x" * 11]
        ),
    }


def _sample_employee_ids(rng: Random) -> list[int]:
    return [
        employee_id
        for employee_id in EMPLOYEE_IDS
        if employee_id == HOT_EMPLOYEE_ID or rng.random() < 0.85
    ]


def _generate_label(rng: Random, max_length: int, sound: bool) -> str | None:
    boundary_labels = ["😀" * max_length, "x" * max_length + "   "]
    invalid_labels = [None, "x" * (max_length + 1), "x" * max_length + "\t"]
    return rng.choice(LABELS + boundary_labels + ([] if sound else invalid_labels))


def _generate_extract_values(rng: Random, sound: bool = False) -> dict:
    values = {
        field.name: (
            _generate_label(rng, min(field.max_length, 50), sound)
            if field.max_length
            else rng.choice([None, *NUMBERS])
        )
        for field in STAGING.fields
        if field.name != STAGING.key
    }
    values["Attrition"] = rng.choice(
        ["Yes", "Yes", "No", "No", "yes", "Yes ", "", None]
    )
    values["OverTime"] = rng.choice(["Yes", "No", None])
    invalid_ratings = [] if sound else [None, 0, 6]
    values["PerformanceRating"] = rng.choice([1, 2, 3, 4, 5] * 3 + invalid_ratings)
    values["EmployeeCount"], values["StandardHours"] = None, 80
    return values


def _generate_employee_row(rng: Random, employee_id: int) -> dict:
    labels = {
        f.name: _generate_label(rng, f.max_length, False)
        for f in DIM_EMPLOYEE.fields
        if f.max_length
    }
    hire_date = rng.choice([None, None, None, date(9999, 12, 31), *DAYS])
    return {"employee_id": employee_id, "hire_date": hire_date, **labels}


def _make_calendar_row(day: date) -> tuple:
    return day, day.year, (day.month + 2) // 3, day.month, day.day, day.isoweekday() % 7


def _generate_facts(rng: Random, measures: list) -> list[tuple]:
    """Generate facts with dense and sparse ids, a hot employee key, and one heavily duplicated row."""
    sparse_ids = [
        rng.randrange(-(2**bits), 2**bits) for bits in (18, 42, 61) for _ in range(150)
    ]
    facts = [
        (
            fact_id,
            HOT_EMPLOYEE_ID if rng.random() < 0.3 else rng.choice(EMPLOYEE_IDS),
            rng.choice(DAYS),
            rng.choice(measures),
        )
        for fact_id in {*range(1, 500), *sparse_ids} - {0}
    ]
    facts += (
        rng.choices(facts, k=100) + [(0, HOT_EMPLOYEE_ID, TODAY, measures[2])] * 300
    )
    rng.shuffle(facts)
    return facts


def _generate_deliveries(rng: Random) -> list[dict]:
    """Generate loads that sort differently by load id, record id and date. About a third are invalid."""
    record_ids = iter(rng.sample(range(-500, 500), 1000))
    records = []
    for load_id in [-3, *range(12), 2**53 + 1, 2**53 + 2, 2**63 - 1]:
        employee_ids = rng.sample(EMPLOYEE_IDS, rng.choice([1, 10, 60]))
        employee_ids += rng.choice([[], [], [], [], [], [None], employee_ids[:1]])
        extract_dates, valid_only = (
            rng.sample(DAYS, rng.choice([1, 1, 2])),
            rng.random() < 0.85,
        )
        records += [
            delivered(
                next(record_ids),
                load_id,
                rng.choice(extract_dates),
                employee_id,
                **_generate_extract_values(rng, valid_only),
            )
            for employee_id in employee_ids
        ]
    records += rng.choices(records, k=60) + records[:1] * 100
    rng.shuffle(records)
    return records


def _format_csv_field(rng: Random, value: str | int | None) -> str:
    if value is None:
        return ""
    if isinstance(value, int):
        formats = ["{}", "{}", '"{}"', " {} ", "{:+}", "{:025}", '" {:+04} "']
        return rng.choice(formats).format(value)
    must_quote = value == "" or "," in value or '"' in value
    return (
        '"' + value.replace('"', '""') + '"'
        if must_quote or rng.random() < 0.1
        else value
    )


def _generate_csv_lines(rng: Random) -> list[tuple]:
    def generate_valid_lines(employee_ids: list[int]) -> list[str]:
        rows = [
            {**_generate_extract_values(rng, sound=True), "EmployeeNumber": n}
            for n in employee_ids
        ]
        return [
            ",".join(_format_csv_field(rng, row[name]) for name in STAGING.columns)
            for row in rows
        ]

    invalid_lines = [
        "",
        csv_text(900) + ",",
        csv_text(901, JobRole='"open'),
        csv_text(902, JobRole='st"ray'),
        csv_text(903, Age="1.0"),
        csv_text(904, Age="2147483648"),
        csv_text(905, Age='""'),
        csv_text(906, Gender="x" * 11),
        csv_text(""),
        csv_text(2**63),
    ]
    files = {
        "a faulty.csv": generate_valid_lines(EMPLOYEE_IDS[:5])
        + invalid_lines
        + [csv_text(903), csv_text("+0903")],
        "b.csv": generate_valid_lines(EMPLOYEE_IDS[:40]),
        "c shares with b.csv": generate_valid_lines(EMPLOYEE_IDS[39:50]),
        "d shares with c.csv": generate_valid_lines(EMPLOYEE_IDS[49:55]),
        "e copies.csv": [csv_text(500)] * 80,
        "f only a header.csv": [],
        "g unfit.csv": [
            csv_text(600, Gender=""),
            csv_text(601, JobRole="x" * 51),
            csv_text(602),
        ],
        "～.csv": generate_valid_lines(EMPLOYEE_IDS[60:]),
        "😀 shares with the last.csv": generate_valid_lines(EMPLOYEE_IDS[-1:]),
    }
    lines = make_csv_rows(files)
    rng.shuffle(lines)
    return lines
