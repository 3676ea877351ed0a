"""Test CSV ingestion against a character-level reference parser using synthetic malformed lines."""

from __future__ import annotations

import gzip
from collections import Counter
from random import Random

import pytest

from rosterlake.operators import csv_extracts
from rosterlake.plans.ingest import (
    REJECTED_FILES,
    load_csv_folder,
    load_staging_csv,
    stage_csv,
)
from rosterlake.schema import CSV_LINES, STAGING, Field
from rosterlake.session import overridden
from rosterlake.sources.csv_folder import read_csv_lines
from rosterlake.sources.warehouse import Warehouse
from tests.helpers import (
    collect_multiset,
    make_csv_rows,
    csv_text,
    make_dataframe,
    collect_rows,
    write_tables,
)


class CsvParseError(Exception):
    pass


def split(line: str) -> list[str | None]:
    fields, state = [None], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append(None)
            state = "start"
        elif char == '"' and state == "start":
            fields[-1], state = "", "quoted"
        elif char == '"' and state == "quoted":
            state = "closed"
        elif (char == '"') != (state == "closed"):
            raise CsvParseError("quote")
        else:
            fields[-1] = (fields[-1] or "") + char
            state = "bare" if state in ("start", "bare") else "quoted"
    if state == "quoted":
        raise CsvParseError("quote")
    return fields


def parse_field(text: str | None, field: Field) -> str | int | None:
    if text is None or field.type == "string":
        return text
    number = text.strip(" ")
    digits = number[1:] if number[:1] in ("+", "-") else number
    limit = 2**31 if field.type == "int" else 2**63
    if not (digits.isascii() and digits.isdigit() and -limit <= int(number) < limit):
        raise CsvParseError("integer")
    return int(number)


def read(line: str) -> tuple | str:
    """Parse a line into a staging row, or return its rejection reason."""
    try:
        fields = split(line)
        if len(fields) != len(STAGING.fields):
            return "field_count"
        row = {
            field: parse_field(text, field)
            for text, field in zip(fields, STAGING.fields)
        }
    except CsvParseError as error:
        return str(error)
    if any(
        f.max_length and len((value or "").rstrip(" ")) > f.max_length
        for f, value in row.items()
    ):
        return "length"
    return (
        "null_key" if row[STAGING.field(STAGING.key)] is None else tuple(row.values())
    )


def make_edge_case_lines() -> list[str]:
    rng = Random(3)
    syntax_tokens = ['"', '""', ",", " ", "\t", "\r", "\\"]
    fragments = [
        *syntax_tokens,
        "+",
        "-",
        ".",
        "0",
        "7",
        "x",
        "٣",
        "😀",
        "\uffff",
        "\0",
    ]

    def make_random_field() -> str:
        text = "".join(
            rng.choices(fragments, k=rng.choice([0, 1, 1, 2, 3, 5, 9, 10, 11]))
        )
        return rng.choice([text, f'"{text}"', '"' + text.replace('"', '""') + '"'])

    def make_boundary_values(limit: int) -> list[str]:
        offsets = [
            0,
            *(sign * 10**power for power in range(len(str(limit))) for sign in (1, -1)),
        ]
        templates = ["{}", "-{}", " +000{} ", '"-0{}"', "{}0"]
        return [
            template.format(abs(limit + offset))
            for offset in offsets
            for template in templates
        ]

    field_overrides = [
        *(
            {rng.choice(["Age", "Gender", "YearsWithCurrManager"]): make_random_field()}
            for _ in range(6000)
        ),
        *(
            {
                "Attrition": make_random_field(),
                "BusinessTravel": make_random_field(),
                "DailyRate": make_random_field(),
            }
            for _ in range(2000)
        ),
        *({"Age": number} for number in make_boundary_values(2**31)),
        {"JobRole": '"' + '""' * 200_000 + '"'},
        {"JobRole": "x" + " " * 200_000},
        {"JobRole": "," * 200_000},
        {"Age": "0" * 4000 + "1"},
    ]
    keys = ["", '""', " ", '" 0 "', *make_boundary_values(2**63)]
    return [
        "",
        *(
            csv_text(n, **overrides)
            for n, overrides in enumerate(field_overrides, start=1)
        ),
        *map(csv_text, keys),
    ]


def test_line_parsing_matches_reference_parser(spark):
    lines = make_edge_case_lines()
    expected = [read(line) for line in lines]
    expected_errors = {
        str(n): outcome
        for n, outcome in enumerate(expected)
        if isinstance(outcome, str)
    }
    assert set(expected_errors.values()) == {
        "quote",
        "field_count",
        "integer",
        "length",
        "null_key",
    }

    single_line_files = [(str(n), 2, line) for n, line in enumerate(lines)]
    invalid_df = csv_extracts.find_invalid_lines(
        make_dataframe(spark, CSV_LINES, single_line_files)
    )
    assert (
        dict(collect_rows(invalid_df.select("file_name", "reason"))) == expected_errors
    )

    valid_df = make_dataframe(
        spark,
        CSV_LINES,
        [line for line in single_line_files if line[0] not in expected_errors],
    )
    expected_records = [outcome for outcome in expected if isinstance(outcome, tuple)]
    assert collect_multiset(csv_extracts.parse_records(valid_df)) == Counter(
        expected_records
    )


def test_duplicate_key_is_flagged_only_after_valid_line_in_same_file(spark):
    files = {
        "a": [
            csv_text(1, Age="old"),
            csv_text(1),
            csv_text('"+01"'),
            csv_text(1, Age="old"),
        ],
        "b": [csv_text(1)],
    }
    invalid_df = csv_extracts.find_invalid_lines(
        make_dataframe(spark, CSV_LINES, make_csv_rows(files))
    ).drop("line_text")
    expected = [("a", 2, "integer"), ("a", 4, "repeated_key"), ("a", 5, "integer")]
    assert sorted(collect_rows(invalid_df)) == expected


def test_files_load_atomically_and_rejections_are_recorded(spark, tmp_path):
    files = {
        "a": [csv_text(1), "", "", csv_text(9, Age="x")],
        "b": [csv_text(1), csv_text(2)],
        "c": [csv_text(2), csv_text(3)],
        "d": [csv_text(3), csv_text(4)],
        "e": [csv_text(5), csv_text(5), csv_text(5)],
        "f": [csv_text(5)],
        "g": [],
    }
    source = write_tables(tmp_path / "in", {CSV_LINES: make_csv_rows(files)})
    target = str(tmp_path / "out")
    staging_df = load_staging_csv(spark, source, target)
    assert sorted(collect_rows(staging_df.select(STAGING.key))) == [(1,), (2,), (5,)]
    assert sorted(collect_rows(Warehouse(spark, target).read(REJECTED_FILES))) == [
        ("a", "field_count", 3),
        ("c", "shared_key", 1),
        ("d", "shared_key", 1),
        ("e", "repeated_key", 2),
    ]


def test_extract_round_trips_through_csv(spark, awkward_tables, tmp_path):
    extract_df = load_staging_csv(spark, awkward_tables)
    lossless_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    extract_df.repartition(3).write.csv(
        f"{tmp_path}/csv", header=True, **lossless_options
    )

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    with warehouse.transaction() as txn:
        stage_csv(txn, read_csv_lines(spark, f"{tmp_path}/csv"))
    assert (
        collect_multiset(warehouse.read(STAGING))
        == collect_multiset(extract_df)
        != Counter()
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "large + 100% é.csv": [csv_text(n) if n % 50 else "" for n in range(1, 2000)],
        "windows.csv": [csv_text(n) for n in range(300)],
        "header.csv": [],
        "packed.csv.gz": [csv_text(1)],
    }
    for name, lines in files.items():
        line_ending = "\r\n" if name == "windows.csv" else "\n"
        content = "".join(
            text + line_ending for _, _, text in make_csv_rows({name: lines})
        ).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 5000,
        "spark.sql.files.openCostInBytes": 0,
    }
    with overridden(spark, small_split_conf):
        assert collect_multiset(read_csv_lines(spark, str(tmp_path))) == Counter(
            make_csv_rows(files)
        )


def write_extract(
    path, lines: list[str], encoding: str = "utf-8", header: str = "header"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(f"{line}\r\n" for line in [header, *lines]).encode(encoding)
    )


def test_nested_files_are_loaded_or_rejected_with_relative_paths(spark, tmp_path):
    input_dir = tmp_path / "in box"
    target = str(tmp_path / "out")
    names = [
        "top.csv",
        "north/hr.csv",
        "south/hr.csv",
        "day=1/a/hr.csv",
        "_east.csv",
        "a/.old/hr.csv",
    ]
    for employee_number, name in enumerate(names):
        write_extract(input_dir / name, [csv_text(employee_number)])
    write_extract(input_dir / "a" / "resent.csv", [csv_text(2)])
    (input_dir / "_SUCCESS").touch()

    staging_df = load_csv_folder(spark, str(input_dir), target=target)
    assert sorted(
        collect_rows(staging_df.select(STAGING.key, "folder", "file_name"))
    ) == [
        (0, "", "top.csv"),
        (1, "north", "hr.csv"),
        (2, "south", "hr.csv"),
        (3, "day=1/a", "hr.csv"),
    ]
    assert sorted(collect_rows(Warehouse(spark, target).read(REJECTED_FILES))) == [
        ("_east.csv", "hidden_name", 1),
        ("a/.old/hr.csv", "hidden_name", 1),
        ("a/resent.csv", "shared_key", 1),
    ]
    assert collect_multiset(
        read_csv_lines(spark, f"{input_dir}/*")
    ) == collect_multiset(read_csv_lines(spark, str(input_dir)))
    assert (
        read_csv_lines(spark, f"{input_dir}/north/hr.csv").first().file_name == "hr.csv"
    )


def test_decodes_declared_encodings_and_rejects_files_with_invalid_bytes(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    target = str(tmp_path / "out")
    department = "Qualité – “€” œ\\"
    write_extract(
        input_dir / "old/a.csv", [csv_text(1, Department=department)], "cp1252"
    )
    write_extract(input_dir / "old/new/b.csv", [csv_text(2, Department=department)])
    write_extract(
        input_dir / "older/a.csv",
        [csv_text(2, Department=department), "", ""],
        "cp1252",
    )
    write_extract(input_dir / "header.csv", [csv_text(3)], "cp1252", header="Âge")
    write_extract(
        input_dir / "old/undefined.csv", [csv_text(4, Department="\x81")], "latin-1"
    )

    staging_df = load_csv_folder(
        spark, str(input_dir), {"old": "windows-1252", "old/new": "utf-8"}, target
    )
    assert sorted(collect_rows(staging_df.select(STAGING.key, "Department"))) == [
        (1, department),
        (2, department),
    ]
    rejected_df = (
        Warehouse(spark, target).read(REJECTED_FILES).select("file_name", "reason")
    )
    names = ["older/a.csv", "header.csv", "old/undefined.csv"]
    assert dict(collect_rows(rejected_df)) == dict.fromkeys(names, "encoding")
    with pytest.raises(ValueError, match="single-byte"):
        read_csv_lines(spark, str(input_dir), "utf-16")
