from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from rosterlake.plans import steps
from rosterlake.plans.daily_load import (
    REJECTED_ROWS,
    LoadRejectedError,
    load_csv,
    load_staging,
)
from rosterlake.plans.ingest import REJECTED_FILES
from rosterlake.schema import (
    CSV_LINES,
    DIM_EMPLOYEE,
    DIM_TIME,
    PERFORMANCE_FACT,
    RETENTION_FACT,
    STAGING,
    STAR_SCHEMA,
)
from rosterlake.sources.warehouse import Warehouse, read_table
from tests.helpers import (
    TODAY,
    Stopped,
    FailOnWriteWarehouse,
    collect_multiset,
    make_csv_rows,
    csv_text,
    make_dataframe,
    collect_rows,
    make_staging_row,
)

LEAP_DAY = date(2024, 2, 29)


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("first")))
    extract_rows = [
        make_staging_row(1, YearsAtCompany=1),
        make_staging_row(2),
        make_staging_row(3, Gender=None, PerformanceRating=0),
    ]
    load_staging(warehouse, LEAP_DAY, make_dataframe(spark, STAGING, extract_rows))
    return warehouse


def test_invalid_rows_remain_in_staging_and_are_recorded_with_rejection_reason(
    first_load,
):
    assert first_load.read(STAGING).count() == 3
    assert [first_load.read(table).count() for table in STAR_SCHEMA] == [2, 366, 2, 2]
    rejected_df = first_load.read(REJECTED_ROWS).select(
        "extract_date", "EmployeeNumber", "reason"
    )
    assert collect_rows(rejected_df) == [
        (LEAP_DAY, 3, "Gender not_null, PerformanceRating range")
    ]


def test_load_writes_data_quality_metrics(spark, first_load):
    parts = first_load.snapshot().parts
    assert collect_rows(spark.read.parquet(*parts["missing_hire_dates"])) == [(1,)]
    assert collect_rows(spark.read.parquet(*parts["missing_gender"])) == [(0,)]
    assert collect_rows(spark.read.parquet(*parts["invalid_departments"])) == []


def test_incremental_load_preserves_original_attributes_and_backfills_hire_dates(
    spark, first_load, tmp_path
):
    warehouse = Warehouse.branch(spark, first_load.root, str(tmp_path))
    extract_rows = [
        make_staging_row(1, Department="Lab", YearsAtCompany=9, Attrition="Yes"),
        make_staging_row(2, YearsAtCompany=3, PerformanceRating=None),
        make_staging_row(3, Department="Lab", YearsAtCompany=0),
    ]
    load_staging(warehouse, TODAY, make_dataframe(spark, STAGING, extract_rows))

    assert sorted(
        collect_rows(steps.count_facts_per_employee(spark, warehouse.root))
    ) == [
        (1, "Female", "Sales", "Rep", date(2023, 2, 28), 2, 6, 1, 1),
        (2, "Female", "Sales", "Rep", date(2022, 8, 31), 1, 3, 1, 0),
        (3, "Female", "Lab", "Rep", TODAY, 1, 3, 1, 0),
    ]
    assert warehouse.read(DIM_TIME).count() == 366 + 365
    patches = warehouse.snapshot().patches[DIM_EMPLOYEE.name]
    assert collect_rows(spark.read.parquet(*patches).select("employee_id")) == [(2,)]
    for table in (PERFORMANCE_FACT, RETENTION_FACT):
        dates_by_id = {
            row[0]: row[2] for row in sorted(collect_rows(warehouse.read(table)))
        }
        assert list(dates_by_id.values()) == [LEAP_DAY, LEAP_DAY, TODAY, TODAY]


@pytest.mark.parametrize("numbers", [[1, 1], [7, 7], [7, None]])
def test_primary_key_violation_rejects_entire_extract(
    spark, first_load, tmp_path, numbers
):
    warehouse = Warehouse.branch(spark, first_load.root, str(tmp_path))
    before = warehouse.snapshot()
    with pytest.raises(LoadRejectedError, match="EmployeeNumber primary_key"):
        load_staging(
            warehouse,
            TODAY,
            make_dataframe(spark, STAGING, [make_staging_row(n) for n in numbers]),
        )
    assert warehouse.snapshot() == before


def test_staging_is_unchanged_when_all_files_are_rejected(spark, first_load, tmp_path):
    warehouse = Warehouse.branch(spark, first_load.root, str(tmp_path))
    with pytest.raises(LoadRejectedError, match="staging is unchanged"):
        load_csv(
            warehouse,
            make_dataframe(spark, CSV_LINES, make_csv_rows({"a": [csv_text(8), ""]})),
            TODAY,
        )
    assert collect_rows(warehouse.read(REJECTED_FILES)) == [("a", "field_count", 1)]
    assert first_load.snapshot().parts.items() < warehouse.snapshot().parts.items()


def test_lossy_cast_rejects_load(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    extract_df = make_dataframe(spark, STAGING, [make_staging_row(1)])

    def with_rating(rating: str):
        return extract_df.drop("PerformanceRating").selectExpr(
            "*", f"{rating} AS PerformanceRating"
        )

    for rating in ("5.9D", "4294967299L", "'good'"):
        with pytest.raises(LoadRejectedError, match="PerformanceRating type: 1 rows"):
            load_staging(warehouse, TODAY, with_rating(rating))
    load_staging(warehouse, TODAY, with_rating("5.0D"))
    assert collect_rows(
        warehouse.read(PERFORMANCE_FACT).select("performance_score")
    ) == [(5,)]


def test_missing_column_raises_instead_of_loading_nulls(spark, tmp_path):
    extract_df = make_dataframe(spark, STAGING, [make_staging_row(1)]).drop("Attrition")
    with pytest.raises(AnalysisException, match="Attrition"):
        load_staging(Warehouse(spark, str(tmp_path)), TODAY, extract_df)


@pytest.mark.parametrize("table", STAR_SCHEMA, ids=lambda table: table.name)
def test_failed_load_commits_no_partial_writes(spark, first_load, tmp_path, table):
    root = Warehouse.branch(spark, first_load.root, str(tmp_path)).root
    with pytest.raises(Stopped):
        load_staging(
            FailOnWriteWarehouse(spark, root, at=table),
            TODAY,
            make_dataframe(spark, STAGING, [make_staging_row(9)]),
        )
    assert Warehouse(spark, root).snapshot().parts == first_load.snapshot().parts


@pytest.mark.parametrize(
    "step", [steps.load_dim_employee, steps.load_dim_time, steps.backfill_hire_date]
)
def test_dimension_steps_are_idempotent(spark, awkward_tables, tmp_path, step):
    first_run_df = step(spark, awkward_tables, str(tmp_path / "once"))
    second_run_df = step(spark, str(tmp_path / "once"), str(tmp_path / "twice"))
    assert collect_multiset(second_run_df) == collect_multiset(first_run_df)


def collect_valid_rows(spark, source) -> list:
    def is_valid_string(text, max_length):
        return text is not None and len(text.rstrip(" ")) <= max_length

    return [
        row
        for row in read_table(spark, source, STAGING).collect()
        if is_valid_string(row.Gender, 10)
        and is_valid_string(row.Department, 50)
        and is_valid_string(row.JobRole, 50)
        if row.PerformanceRating in (1, 2, 3, 4, 5)
    ]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize(
    ("step", "table", "measure"),
    [
        (
            steps.load_performance_fact,
            PERFORMANCE_FACT,
            lambda row: row.PerformanceRating,
        ),
        (
            steps.load_retention_fact,
            RETENTION_FACT,
            lambda row: "exit" if row.Attrition == "Yes" else "hire",
        ),
    ],
    ids=["scores", "events"],
)
def test_facts_are_appended_with_new_surrogate_keys(
    request, spark, tmp_path, tables, step, table, measure
):
    source = request.getfixturevalue(tables)
    existing_facts = collect_multiset(read_table(spark, source, table))
    new_facts = collect_multiset(step(spark, source, str(tmp_path)))

    expected = [
        (row.EmployeeNumber, TODAY, measure(row))
        for row in collect_valid_rows(spark, source)
    ]
    assert sorted(fact[1:] for fact in new_facts.elements()) == sorted(expected)
    max_existing_key = max((fact[0] for fact in existing_facts), default=0)
    assert len({fact[0] for fact in new_facts if fact[0] > max_existing_key}) == len(
        expected
    )
    assert (
        collect_multiset(read_table(spark, str(tmp_path), table))
        == existing_facts + new_facts
    )


def test_assigned_keys_are_unique_and_unused(spark, awkward_tables):
    keys = steps.assign_fact_keys(spark, awkward_tables).collect()
    valid_rows = collect_valid_rows(spark, awkward_tables)
    assert sorted(row.employee_id for row in keys) == sorted(
        row.EmployeeNumber for row in valid_rows
    )
    for table in (PERFORMANCE_FACT, RETENTION_FACT):
        max_existing_key = max(
            fact[0] for fact in collect_rows(read_table(spark, awkward_tables, table))
        )
        assert len(
            {row[table.key] for row in keys if row[table.key] > max_existing_key}
        ) == len(valid_rows)
