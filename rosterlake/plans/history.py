"""History tables that track employee changes; the star schema keeps only the first version.

Each table is fully rebuilt from its inputs, so the jobs are idempotent.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.rules import is_valid_record
from rosterlake.operators import audits, deliveries, timelines
from rosterlake.operators.dimensions import PROFILE_COLUMNS
from rosterlake.schema import (
    DIM_EMPLOYEE,
    EXTRACT_HISTORY,
    PERFORMANCE_FACT,
    RETENTION_FACT,
    Field,
    Table,
)
from rosterlake.sources.warehouse import (
    Source,
    Transaction,
    Warehouse,
    read_table,
    read_tables,
)

EMPLOYEE_HISTORY = Table(
    "employee_history",
    (
        Field("employee_id", "bigint"),
        Field("version_no", "int"),
        *map(DIM_EMPLOYEE.field, PROFILE_COLUMNS),
        Field("valid_from", "date"),
        Field("valid_to", "date"),
    ),
)
HISTORY_REJECTS = replace(deliveries.REJECTED_RECORDS, name="employee_history_rejects")

RESTATED_SCORES = Table(
    "restated_performance_fact",
    (
        *(Field(field.name, field.type) for field in PERFORMANCE_FACT.fields),
        Field("version_no", "int"),
        Field("department", "string"),
        Field("role", "string"),
        Field("source", "string"),
    ),
    key="perf_id",
    partition_by="date_key",
)

EMPLOYMENT_SPELLS = Table(
    "employment_spells",
    (
        Field("employee_id", "bigint"),
        Field("spell_no", "int"),
        Field("start_date", "date"),
        Field("last_active_date", "date"),
        Field("exit_date", "date"),
    ),
)


def store_versions(txn: Transaction, extracts: DataFrame) -> DataFrame:
    """Write employee versions from valid records, and deduplicated rejects with their reasons."""
    invalid_records = deliveries.deduplicate_records(
        extracts.filter(~is_valid_record())
    )
    txn.replace(HISTORY_REJECTS, audits.find_invalid_rows(invalid_records))
    txn.replace(
        EMPLOYEE_HISTORY,
        timelines.build_employee_versions(extracts.filter(is_valid_record())),
    )
    return txn.read(EMPLOYEE_HISTORY)


def store_restated_scores(
    txn: Transaction, scores: DataFrame, versions: DataFrame, employees: DataFrame
) -> DataFrame:
    txn.replace(RESTATED_SCORES, timelines.restate_scores(scores, versions, employees))
    return txn.read(RESTATED_SCORES)


def store_spells(txn: Transaction, events: DataFrame) -> DataFrame:
    txn.replace(EMPLOYMENT_SPELLS, timelines.employment_spells(events))
    return txn.read(EMPLOYMENT_SPELLS)


def build_employee_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each employee's gender, department and role."""
    with Warehouse(spark, target).transaction() as txn:
        return store_versions(txn, read_table(spark, source, EXTRACT_HISTORY))


def restate_performance_fact(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return each score with the employee's department and role as of its date."""
    tables = PERFORMANCE_FACT, EXTRACT_HISTORY, DIM_EMPLOYEE
    scores, extracts, employees = read_tables(spark, source, *tables)
    with Warehouse(spark, target).transaction() as txn:
        versions = timelines.build_employee_versions(extracts.filter(is_valid_record()))
        return store_restated_scores(txn, scores, versions, employees)


def build_employment_spells(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return each employee's employment spells, counting each departure once."""
    with Warehouse(spark, target).transaction() as txn:
        return store_spells(txn, read_table(spark, source, RETENTION_FACT))
