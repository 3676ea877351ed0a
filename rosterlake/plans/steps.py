"""Table write steps shared by all loads, plus a standalone job for each step."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlake import DEFAULT_AS_OF
from rosterlake.functions.rules import is_valid_record
from rosterlake.operators import audits, dimensions, facts
from rosterlake.schema import (
    DIM_EMPLOYEE,
    DIM_TIME,
    PERFORMANCE_FACT,
    RETENTION_FACT,
    STAGING,
    Table,
)
from rosterlake.sources.warehouse import (
    Snapshot,
    Source,
    Transaction,
    Warehouse,
    read_tables,
    resolve_snapshot,
)


class LoadRejectedError(Exception):
    """Raised when a load would violate warehouse integrity. None of its rows are committed."""


def require_sound(txn: Transaction, table: Table, rows: DataFrame) -> None:
    """Raise `LoadRejectedError` if `rows` violate a constraint of `table`."""
    parents = {
        field.parent: txn.read(field.parent) for field in table.fields if field.parent
    }
    violations = (
        audits.audit({table: rows}, parents=parents).filter("violations > 0").collect()
    )
    if violations:
        messages = (
            f"{name}.{column} {rule}: {count} rows"
            for name, column, rule, count in violations
        )
        raise LoadRejectedError("; ".join(sorted(messages)))


def append_facts(txn: Transaction, table: Table, records: DataFrame) -> DataFrame:
    """Append one fact per record, assigning IDs above the table's high-water mark.

    `records` must be valid and have an extract date and position. Returns the new facts as stored.
    """
    previous_max_id = get_max_fact_id(txn.spark, txn.state, table)
    new_facts = txn.append(
        table, facts.build_fact_rows(table, records, previous_max_id)
    )
    txn.state.highest_ids[table.name] = _get_max_key(
        new_facts, table.key, at_least=previous_max_id
    )
    return new_facts


def get_max_fact_id(spark: SparkSession, snapshot: Snapshot, table: Table) -> int:
    """Return the fact ID high-water mark, scanning the table only if no load has recorded one."""
    if table.name in snapshot.highest_ids:
        return snapshot.highest_ids[table.name]
    return (
        0
        if snapshot.is_new(table)
        else _get_max_key(snapshot.read(spark, table), table.key)
    )


def _get_max_key(rows: DataFrame, key: str, at_least: int = 0) -> int:
    [(max_key,)] = rows.selectExpr(f"greatest(max({key}), {at_least}L)").collect()
    return max_key


def extend_calendar(txn: Transaction, records: DataFrame) -> None:
    """Add missing dates to the time dimension for every `extract_date` year in `records`.

    The table is small, so it is overwritten to keep it in one directory across many batches.
    """
    calendar = txn.read(DIM_TIME)
    years = records.selectExpr("year(extract_date) AS year")
    txn.replace(
        DIM_TIME,
        calendar.union(
            dimensions.build_missing_calendar_rows(calendar, years.distinct())
        ),
    )


def extend_calendar_over(txn: Transaction, year: int) -> DataFrame:
    """Append the missing dates of `year` to the time dimension and return the new rows."""
    years = txn.spark.sql("SELECT :year AS year", args={"year": year})
    return txn.append(
        DIM_TIME, dimensions.build_missing_calendar_rows(txn.read(DIM_TIME), years)
    )


def get_valid_records(staging: DataFrame, as_of: date) -> DataFrame:
    """Return staging rows that satisfy the star schema's constraints, ready for `append_facts`."""
    return facts.with_position(
        facts.with_extract_date(staging.filter(is_valid_record()), as_of)
    )


def count_facts_per_employee(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee in the dimension with their fact row counts."""
    tables = read_tables(spark, source, DIM_EMPLOYEE, PERFORMANCE_FACT, RETENTION_FACT)
    return facts.employee_totals(*tables)


def load_dim_employee(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert new employees from the valid staging rows and return the full dimension.

    Existing rows are not updated. Hire dates are populated separately by `backfill_hire_date`.
    """
    warehouse = Warehouse.branch(spark, source, target)
    with warehouse.transaction(creating=[DIM_EMPLOYEE]) as txn:
        incoming = dimensions.build_employee_rows(
            txn.read(STAGING).filter(is_valid_record())
        )
        txn.append(
            DIM_EMPLOYEE,
            dimensions.find_new_employees(incoming, txn.read(DIM_EMPLOYEE)),
        )
    return warehouse.read(DIM_EMPLOYEE)


def backfill_hire_date(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Estimate missing hire dates from tenure in staging and return the full dimension."""
    warehouse = Warehouse.branch(spark, source, target)
    with warehouse.transaction() as txn:
        employees = txn.read(DIM_EMPLOYEE.with_lineage())
        staging = txn.read(STAGING)
        txn.replace(
            DIM_EMPLOYEE, dimensions.backfill_hire_dates(employees, staging, as_of)
        )
    return warehouse.read(DIM_EMPLOYEE)


def load_dim_time(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Add the missing dates for the year of `as_of` and return the full time dimension."""
    warehouse = Warehouse.branch(spark, source, target)
    with warehouse.transaction(creating=[DIM_TIME]) as txn:
        extend_calendar_over(txn, as_of.year)
    return warehouse.read(DIM_TIME)


def assign_fact_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return an unused `perf_id` and `event_id` for each valid staging row, without writing."""
    snapshot = resolve_snapshot(spark, source)
    records = facts.with_position(
        snapshot.read(spark, STAGING).filter(is_valid_record())
    )
    id_columns = [
        facts.fact_id(table, get_max_fact_id(spark, snapshot, table))
        for table in (PERFORMANCE_FACT, RETENTION_FACT)
    ]
    return records.withColumnRenamed(STAGING.key, "employee_id").select(
        "employee_id", *id_columns
    )


def load_performance_fact(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Append each valid staging row's rating as a score dated `as_of` and return the new facts."""
    with Warehouse.branch(spark, source, target).transaction() as txn:
        return append_facts(
            txn, PERFORMANCE_FACT, get_valid_records(txn.read(STAGING), as_of)
        )


def load_retention_fact(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Append a hire or exit event dated `as_of` per valid staging row and return the new facts."""
    with Warehouse.branch(spark, source, target).transaction() as txn:
        return append_facts(
            txn, RETENTION_FACT, get_valid_records(txn.read(STAGING), as_of)
        )
