"""Load one day's extract into the star schema, for both initial and incremental loads.

Each load is one transaction. If it is interrupted or fails validation, the warehouse is unchanged.
Loads are not idempotent: reloading the same day appends its facts again.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from rosterlake import DEFAULT_AS_OF
from rosterlake.functions.rules import is_valid_record
from rosterlake.operators import audits, dimensions, facts
from rosterlake.plans import steps
from rosterlake.plans.ingest import staged_csv
from rosterlake.plans.steps import LoadRejectedError, require_sound
from rosterlake.schema import (
    CSV_LINES,
    DIM_EMPLOYEE,
    DIM_TIME,
    PERFORMANCE_FACT,
    RETENTION_FACT,
    STAGING,
    STAR_SCHEMA,
    Field,
    Table,
)
from rosterlake.session import run_concurrently
from rosterlake.sources.warehouse import (
    Source,
    Transaction,
    Warehouse,
    read_table,
    read_tables,
    infer_table,
)

REJECTED_ROWS = Table(
    "rejected_rows",
    (Field("extract_date", "date"), Field("reason", "string"), *STAGING.fields),
)

# Non-blocking data quality checks on the dimension. Each load stores the counts under these names.
GAP_REPORTS = {
    "missing_hire_dates": audits.count_missing_hire_dates,
    "missing_gender": audits.count_missing_gender,
    "invalid_departments": audits.count_invalid_departments,
}

# In staging, only key violations fail a load; rows with invalid values are rejected individually.
_STAGING_KEY = Table(STAGING.name, (STAGING.field(STAGING.key),), STAGING.key)


def load_csv(warehouse: Warehouse, lines: DataFrame, as_of: date) -> None:
    """Stage and load the CSV extracts for `as_of`, creating the star schema if needed."""
    with staged_csv(warehouse, lines, creating=STAR_SCHEMA) as txn:
        _apply_staging(txn, as_of)


def load_staging(
    warehouse: Warehouse, as_of: date, staging: DataFrame | None = None
) -> None:
    """Load a typed extract for `as_of` from `staging`, defaulting to the stored staging table."""
    with warehouse.transaction(creating=STAR_SCHEMA) as txn:
        if staging is not None:
            _validate_lossless_cast(staging)
            txn.replace(STAGING, staging)
        require_sound(txn, _STAGING_KEY, txn.read(STAGING))
        _apply_staging(txn, as_of)


def _apply_staging(txn: Transaction, as_of: date) -> None:
    staging = txn.read(STAGING)
    valid_records = steps.get_valid_records(staging, as_of)
    invalid_records = facts.with_extract_date(audits.find_invalid_rows(staging), as_of)
    writes = {
        DIM_EMPLOYEE: partial(_merge_employees, txn, staging, as_of),
        DIM_TIME: partial(steps.extend_calendar_over, txn, as_of.year),
        PERFORMANCE_FACT: partial(
            steps.append_facts, txn, PERFORMANCE_FACT, valid_records
        ),
        RETENTION_FACT: partial(steps.append_facts, txn, RETENTION_FACT, valid_records),
        REJECTED_ROWS: partial(txn.append, REJECTED_ROWS, invalid_records),
    }
    inserted_rows = dict(zip(writes, run_concurrently(txn.spark, writes.values())))

    # Audit only the inserted rows, since invalid existing rows should not fail this load.
    rule_checks = [
        partial(require_sound, txn, table, inserted_rows[table])
        for table in STAR_SCHEMA
    ]
    gap_reports = [partial(_store_gap_report, txn, name) for name in GAP_REPORTS]
    run_concurrently(txn.spark, [*rule_checks, *gap_reports])


def _merge_employees(txn: Transaction, staging: DataFrame, as_of: date) -> DataFrame:
    """Backfill existing employees' hire dates, then insert and return the new employees."""
    existing_employees = txn.read(DIM_EMPLOYEE.with_lineage())
    if not txn.is_new(DIM_EMPLOYEE):
        backfilled_employees = dimensions.backfill_hire_dates(
            existing_employees.filter("hire_date IS NULL"), staging, as_of
        )
        txn.upsert(DIM_EMPLOYEE, backfilled_employees.filter("hire_date IS NOT NULL"))
    incoming_employees = dimensions.build_employee_rows(
        staging.filter(is_valid_record()), as_of
    )
    return txn.append(
        DIM_EMPLOYEE,
        dimensions.find_new_employees(incoming_employees, existing_employees),
    )


def _store_gap_report(txn: Transaction, name: str) -> None:
    report = GAP_REPORTS[name](txn.read(DIM_EMPLOYEE))
    txn.replace(infer_table(name, report), report)


def _validate_lossless_cast(staging: DataFrame) -> None:
    """Raise `LoadRejectedError` if casting `staging` to its declared types would change a value."""
    source_types = dict(staging.select(STAGING.columns).toDF(*STAGING.columns).dtypes)
    mismatch_exprs = [
        f"count_if(NOT try_cast(try_cast({f.name} AS {f.type}) AS {source_types[f.name]}) <=> {f.name})"
        f" AS {f.name}"
        for f in STAGING.fields
        if source_types[f.name] not in (f.type, "void")
    ]
    counts = (
        staging.selectExpr(*mismatch_exprs).first().asDict() if mismatch_exprs else {}
    )
    if errors := [
        f"{name} type: {count} rows" for name, count in counts.items() if count
    ]:
        raise LoadRejectedError("; ".join(errors))


def build_warehouse_from_csv(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build a new warehouse from the CSV lines of `source`.

    Returns each employee joined to their single score and event, read back from the warehouse.
    """
    warehouse = Warehouse(spark, target)
    warehouse.require_empty()
    load_csv(warehouse, read_table(spark, source, CSV_LINES), as_of)

    employees, calendar, scores, events = read_tables(
        spark, warehouse.snapshot(), *STAR_SCHEMA
    )
    # The calendar has one row per day, so it is small enough to broadcast.
    dated_scores = scores.join(broadcast(calendar), "date_key")
    return (
        employees.select("employee_id", "gender", "department", "role", "hire_date")
        .join(
            dated_scores.select(
                "employee_id", "date_key", "day_of_week", "performance_score"
            ),
            "employee_id",
        )
        .join(events.select("employee_id", "event_date", "event_type"), "employee_id")
    )


def refresh_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the staging table of `source` into its star schema, storing the new state in `target`.

    Returns each employee with their fact counts, read back from the warehouse.
    """
    warehouse = Warehouse.branch(spark, source, target)
    load_staging(warehouse, as_of)
    return steps.count_facts_per_employee(spark, warehouse.snapshot())
