"""Build rows for the employee and calendar dimensions.

The employee dimension retains each employee's original attributes. Later extracts can only
backfill a missing hire date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, min_by, struct

from rosterlake.functions.workforce import estimated_hire_date
from rosterlake.operators.skew import broadcast_if_small
from rosterlake.schema import DIM_EMPLOYEE

# Maps dimension attributes to their source columns in the extract.
PROFILE_COLUMNS = {"gender": "Gender", "department": "Department", "role": "JobRole"}
_EMPLOYEE_SELECT_EXPRS = [
    "EmployeeNumber AS employee_id",
    *(f"{source} AS {name}" for name, source in PROFILE_COLUMNS.items()),
]


def _add_missing_columns(employees: DataFrame) -> DataFrame:
    """Add any dimension columns missing from `employees` as typed nulls."""
    missing_fields = [
        field for field in DIM_EMPLOYEE.fields if field.name not in employees.columns
    ]
    return employees.selectExpr(
        "*", *(f"CAST(NULL AS {f.type}) AS {f.name}" for f in missing_fields)
    )


def build_employee_rows(staging: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build one dimension row per staging row, estimating the hire date if `as_of` is given."""
    hire_date = estimated_hire_date(lit(as_of).cast("date")).alias("hire_date")
    return _add_missing_columns(
        staging.select(*map(expr, _EMPLOYEE_SELECT_EXPRS), hire_date)
    )


def get_first_versions(records: DataFrame, order: str) -> DataFrame:
    """Return one dimension row per employee, with lineage, from dated extract records.

    The profile comes from the earliest record by `order`, and the hire date from the earliest
    record with a non-null estimate.
    """
    versions = records.select(
        *map(expr, _EMPLOYEE_SELECT_EXPRS),
        "load_id",
        "record_id",
        expr(f"{order} AS turn"),
        estimated_hire_date(col("extract_date")).alias("hire_date"),
    )
    profile_struct = struct(*PROFILE_COLUMNS, "load_id", "record_id")
    hire_struct = expr(
        "struct(hire_date, load_id AS hire_load_id, record_id AS hire_record_id)"
    )
    first_versions = versions.groupBy("employee_id").agg(
        min_by(profile_struct, "turn").alias("profile"),
        min_by(hire_struct, expr("nvl2(hire_date, turn, NULL)")).alias("hiring"),
    )
    return _add_missing_columns(
        first_versions.select("employee_id", "profile.*", "hiring.*")
    )


def find_new_employees(incoming: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the incoming rows whose `employee_id` is not yet in the dimension."""
    existing_ids = broadcast_if_small(employees.select("employee_id"))
    return incoming.join(existing_ids, "employee_id", "left_anti")


def get_employee_upserts(
    incoming: DataFrame, employees: DataFrame, order: str
) -> DataFrame:
    """Return the dimension rows to upsert, given `incoming` rows from `get_first_versions`.

    Both inputs must have lineage columns. Incoming rows add new employees and fill missing hire
    dates. They also overwrite a profile or hire date sourced from a later record by `order`, so
    the final dimension does not depend on arrival order.
    """
    use_new_profile = f"old.employee_id IS NULL OR new.{order} < old.{order}"
    use_new_hire_date = (
        "old.hire_date IS NULL AND new.hire_date IS NOT NULL"
        f" OR new.hire_{order} < old.hire_{order}"
    )
    update_conditions = {
        **dict.fromkeys(employees.columns, "false"),
        **dict.fromkeys(
            ["employee_id", *PROFILE_COLUMNS, "load_id", "record_id"], use_new_profile
        ),
        **dict.fromkeys(
            ["hire_date", "hire_load_id", "hire_record_id"], use_new_hire_date
        ),
    }
    return (
        incoming.alias("new")
        .join(employees.alias("old"), expr("new.employee_id = old.employee_id"), "left")
        .filter(f"({use_new_profile}) OR ({use_new_hire_date})")
        .selectExpr(
            *(
                f"if({condition}, new.{name}, old.{name}) AS {name}"
                for name, condition in update_conditions.items()
            )
        )
    )


def backfill_hire_dates(
    employees: DataFrame, staging: DataFrame, as_of: date
) -> DataFrame:
    """Backfill missing hire dates from each employee's tenure in staging, where available.

    Only rows without a hire date are joined; the rest pass through without a shuffle.
    """
    estimates = staging.select(
        expr("EmployeeNumber AS employee_id"),
        estimated_hire_date(lit(as_of)).alias("hire_date"),
    )
    missing_date_df = employees.filter("hire_date IS NULL").drop("hire_date")
    backfilled_df = missing_date_df.join(estimates, "employee_id", "left")
    return employees.filter("hire_date IS NOT NULL").unionByName(backfilled_df)


def find_profile_drift(staging: DataFrame, employees: DataFrame) -> DataFrame:
    """Return employees that differ between staging and the dimension, with both profiles."""
    profile_struct = struct(*PROFILE_COLUMNS)
    staged = staging.selectExpr(*_EMPLOYEE_SELECT_EXPRS).select(
        "employee_id", profile_struct.alias("staged")
    )
    stored = employees.select("employee_id", profile_struct.alias("stored"))
    status = "if(stored IS NULL, 'new', if(staged IS NULL, 'absent', 'changed'))"
    return (
        stored.join(staged, "employee_id", "full")
        .filter("NOT (stored <=> staged)")
        .selectExpr(
            "employee_id",
            f"{status} AS status",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in PROFILE_COLUMNS
                for side in ("stored", "staged")
            ),
        )
    )


def build_missing_calendar_rows(calendar: DataFrame, years: DataFrame) -> DataFrame:
    """Build rows for the dates in `years` missing from `calendar`. `years` must be distinct."""
    dates = years.selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS date_key"
    )
    return build_calendar_rows(dates.join(calendar, "date_key", "left_anti"))


def build_calendar_rows(dates: DataFrame) -> DataFrame:
    """Build a calendar row for each `date_key`. `day_of_week` is 0 for Sunday."""
    return dates.selectExpr(
        "date_key",
        "year(date_key) AS year",
        "quarter(date_key) AS quarter",
        "month(date_key) AS month",
        "day(date_key) AS day",
        "dayofweek(date_key) - 1 AS day_of_week",
    )
