"""Build fact rows from extract records and aggregate the stored facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from rosterlake.functions.workforce import IS_EXIT, IS_HIRE, event_type
from rosterlake.operators.scores import aggregate_scores_by_employee
from rosterlake.schema import PERFORMANCE_FACT, RETENTION_FACT, Table


def with_position(records: DataFrame) -> DataFrame:
    """Add `position`, a unique, zero-based, monotonically increasing ID that may have gaps.

    Each partition uses its own ID range, so no shuffle or shared counter is needed and a retried
    task cannot produce IDs that collide with another task's.
    """
    return records.withColumn("position", monotonically_increasing_id())


def with_extract_date(staging: DataFrame, as_of: date) -> DataFrame:
    """Add `extract_date`, set to `as_of`, to staging rows."""
    return staging.withColumn("extract_date", lit(as_of))


def fact_id(table: Table, after_id: int) -> Column:
    """Return a surrogate key above `after_id`, derived from `position` (see `with_position`)."""
    return expr(f"{after_id}L + 1 + position AS {table.key}")


def build_fact_rows(table: Table, records: DataFrame, after_id: int) -> DataFrame:
    """Build one fact row per record, with IDs above `after_id`.

    Records must be valid and have `extract_date` and `position` columns.
    """
    measure = {
        PERFORMANCE_FACT: expr("PerformanceRating AS performance_score"),
        RETENTION_FACT: event_type().alias("event_type"),
    }[table]
    return records.select(
        fact_id(table, after_id),
        expr("EmployeeNumber AS employee_id"),
        expr(f"extract_date AS {table.partition_by}"),
        measure,
        *(field.name for field in table.lineage if field.name in records.columns),
    )


def employee_totals(
    employees: DataFrame, scores: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each employee's profile and fact totals for load reconciliation."""
    event_totals = events.groupBy("employee_id").agg(
        expr(f"count_if({IS_HIRE}) AS hire_events"),
        expr(f"count_if({IS_EXIT}) AS exit_events"),
    )
    metric_columns = ("score_rows", "score_sum", "hire_events", "exit_events")
    return (
        employees.join(aggregate_scores_by_employee(scores), "employee_id", "left")
        .join(event_totals, "employee_id", "left")
        .selectExpr(
            "employee_id",
            "gender",
            "department",
            "role",
            "hire_date",
            *(f"ifnull({column}, 0) AS {column}" for column in metric_columns),
        )
    )
