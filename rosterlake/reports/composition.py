"""Workforce composition reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    desc,
    desc_nulls_first,
    expr,
    lit,
    trunc,
)

from rosterlake import DEFAULT_AS_OF
from rosterlake.functions.workforce import estimated_hire_date
from rosterlake.operators import segments, timelines
from rosterlake.schema import EXTRACT_HISTORY, STAGING
from rosterlake.sources.warehouse import Source, read_table


def longest_serving(spark: SparkSession, source: Source, top: int = 10) -> DataFrame:
    """Return the employees with the longest company tenure. Null tenure sorts first."""
    employees = read_table(spark, source, STAGING).selectExpr(
        "EmployeeNumber AS employee_id",
        "Department AS department",
        "JobRole AS role",
        "YearsAtCompany",
    )
    return employees.orderBy(desc_nulls_first("YearsAtCompany"), "employee_id").limit(
        top
    )


def monthly_new_hires(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate monthly hires from whole years of tenure, so all share `as_of`'s month of year."""
    month = trunc(estimated_hire_date(lit(as_of)), "month")
    # Each tenure value maps to one month, so aggregate first and compute the date once per group.
    return (
        segments.count_employees_by(
            read_table(spark, source, STAGING), "YearsAtCompany"
        )
        .select(month.alias("month"), expr("employee_count AS new_hires"))
        .filter("month IS NOT NULL")
        .orderBy("month")
    )


def headcount_by_education_field(spark: SparkSession, source: Source) -> DataFrame:
    """Count employees by education field."""
    return segments.rank_by_headcount(
        read_table(spark, source, STAGING), "EducationField"
    )


def headcount_by_travel(spark: SparkSession, source: Source) -> DataFrame:
    """Count employees by business travel frequency."""
    return segments.rank_by_headcount(
        read_table(spark, source, STAGING), "BusinessTravel"
    )


def headcount_by_department_and_level(spark: SparkSession, source: Source) -> DataFrame:
    """Count employees by department and job level."""
    return segments.count_by_sorted_keys(
        read_table(spark, source, STAGING), "Department", "JobLevel"
    )


def headcount_by_gender_and_role(spark: SparkSession, source: Source) -> DataFrame:
    """Count employees by gender and role, sorted by descending count within each gender."""
    counts = segments.count_employees_by(
        read_table(spark, source, STAGING), "Gender", "JobRole"
    )
    return counts.orderBy(
        asc_nulls_last("Gender"), desc("employee_count"), asc_nulls_last("JobRole")
    )


def headcount_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each department's active headcount between consecutive extract dates."""
    return timelines.build_headcount_bridge(read_table(spark, source, EXTRACT_HISTORY))
