"""Department comparison reports: a scorecard, rankings by each of its measures, and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.operators import periods, segments
from rosterlake.schema import (
    DIM_EMPLOYEE,
    DIM_TIME,
    PERFORMANCE_FACT,
    RETENTION_FACT,
    STAGING,
)
from rosterlake.sources.warehouse import Source, read_table, read_tables


def department_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute headcount, attrition, pay, engagement, career and rating measures in one scan."""
    return segments.compute_department_measures(read_table(spark, source, STAGING))


def quarterly_department_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean score, employees on record, new exits and attrition by department and quarter."""
    tables = read_tables(
        spark, source, PERFORMANCE_FACT, RETENTION_FACT, DIM_EMPLOYEE, DIM_TIME
    )
    return periods.compute_quarterly_metrics(*tables)


def rated_employee_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct rated employees by department and month. A null month means all time."""
    facts, employees = read_tables(spark, source, PERFORMANCE_FACT, DIM_EMPLOYEE)
    return periods.estimate_rated_employees(
        periods.monthly_rating_sketches(facts, employees)
    )


def _rank_departments(
    spark: SparkSession, source: Source, measure: str, label: str = "Department"
) -> DataFrame:
    return segments.rank_departments_by(
        read_table(spark, source, STAGING), measure
    ).toDF(label, measure)


def worklife_balance_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by mean work-life balance."""
    return _rank_departments(spark, source, "avg_worklife_balance", label="department")


def commute_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by mean commute distance."""
    return _rank_departments(
        spark, source, "avg_distance_from_home", label="department"
    )


def involvement_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by mean job involvement."""
    return _rank_departments(spark, source, "avg_job_involvement")


def job_satisfaction_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by mean job satisfaction."""
    return _rank_departments(spark, source, "avg_job_satisfaction")


def relationship_satisfaction_by_department(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Rank departments by mean workplace relationship satisfaction."""
    return _rank_departments(spark, source, "avg_relationship_satisfaction")


def stock_options_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by the sum of their stock option levels."""
    return _rank_departments(spark, source, "total_stock_options")


def salary_hike_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by the mean percentage of the latest salary hike."""
    return _rank_departments(spark, source, "avg_salary_hike_percent")


def daily_rate_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by mean daily rate."""
    return _rank_departments(spark, source, "avg_daily_rate")


def training_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by the mean number of training courses taken last year."""
    return _rank_departments(spark, source, "avg_training_times")


def promotion_gap_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by mean years since the last promotion."""
    return _rank_departments(spark, source, "avg_years_since_promotion")


def experience_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by mean total working years."""
    return _rank_departments(spark, source, "avg_total_working_years")


def role_tenure_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by mean years in the current role."""
    return _rank_departments(spark, source, "avg_years_in_current_role")


def manager_tenure_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by mean years with the current manager."""
    return _rank_departments(spark, source, "avg_years_with_manager")


def rating_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by mean rating in the current extract, excluding historical facts."""
    return _rank_departments(spark, source, "avg_performance_rating")
