"""Reports on current and historical employee performance ratings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rosterlake import DEFAULT_AS_OF
from rosterlake.functions.workforce import COMPANY_TENURE
from rosterlake.operators import scores, segments
from rosterlake.operators.score_history import with_previous_score
from rosterlake.operators.skew import lookup_join
from rosterlake.schema import DIM_EMPLOYEE, PERFORMANCE_FACT, STAGING
from rosterlake.sources.warehouse import Source, read_table, read_tables


def performance_rank_in_role(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank the scores dated `as_of` within each role. Ties share a rank and leave gaps."""
    facts, employees = read_tables(spark, source, PERFORMANCE_FACT, DIM_EMPLOYEE)
    ratings = lookup_join(
        scores.filter_scored_on_date(facts, as_of),
        employees.select("employee_id", "role"),
        "employee_id",
    )
    return scores.with_rank_in_role(
        ratings.select("employee_id", "role", "performance_score")
    )


def performance_trend(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    lookback_months: int = 6,
) -> DataFrame:
    """Return each score since `lookback_months` before `as_of`, with the previous score and delta.

    The previous score comes from the employee's preceding row within this period, regardless of
    the time between the two rows.
    """
    recent_scores = scores.filter_since_months_before(
        read_table(spark, source, PERFORMANCE_FACT), as_of, lookback_months
    )
    return with_previous_score(recent_scores).selectExpr(
        "employee_id",
        "date_key",
        "performance_score",
        "previous_score AS prev_month_score",
        "try_subtract(performance_score, previous_score) AS month_score_diff",
    )


def performance_by_department_and_role(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return the mean score across all loads and the rated employee count, highest mean first."""
    facts, employees = read_tables(spark, source, PERFORMANCE_FACT, DIM_EMPLOYEE)
    avg_scores = scores.average_score_by(facts, employees, "department", "role")
    return segments.sort_descending(
        avg_scores, "avg_performance_score", "employee_count"
    )


def top_departments(spark: SparkSession, source: Source, top: int = 5) -> DataFrame:
    """Return the departments with the highest mean score across all loads."""
    facts, employees = read_tables(spark, source, PERFORMANCE_FACT, DIM_EMPLOYEE)
    avg_scores = scores.average_score_by(facts, employees, "department").drop(
        "employee_count"
    )
    return segments.sort_descending(avg_scores, "avg_performance_score").limit(top)


def performance_by_tenure(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean score across all loads, bucketed by current company tenure."""
    facts, staging = read_tables(spark, source, PERFORMANCE_FACT, STAGING)
    employees = staging.select(
        expr("EmployeeNumber AS employee_id"),
        COMPANY_TENURE.label("YearsAtCompany").alias("tenure_bucket"),
    )
    avg_scores = scores.average_score_by(facts, employees, "tenure_bucket").drop(
        "employee_count"
    )
    return avg_scores.orderBy("tenure_bucket")


def performance_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the frequency of each score. `employee_count` counts fact rows across all loads."""
    return segments.count_by_scale(
        read_table(spark, source, PERFORMANCE_FACT), "performance_score"
    )
