"""Attrition, retention and attrition risk reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rosterlake import DEFAULT_AS_OF
from rosterlake.functions.workforce import (
    IS_LEAVER,
    ROLE_TENURE,
    DEFAULT_RISK_WEIGHTS,
    RiskWeights,
)
from rosterlake.operators import exits, scores, segments
from rosterlake.operators.skew import chain_lookup_joins, hint_sort_merge_join
from rosterlake.schema import DIM_EMPLOYEE, PERFORMANCE_FACT, RETENTION_FACT, STAGING
from rosterlake.sources.warehouse import Source, read_table, read_tables

SEGMENT_ATTRIBUTES = (
    "Department",
    "Gender",
    "OverTime",
    "MaritalStatus",
    "EducationField",
    "Education",
    "StockOptionLevel",
    "BusinessTravel",
)
_RISK_FACTORS = ("EmployeeNumber AS employee_id", "YearsAtCompany", "Attrition")


def rolling_year_attrition(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly exit counts with a rolling sum over the last 12 months that had exits."""
    monthly = exits.monthly_exits(read_table(spark, source, RETENTION_FACT))
    rolling_sum = exits.rolling_total(12).alias("rolling_12_month_attrition")
    return monthly.select(
        "month", expr("exits AS attrition_count"), rolling_sum
    ).orderBy("month")


def smoothed_monthly_exits(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly exit counts with a rolling mean over the last 3 months that had exits."""
    monthly = exits.monthly_exits(read_table(spark, source, RETENTION_FACT))
    return monthly.withColumn("rolling_3m_avg_exits", exits.rolling_mean(3)).orderBy(
        "month"
    )


def cohort_retention(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the share of each hire-year cohort with no exit in that same calendar year."""
    employees, events = read_tables(spark, source, DIM_EMPLOYEE, RETENTION_FACT)
    return exits.first_year_retention(employees, events, as_of).orderBy("hire_year")


def cohort_retention_curve(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the share of each hire-year cohort still retained after each subsequent year."""
    employees, events = read_tables(spark, source, DIM_EMPLOYEE, RETENTION_FACT)
    return exits.retention_curve(employees, events, as_of)


def attrition_risk_scores(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    weights: RiskWeights = DEFAULT_RISK_WEIGHTS,
) -> DataFrame:
    """Compute a risk score for each rating dated `as_of` whose employee is in the dimension.

    An employee who is no longer in staging is scored on the rating alone.
    """
    facts, employees, staging = read_tables(
        spark, source, PERFORMANCE_FACT, DIM_EMPLOYEE, STAGING
    )
    ratings = chain_lookup_joins(
        scores.filter_scored_on_date(facts, as_of),
        "employee_id",
        (employees.select("employee_id"), "inner"),
        (staging.selectExpr(*_RISK_FACTORS), "left"),
    )
    return ratings.select("employee_id", weights.score().alias("churn_risk_score"))


def retention_watchlist(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    lookback_months: int = 6,
    weights: RiskWeights = DEFAULT_RISK_WEIGHTS,
) -> DataFrame:
    """Return active employees rated on `as_of` who have a risk factor or a declining score.

    Each score is compared with the previous one within `lookback_months`. The rank is computed
    before filtering, so it covers all active employees in the role who were rated on that date.
    """
    facts, employees, staging = read_tables(
        spark, source, PERFORMANCE_FACT, DIM_EMPLOYEE, STAGING
    )
    active_employees = staging.filter(f"NOT {IS_LEAVER}").selectExpr(*_RISK_FACTORS)
    candidates = (
        scores.get_score_changes_on_date(
            scores.filter_since_months_before(facts, as_of, lookback_months), as_of
        )
        .join(hint_sort_merge_join(employees), "employee_id")
        .join(hint_sort_merge_join(active_employees), "employee_id")
        .withColumn("churn_risk_score", weights.score())
    )
    base_columns = ("employee_id", "department", "role", "performance_score")
    risk_columns = ("score_change", "churn_risk_score")
    return (
        scores.with_rank_in_role(candidates.select(*base_columns, *risk_columns))
        .filter("churn_risk_score > 0 OR score_change < 0")
        .select(*base_columns, "role_performance_rank", *risk_columns)
    )


def attrition_by_department_and_gender(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return attrition rates across all loads. An employee with three exits counts three times."""
    employees, events = read_tables(spark, source, DIM_EMPLOYEE, RETENTION_FACT)
    counts = exits.exit_counts_by(employees, events, "department", "gender")
    rates = segments.with_attrition_rate(counts, "total_exits")
    return segments.sort_ascending(rates, "department", "gender")


def attrition_by_overtime(spark: SparkSession, source: Source) -> DataFrame:
    """Return attrition rates by overtime status, highest first."""
    rates = segments.compute_attrition_by(
        read_table(spark, source, STAGING), "OverTime"
    )
    return segments.sort_descending(rates, "attrition_rate_percent")


def attrition_by_marital_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return attrition rates by marital status, highest first."""
    staging = read_table(spark, source, STAGING)
    rates = segments.compute_attrition_by(
        staging, "MaritalStatus", leavers="attritions"
    )
    return segments.sort_descending(rates, "attrition_rate_percent")


def attrition_by_education_field(spark: SparkSession, source: Source) -> DataFrame:
    """Return attrition rates by education field, highest first."""
    staging = read_table(spark, source, STAGING)
    rates = segments.compute_attrition_by(
        staging, "EducationField", leavers="attrited_employees"
    )
    return segments.sort_descending(rates, "attrition_rate_percent")


def attrition_by_role_tenure(spark: SparkSession, source: Source) -> DataFrame:
    """Return attrition rates bucketed by years in the current role."""
    staging = read_table(spark, source, STAGING)
    bucketed = staging.withColumn(
        "role_tenure_bucket", ROLE_TENURE.label("YearsInCurrentRole")
    )
    rates = segments.compute_attrition_by(
        bucketed, "role_tenure_bucket", leavers="total_exits"
    )
    return rates.orderBy("role_tenure_bucket")


def attrition_by_all_segments(
    spark: SparkSession, source: Source, attributes: Sequence[str] = SEGMENT_ATTRIBUTES
) -> DataFrame:
    """Return attrition rates for every value of each attribute, in long format."""
    return segments.compute_attrition_by_attributes(
        read_table(spark, source, STAGING), attributes
    )


def headcount_by_marital_status_and_attrition(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Count employees by marital status and attrition flag."""
    return segments.count_by_sorted_keys(
        read_table(spark, source, STAGING), "MaritalStatus", "Attrition"
    )


def headcount_by_education_and_attrition(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Count employees by education level and attrition flag."""
    return segments.count_by_sorted_keys(
        read_table(spark, source, STAGING), "Education", "Attrition"
    )


def headcount_by_stock_level_and_attrition(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Count employees by stock option level and attrition flag."""
    return segments.count_by_sorted_keys(
        read_table(spark, source, STAGING), "StockOptionLevel", "Attrition"
    )


def headcount_by_travel_and_attrition(spark: SparkSession, source: Source) -> DataFrame:
    """Count employees by business travel frequency and attrition flag."""
    return segments.count_by_sorted_keys(
        read_table(spark, source, STAGING), "BusinessTravel", "Attrition"
    )


def commute_attrition_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the correlation between commute distance and attrition."""
    staging = read_table(spark, source, STAGING)
    correlation = segments.compute_attrition_correlations(
        staging, ["DistanceFromHome"], decimals=2
    )
    return correlation.selectExpr("correlation AS corr_distance_attrition")


def attribute_attrition_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each numeric attribute's correlation with attrition, rounded to 4 decimal places."""
    attributes = [field.name for field in STAGING.fields if field.type == "int"]
    return segments.compute_attrition_correlations(
        read_table(spark, source, STAGING), attributes, 4
    )
