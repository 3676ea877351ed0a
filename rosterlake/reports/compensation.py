"""Pay and incentive reports. Department-level metrics are in `rosterlake.reports.departments`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx

from rosterlake.operators import segments
from rosterlake.operators.periods import SKETCH_AGGREGATION_CONF
from rosterlake.schema import STAGING
from rosterlake.session import checkpointed, overridden
from rosterlake.sources.warehouse import Source, read_table

PAY_BAND_PERCENTILES = (10, 25, 50, 75, 90)


def top_paid_department_roles(
    spark: SparkSession, source: Source, top: int = 15
) -> DataFrame:
    """Return the (department, role) pairs with the highest mean monthly income."""
    staging = read_table(spark, source, STAGING).withColumnRenamed(
        "Department", "department"
    )
    group_keys = ["department", "JobRole"]
    return segments.rank_segments_by_mean(
        staging, group_keys, "MonthlyIncome", "avg_monthly_income"
    ).limit(top)


def top_hourly_rate_roles(
    spark: SparkSession, source: Source, top: int = 15
) -> DataFrame:
    """Return the roles with the highest mean hourly rate."""
    staging = read_table(spark, source, STAGING)
    return segments.rank_segments_by_mean(
        staging, ["JobRole"], "HourlyRate", "avg_hourly_rate"
    ).limit(top)


def income_by_marital_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean monthly income by marital status."""
    staging = read_table(spark, source, STAGING)
    return segments.rank_segments_by_mean(
        staging, ["MaritalStatus"], "MonthlyIncome", "avg_monthly_income"
    )


def hourly_rate_by_marital_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean hourly rate by marital status."""
    staging = read_table(spark, source, STAGING)
    return segments.rank_segments_by_mean(
        staging, ["MaritalStatus"], "HourlyRate", "avg_hourly_rate"
    )


def salary_hike_by_education_field(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean percentage of the latest salary hike by education field."""
    staging = read_table(spark, source, STAGING)
    return segments.rank_segments_by_mean(
        staging, ["EducationField"], "PercentSalaryHike", "avg_salary_hike"
    )


def stock_level_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count employees by stock option level."""
    return segments.count_by_scale(
        read_table(spark, source, STAGING), "StockOptionLevel"
    )


def pay_bands(
    spark: SparkSession, source: Source, relative_error: float = 0.001
) -> DataFrame:
    """Return approximate monthly income percentiles by role and level, robust to outliers.

    Mergeable sketches avoid sorting each group. Each percentile is an observed income whose rank
    differs from the exact rank by at most `relative_error` times the group size.
    """
    quantiles = [percentile / 100 for percentile in PAY_BAND_PERCENTILES]
    income_percentiles = percentile_approx(
        "MonthlyIncome", quantiles, round(1 / relative_error)
    )
    bands = (
        read_table(spark, source, STAGING)
        .filter("MonthlyIncome IS NOT NULL")
        .groupBy("JobRole", "JobLevel")
        .agg(expr("count(*) AS employee_count"), income_percentiles.alias("incomes"))
        .selectExpr(
            "*", *(f"incomes[{i}] AS p{p}" for i, p in enumerate(PAY_BAND_PERCENTILES))
        )
        .drop("incomes")
    )
    with overridden(spark, SKETCH_AGGREGATION_CONF):
        return checkpointed(bands)
