"""Counts, means and attrition rates by segment.

Each is a single aggregation with a map-side combine, so a task emits one row per segment
regardless of segment size. Grouping values are compared exactly, and null forms its own segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, expr

from rosterlake.functions.arithmetic import (
    flag_correlation,
    rounded_mean,
    rounded_percent,
)
from rosterlake.functions.workforce import IS_LEAVER

# Maps each mean on the department scorecard to its source column in the extract.
DEPARTMENT_MEANS = {
    "avg_worklife_balance": "WorkLifeBalance",
    "avg_distance_from_home": "DistanceFromHome",
    "avg_job_involvement": "JobInvolvement",
    "avg_training_times": "TrainingTimesLastYear",
    "avg_salary_hike_percent": "PercentSalaryHike",
    "avg_relationship_satisfaction": "RelationshipSatisfaction",
    "avg_years_since_promotion": "YearsSinceLastPromotion",
    "avg_total_working_years": "TotalWorkingYears",
    "avg_years_in_current_role": "YearsInCurrentRole",
    "avg_years_with_manager": "YearsWithCurrManager",
    "avg_daily_rate": "DailyRate",
    "avg_job_satisfaction": "JobSatisfaction",
    "avg_performance_rating": "PerformanceRating",
}


def sort_ascending(df: DataFrame, *columns: str) -> DataFrame:
    """Sort ascending, nulls last. All reports treat null as the greatest value."""
    return df.orderBy(*map(asc_nulls_last, columns))


def sort_descending(df: DataFrame, *columns: str) -> DataFrame:
    """Sort descending, nulls first. The other columns break ties to make top-k deterministic."""
    tiebreakers = [column for column in df.columns if column not in columns]
    return df.orderBy(
        *map(desc_nulls_first, columns), *map(asc_nulls_last, tiebreakers)
    )


def count_employees_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return `employee_count` for each combination of `keys` present in the data."""
    return df.groupBy(*keys).agg(expr("count(*) AS employee_count"))


def count_by_sorted_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return headcounts in long format, sorted by `keys`."""
    return sort_ascending(count_employees_by(df, *keys), *keys)


def count_by_scale(df: DataFrame, scale_column: str) -> DataFrame:
    """Return the headcount per value of an ordinal scale, highest value first."""
    return sort_descending(count_employees_by(df, scale_column), scale_column)


def rank_by_headcount(df: DataFrame, key: str) -> DataFrame:
    """Return the headcount per value of `key`, largest headcount first."""
    return sort_descending(count_employees_by(df, key), "employee_count")


def rank_segments_by_mean(
    df: DataFrame, keys: Sequence[str], measure: str, output_column: str
) -> DataFrame:
    """Return the mean of `measure` per segment as `output_column`, sorted descending."""
    return sort_descending(
        df.groupBy(*keys).agg(rounded_mean(measure).alias(output_column)), output_column
    )


def with_attrition_rate(
    counts: DataFrame, leavers: str = "attrition_count"
) -> DataFrame:
    """Add `attrition_rate_percent`: the `leavers` column as a percentage of `total_employees`."""
    return counts.withColumn(
        "attrition_rate_percent", rounded_percent(leavers, "total_employees")
    )


def compute_attrition_by(
    staging: DataFrame, *keys: str, leavers: str = "attrition_count"
) -> DataFrame:
    """Compute headcount, leaver count (in column `leavers`) and attrition rate per segment."""
    counts = staging.groupBy(*keys).agg(
        expr("count(*) AS total_employees"), expr(f"count_if({IS_LEAVER}) AS {leavers}")
    )
    return with_attrition_rate(counts, leavers)


def compute_attrition_by_attributes(
    staging: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute attrition per (`attribute`, `segment`) for multiple attributes in a single scan."""
    string_df = staging.selectExpr(
        "Attrition AS outcome", *(f"string({name}) AS {name}" for name in attributes)
    )
    unpivoted_df = string_df.unpivot(
        "outcome", list(attributes), "attribute", "segment"
    )
    return compute_attrition_by(
        unpivoted_df.withColumnRenamed("outcome", "Attrition"), "attribute", "segment"
    )


def compute_attrition_correlations(
    staging: DataFrame, attributes: Sequence[str], decimals: int
) -> DataFrame:
    """Compute each integer attribute's non-null count and correlation with attrition.

    A single scan counts employees per attribute and value, so the exact but slow decimal
    arithmetic runs once per distinct value rather than once per employee.
    """
    histogram = (
        staging.selectExpr(
            f"posexplode(array({', '.join(attributes)})) AS (place, value)", "Attrition"
        )
        .groupBy("place", "value")
        .agg(expr("count(*) AS employees"), expr(f"count_if({IS_LEAVER}) AS leavers"))
    )
    # Zero-count rows keep every attribute in the output even if staging is empty.
    attribute_indices = staging.sparkSession.range(len(attributes), numPartitions=1)
    zero_counts = attribute_indices.selectExpr(
        "int(id) AS place", "NULL", "0 AS employees", "0 AS leavers"
    )
    return (
        histogram.union(zero_counts)
        .groupBy(
            expr(f"elt(place + 1, {', '.join(map(repr, attributes))}) AS attribute")
        )
        .agg(
            expr("sum(nvl2(value, employees, 0)) AS known_values"),
            flag_correlation("value", "employees", "leavers", decimals).alias(
                "correlation"
            ),
        )
    )


def compute_department_measures(staging: DataFrame) -> DataFrame:
    """Compute headcount, attrition rate, stock options and `DEPARTMENT_MEANS` per `Department`."""
    return staging.groupBy("Department").agg(
        expr("count(*) AS employee_count"),
        rounded_percent(f"count_if({IS_LEAVER})", "count(*)").alias(
            "attrition_rate_percent"
        ),
        expr("sum(StockOptionLevel) AS total_stock_options"),
        *(
            rounded_mean(measure).alias(name)
            for name, measure in DEPARTMENT_MEANS.items()
        ),
    )


def rank_departments_by(staging: DataFrame, measure: str) -> DataFrame:
    """Rank departments by one measure from `compute_department_measures`, highest first.

    Spark prunes the other measures, so only two columns are scanned. If the result of
    `compute_department_measures` is cached, as it is for a report pack, no source scan is needed.
    """
    return sort_descending(
        compute_department_measures(staging).select("Department", measure), measure
    )
