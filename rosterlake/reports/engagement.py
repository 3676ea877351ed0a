"""Satisfaction and working condition reports. Department-level metrics are in `.departments`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.operators import segments
from rosterlake.schema import STAGING
from rosterlake.sources.warehouse import Source, read_table


def job_satisfaction_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count employees by job satisfaction score."""
    scores = read_table(spark, source, STAGING).selectExpr(
        "JobSatisfaction AS satisfaction_score"
    )
    return segments.count_by_scale(scores, "satisfaction_score")


def environment_satisfaction_distribution(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Count employees by work environment satisfaction score."""
    return segments.count_by_scale(
        read_table(spark, source, STAGING), "EnvironmentSatisfaction"
    )


def commute_by_overtime(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean commute distance by overtime status."""
    staging = read_table(spark, source, STAGING)
    return segments.rank_segments_by_mean(
        staging, ["OverTime"], "DistanceFromHome", "avg_distance_from_home"
    )


def training_by_attrition(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean number of training courses taken last year, grouped by attrition flag."""
    staging = read_table(spark, source, STAGING)
    return segments.rank_segments_by_mean(
        staging, ["Attrition"], "TrainingTimesLastYear", "avg_training_times"
    )
