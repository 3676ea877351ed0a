"""Cluster employees into profiles by their engagement and satisfaction scores using k-means.

The five rating scales have few distinct combinations, so Spark clusters the combinations weighted
by employee count. Sums are exact integers and ties go to the lower segment, so unlike randomly
initialized k-means, the result is deterministic regardless of partitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rosterlake.schema import STAGING
from rosterlake.session import checkpointed
from rosterlake.sources.warehouse import Source, read_table

SCORE_COLUMNS = (
    "EnvironmentSatisfaction",
    "JobInvolvement",
    "JobSatisfaction",
    "RelationshipSatisfaction",
    "WorkLifeBalance",
)
_IS_COMPLETE = " AND ".join(f"{score} IS NOT NULL" for score in SCORE_COLUMNS)
_MAX_PASSES = 1000


def fit_centres(staging: DataFrame, n_segments: int) -> np.ndarray:
    """Fit up to `n_segments` cluster centres, sorted from least to most engaged."""
    score_counts = checkpointed(
        staging.filter(_IS_COMPLETE).groupBy(*SCORE_COLUMNS).count()
    )
    centres = _init_centres(score_counts, n_segments)
    if not len(centres):
        return centres
    means = [expr(f"sum({score} * count) / sum(count)") for score in SCORE_COLUMNS]
    for _ in range(_MAX_PASSES):
        cluster_means = (
            score_counts.groupBy(nearest_centre(centres)).agg(*means).collect()
        )
        new_centres = np.array(sorted(cluster_means))[:, 1:]
        if np.array_equal(new_centres, centres):
            return centres[np.argsort(centres.sum(axis=1), kind="stable")]
        centres = new_centres
    raise ArithmeticError("the engagement profiles did not converge")


def _init_centres(score_counts: DataFrame, n_segments: int) -> np.ndarray:
    """Pick the most frequent point, then repeatedly add the one with the largest weighted error."""
    point = f"array({', '.join(SCORE_COLUMNS)})"
    centres = np.empty((0, len(SCORE_COLUMNS)))
    while len(centres) < n_segments:
        error = (
            f"count * array_min({_squared_distances_sql(centres)})"
            if len(centres)
            else "count"
        )
        candidates = score_counts.filter(f"{error} > 0")
        [(next_centre,)] = candidates.selectExpr(
            f"max_by({point}, ({error}, {point}))"
        ).collect()
        if next_centre is None:
            break
        centres = np.vstack([centres, next_centre])
    return centres


def _squared_distances_sql(centres: np.ndarray) -> str:
    """Build SQL for the squared distances from the row's scores to each centre."""
    distances = (
        " + ".join(
            f"pow({score} - {value!r}D, 2)"
            for score, value in zip(SCORE_COLUMNS, centre)
        )
        for centre in centres.tolist()
    )
    return f"array({', '.join(distances)})"


def nearest_centre(centres: np.ndarray) -> Column:
    """Return the 1-based index of the row's nearest centre, or null if a score is missing."""
    distances = _squared_distances_sql(centres)
    return expr(f"int(array_position({distances}, array_min({distances})))")


def engagement_segments(
    spark: SparkSession, source: Source, segments: int = 4
) -> DataFrame:
    """Assign each employee a `segment` (1 is least engaged), or null if a score is missing."""
    staging = read_table(spark, source, STAGING)
    centres = fit_centres(staging, segments)
    segment = nearest_centre(centres) if len(centres) else lit(None).cast("int")
    return staging.select(
        expr("EmployeeNumber AS employee_id"),
        expr(f"{_IS_COMPLETE} AS complete"),
        segment.alias("segment"),
    )
