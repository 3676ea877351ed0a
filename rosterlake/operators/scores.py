"""Means, ranks and latest values of performance scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    dense_rank,
    desc,
    expr,
    struct,
)

from rosterlake.functions.arithmetic import rounded_ratio
from rosterlake.operators.skew import lookup_join, hint_sort_merge_join, reduce_hot_keys
from rosterlake.session import checkpointed


def filter_scored_on_date(scores: DataFrame, score_date: date) -> DataFrame:
    """Return the facts on `score_date` that have a non-null score."""
    return scores.filter(
        f"date_key = DATE '{score_date}' AND performance_score IS NOT NULL"
    )


def filter_since_months_before(
    scores: DataFrame, reference_date: date, months: int
) -> DataFrame:
    """Return the facts dated on or after `reference_date` minus `months` months.

    If that day does not exist in the resulting month, the cutoff is clamped to the month's end.
    """
    return scores.filter(f"date_key >= add_months(DATE '{reference_date}', {-months})")


def aggregate_scores_by_employee(scores: DataFrame) -> DataFrame:
    """Return `score_rows`, `known_scores` (the non-null count) and `score_sum` per employee."""
    return scores.groupBy("employee_id").agg(
        expr("count(*) AS score_rows"),
        expr("count(performance_score) AS known_scores"),
        expr("sum(performance_score) AS score_sum"),
    )


def average_score_by(scores: DataFrame, employees: DataFrame, *keys: str) -> DataFrame:
    """Return `avg_performance_score` and the rated `employee_count` per segment of `employees`.

    Facts are aggregated by employee before the join, which removes hot keys. Since `employees` is
    unique on `employee_id`, it also allows a plain count instead of a distinct count.
    """
    return (
        aggregate_scores_by_employee(scores)
        .join(hint_sort_merge_join(employees), "employee_id")
        .groupBy(*keys)
        .agg(
            rounded_ratio("sum(score_sum)", "sum(known_scores)").alias(
                "avg_performance_score"
            ),
            expr("count(*) AS employee_count"),
        )
    )


def with_rank_in_role(scores: DataFrame) -> DataFrame:
    """Add `role_performance_rank`: 1 plus the number of higher-scoring rows in the same `role`.

    A rank window would sort all rows of a role in one task. Ranks depend only on the row count per
    score, so they are computed from those counts and joined back.
    """
    scores = checkpointed(scores)
    join_key = expr("struct(role, performance_score) AS standing")
    window_spec = Window.partitionBy("role").orderBy(desc("performance_score"))
    cumulative_count = F.sum("count").over(window_spec)
    ranks = (
        scores.groupBy("role", "performance_score")
        .count()
        .select(
            join_key,
            (cumulative_count - col("count") + 1).alias("role_performance_rank"),
        )
    )
    return lookup_join(
        scores.select("*", join_key), checkpointed(ranks), "standing"
    ).drop("standing")


def get_score_changes_on_date(scores: DataFrame, score_date: date) -> DataFrame:
    """Return the score and change since the prior rating for each employee rated on `score_date`.

    If an employee has multiple scores on a date, the one with the highest `perf_id` is used.
    """
    is_on_date = f"date_key = DATE '{score_date}'"
    current_score = f"max_by(performance_score, perf_id) FILTER (WHERE {is_on_date})"
    previous_score = f"max_by(performance_score, (date_key, perf_id)) FILTER (WHERE NOT {is_on_date})"
    return (
        scores.filter(
            f"date_key <= DATE '{score_date}' AND performance_score IS NOT NULL"
        )
        .groupBy("employee_id")
        .agg(expr(f"{current_score} AS current"), expr(f"{previous_score} AS earlier"))
        .filter("current IS NOT NULL")
        .selectExpr(
            "employee_id",
            "current AS performance_score",
            "try_subtract(current, earlier) AS score_change",
        )
    )


def get_last_two_scores(scores: DataFrame) -> DataFrame:
    """Return each employee's two latest distinct facts as the array `last_two`, latest first.

    The ranking and aggregation share one shuffle by employee. Spark also pushes the rank limit
    below the shuffle, so each task emits only its two latest facts per employee. Duplicates tie on
    rank and pass that limit, so hot keys are deduplicated first.
    """
    window_spec = Window.partitionBy("employee_id").orderBy(
        desc("date_key"), desc("perf_id")
    )
    score_struct = struct("date_key", "perf_id", "performance_score")
    return (
        reduce_hot_keys(scores, "employee_id")
        .withColumn("age", dense_rank().over(window_spec))
        .filter("age <= 2")
        .groupBy("employee_id")
        .agg(
            array_distinct(array(F.max(score_struct), F.min(score_struct))).alias(
                "last_two"
            )
        )
    )
