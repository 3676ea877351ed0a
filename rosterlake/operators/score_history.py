"""Skew-tolerant lookup of the previous score, for histories of any length.

A plain `lag` window partitioned by employee processes each employee in a single task. A
placeholder ID can account for a large share of the table, so hot keys are split into blocks by
date and `perf_id` range. Each block starts with a seed row holding the last score of the previous
block, which lets `lag` run on all blocks in parallel. Duplicate facts are first collapsed into one
row with a count, so they cannot cause an oversized block.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, max_by

from rosterlake.operators.skew import explode_copies, detect_hot_keys

# Nested block keys, coarsest first. For any distribution of 64-bit IDs, a narrow block has at most
# 2^16 distinct facts and every other block has at most 2^24 child blocks.
_BLOCK_KEYS = {
    "block_date": "date_key",
    "wide_block": "shiftright(perf_id, 40)",
    "narrow_block": "shiftright(perf_id, 16)",
}


def with_previous_score(scores: DataFrame) -> DataFrame:
    """Add `previous_score` from the employee's preceding row, ordered by date and then `perf_id`.

    All rows are preserved, including duplicates, and the result is sorted by employee and date.
    The window and the sort share one range shuffle.
    """
    is_hot_key = detect_hot_keys(scores, "employee_id")
    if is_hot_key is None:
        return _lag_within_group(
            scores.repartitionByRange("employee_id"), ["employee_id"]
        )

    hot_key_df = _with_previous_in_blocks(scores.filter(is_hot_key)).selectExpr(
        "*", "date_key AS hot_date", "perf_id AS hot_id"
    )
    combined_df = _union_by_name(
        scores.filter(~is_hot_key),
        hot_key_df.withColumnRenamed("previous_score", "known"),
    )
    # Duplicates compress very well, so sizing by shuffle bytes would put too many in one partition.
    num_partitions = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_columns = ["employee_id", "hot_date", "hot_id", "run"]
    previous_score = "nvl2(hot_id, known, previous_score) AS previous_score"
    lagged_df = _lag_within_group(
        combined_df.repartitionByRange(num_partitions, *group_columns), group_columns
    )
    return lagged_df.selectExpr(*scores.columns, previous_score)


def _with_previous_in_blocks(scores: DataFrame) -> DataFrame:
    """Add `previous_score` block by block, and `run` for duplicates after a fact's first row."""
    block_exprs = {name: F.expr(expr) for name, expr in _BLOCK_KEYS.items()}
    deduplicated_df = scores.groupBy(scores.columns).agg(
        F.expr("count(*) - 1 AS copies")
    )
    seed_rows = _build_block_seed_rows(
        scores.withColumns(block_exprs), list(_BLOCK_KEYS), "perf_id"
    )
    window_spec = Window.partitionBy("employee_id", *_BLOCK_KEYS).orderBy("perf_id")
    first_occurrences = (
        _union_by_name(deduplicated_df.withColumns(block_exprs), seed_rows)
        .select(
            *scores.columns,
            lag("performance_score").over(window_spec).alias("previous_score"),
        )
        .filter("perf_id IS NOT NULL")
    )
    return _union_by_name(
        first_occurrences,
        explode_copies(deduplicated_df).selectExpr(
            "*", "performance_score AS previous_score"
        ),
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _lag_within_group(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Add `previous_score` within each group, then sort by group, date and `perf_id`."""
    window_spec = Window.partitionBy(*group_columns).orderBy("date_key", "perf_id")
    lagged_df = df.withColumn(
        "previous_score", lag("performance_score").over(window_spec)
    )
    return lagged_df.orderBy(*group_columns, "date_key", "perf_id")


def _build_block_seed_rows(
    df: DataFrame, block_keys: Sequence[str], order_column: str
) -> DataFrame:
    """Build one seed row per block, holding the last score before that block.

    Seed rows have no `order_column` value, so they sort first. They are computed with a `lag` over
    each block's last score, which is recursively split into blocks in the same way.
    """
    *outer_keys, inner_key = block_keys
    last_scores = df.groupBy("employee_id", *block_keys).agg(
        max_by("performance_score", order_column).alias("performance_score")
    )
    if outer_keys:
        last_scores = _union_by_name(
            last_scores, _build_block_seed_rows(last_scores, outer_keys, inner_key)
        )
    window_spec = Window.partitionBy("employee_id", *outer_keys).orderBy(inner_key)
    previous_score = lag("performance_score").over(window_spec)
    return last_scores.withColumn("performance_score", previous_score).filter(
        f"{inner_key} IS NOT NULL"
    )
