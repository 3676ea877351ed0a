"""Maintain each employee's latest score and score change from a stream of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterlake.operators.scores import get_last_two_scores
from rosterlake.schema import PERFORMANCE_FACT, Field, Table
from rosterlake.session import checkpointed
from rosterlake.sources.feeds import read_feed
from rosterlake.sources.warehouse import Source, Transaction, Warehouse, read_table
from rosterlake.streaming.runner import start_merging, read_matching_rows

# The state needs only two ratings per employee: an older one can never re-enter the latest two.
LATEST_SCORES = Table(
    "latest_scores",
    (
        Field("employee_id", "bigint"),
        Field(
            "last_two",
            "array<struct<date_key: date, perf_id: bigint, performance_score: int>>",
        ),
    ),
    key="employee_id",
)


def start(
    ratings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that stores each employee's two latest scores, by date and then `perf_id`."""
    scored = ratings.select(PERFORMANCE_FACT.columns).filter(
        "performance_score IS NOT NULL"
    )
    return start_merging(
        "score_changes", scored, warehouse, [LATEST_SCORES], merge_ratings, every
    )


def merge_ratings(txn: Transaction, ratings: DataFrame) -> None:
    """Upsert the employees whose two latest scores are changed by `ratings`."""
    incoming = checkpointed(get_last_two_scores(ratings))
    existing = read_matching_rows(txn, LATEST_SCORES, incoming).withColumnRenamed(
        "last_two", "before"
    )
    last_two_expr = (
        "slice(sort_array(array_union(last_two, ifnull(before, array())), false), 1, 2)"
    )
    changes = (
        incoming.join(existing, "employee_id", "left")
        .selectExpr("employee_id", "before", f"{last_two_expr} AS last_two")
        .filter("NOT (last_two <=> before)")
    )
    txn.upsert(LATEST_SCORES, changes)


def score_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's latest stored score, previous score and the change between them."""
    return (
        read_table(spark, source, LATEST_SCORES)
        .selectExpr(
            "employee_id",
            "last_two[0].date_key AS date_key",
            "last_two[0].performance_score AS performance_score",
            "get(last_two, 1).performance_score AS previous_score",
        )
        .selectExpr(
            "*", "try_subtract(performance_score, previous_score) AS score_change"
        )
    )


def stream_score_changes(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Process all available ratings in `folder` and return each employee's score and change."""
    warehouse = Warehouse(spark, target)
    ratings = read_feed(
        spark, f"{folder}/{PERFORMANCE_FACT.name}.parquet", PERFORMANCE_FACT
    )
    start(ratings, warehouse).awaitTermination()
    return score_changes(spark, warehouse.snapshot())
