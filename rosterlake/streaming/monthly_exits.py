"""Maintain monthly exit counts and their rolling sum and mean from retention events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterlake.operators import exits
from rosterlake.schema import RETENTION_FACT, Field, Table
from rosterlake.session import overridden
from rosterlake.sources.feeds import read_feed
from rosterlake.sources.warehouse import Transaction, Warehouse
from rosterlake.streaming.runner import start_merging

MONTHLY_EXITS = Table(
    "monthly_exits",
    (
        Field("month", "date"),
        Field("exits", "bigint"),
        Field("rolling_12_month_attrition", "bigint"),
        Field("rolling_3m_avg_exits", "double"),
    ),
    key="month",
)

# Events are partially aggregated before the shuffle and the state is one row per month. A state
# store for each of a large cluster's shuffle partitions would only add files to every micro-batch.
_STATE_PARTITIONS = 4


def start(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count exits per month in Spark's state store, overwriting the table after each micro-batch.

    A late-arriving exit changes its own month and the rolling metrics of the following months.
    """
    monthly_counts = exits.monthly_exits(events)
    with overridden(
        events.sparkSession, {"spark.sql.shuffle.partitions": _STATE_PARTITIONS}
    ):
        return start_merging(
            "monthly_exits",
            monthly_counts,
            warehouse,
            [MONTHLY_EXITS],
            _store,
            every,
            "complete",
        )


def _store(txn: Transaction, monthly_counts: DataFrame) -> None:
    rolling_metrics = {
        "rolling_12_month_attrition": exits.rolling_total(12),
        "rolling_3m_avg_exits": exits.rolling_mean(3),
    }
    txn.replace(MONTHLY_EXITS, monthly_counts.withColumns(rolling_metrics))


def stream_monthly_exits(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Process all available retention events in `folder` and return the monthly exits table."""
    warehouse = Warehouse(spark, target)
    events = read_feed(spark, f"{folder}/{RETENTION_FACT.name}.parquet", RETENTION_FACT)
    start(events, warehouse).awaitTermination()
    return warehouse.read(MONTHLY_EXITS)
