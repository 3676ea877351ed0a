"""Shared streaming helpers for checkpoints, triggers and lookups of existing rows."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterlake.operators.skew import broadcast_if_small
from rosterlake.schema import Table
from rosterlake.sources.warehouse import Transaction, Warehouse


def start_merging(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    tables: Collection[Table],
    merge_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that merges each micro-batch into `tables` in its own transaction.

    With a `trigger_interval`, such as "5 minutes", the query runs until stopped; otherwise it ends
    after processing all available data. The checkpoint is stored under the warehouse root, so a
    restart needs only that path.
    """
    warehouse.create(tables)

    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        with warehouse.transaction() as txn:
            merge_batch(txn, batch)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .foreachBatch(apply_batch)
        .trigger(**trigger)
        .start()
    )


def read_matching_rows(
    txn: Transaction, table: Table, incoming: DataFrame
) -> DataFrame:
    """Return the existing rows whose key appears in `incoming`, which must be checkpointed.

    The keys of a small batch are broadcast to avoid shuffling a large table.
    """
    if txn.is_new(table):
        return txn.read(table)
    return txn.read(table, keys=broadcast_if_small(incoming.select(table.key)))
