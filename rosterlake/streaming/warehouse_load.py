"""Incrementally load the star schema from a stream of extract records.

A stream cannot tell when a load is complete, so invalid records are rejected individually, whereas
a replay rejects the entire load that contains them.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, shiftright
from pyspark.sql.streaming import StreamingQuery

from rosterlake.functions.rules import is_valid_record
from rosterlake.operators import audits, deliveries, dimensions, facts
from rosterlake.operators.deliveries import REJECTED_RECORDS
from rosterlake.operators.skew import broadcast_if_small
from rosterlake.plans import maintenance, steps
from rosterlake.schema import (
    DIM_EMPLOYEE,
    EXTRACT_HISTORY,
    PERFORMANCE_FACT,
    RETENTION_FACT,
    STAR_SCHEMA,
)
from rosterlake.session import checkpointed, run_concurrently
from rosterlake.sources.feeds import read_feed
from rosterlake.sources.warehouse import Transaction, Warehouse
from rosterlake.streaming.runner import start_merging, read_matching_rows

# Target number of blocks to split a batch's id range into; each yields one range predicate.
_ID_BLOCKS = 32


def start(
    extracts: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that loads each record exactly once, even if it is duplicated or late."""
    records = extracts.select(*deliveries.LOADED_COLUMNS)
    tables = [*STAR_SCHEMA, REJECTED_RECORDS]
    return start_merging(
        "warehouse_load", records, warehouse, tables, _load_records, every
    )


def _load_records(txn: Transaction, extracts: DataFrame) -> None:
    records = _filter_new_records(
        txn, checkpointed(deliveries.deduplicate_records(extracts))
    )
    valid_records = records.filter(is_valid_record())
    [(valid_count, total_count)] = records.agg(
        count_if(is_valid_record()), count("*")
    ).collect()
    writes = []
    if valid_count:
        writes += [
            partial(_merge_employees, txn, valid_records),
            partial(steps.extend_calendar, txn, valid_records),
            partial(
                steps.append_facts,
                txn,
                PERFORMANCE_FACT,
                facts.with_position(valid_records),
            ),
            partial(
                steps.append_facts,
                txn,
                RETENTION_FACT,
                facts.with_position(valid_records),
            ),
        ]
    if total_count > valid_count:
        writes.append(
            partial(txn.append, REJECTED_RECORDS, audits.find_invalid_rows(records))
        )
    run_concurrently(txn.spark, writes)
    for table in (PERFORMANCE_FACT, RETENTION_FACT, REJECTED_RECORDS):
        maintenance.compact_small_folders(txn, table)


def _filter_new_records(txn: Transaction, records: DataFrame) -> DataFrame:
    if txn.is_new(PERFORMANCE_FACT) and txn.is_new(REJECTED_RECORDS):
        return records
    return checkpointed(
        records.join(find_stored_ids(txn, records), "record_id", "left_anti")
    )


def find_stored_ids(txn: Transaction, records: DataFrame) -> DataFrame:
    """Return the ids of the checkpointed `records` already stored as scores or rejected records.

    Deduplication uses the stored tables, so there is no separate state to expire or drift out of
    sync. Duplicates are identical, so the scan is pruned to the batch's date partitions, where
    Parquet statistics skip data outside the batch's id ranges.
    """
    dates = [day for day, in records.select("extract_date").distinct().collect()]
    scores = txn.read(PERFORMANCE_FACT.with_lineage()).select("record_id", "date_key")
    return (
        txn.read(REJECTED_RECORDS)
        .select("record_id", "extract_date")
        .union(scores)
        .filter(col("extract_date").isin(dates) & _build_id_range_filter(records))
        .select("record_id")
        .join(broadcast_if_small(records.select("record_id")), "record_id", "left_semi")
    )


def _build_id_range_filter(records: DataFrame) -> Column:
    """Build a predicate from a few ranges that cover the ids in `records` and skip large gaps."""
    id_bounds = F.min("record_id"), F.max("record_id")
    [(min_id, max_id)] = records.agg(*id_bounds).collect()
    block_bits = (((max_id or 0) - (min_id or 0)) // _ID_BLOCKS).bit_length()
    blocks = (
        records.groupBy(shiftright("record_id", block_bits)).agg(*id_bounds).collect()
    )
    range_filters = (col("record_id").between(low, high) for _, low, high in blocks)
    return reduce(or_, range_filters, lit(False))


def _merge_employees(txn: Transaction, records: DataFrame) -> None:
    incoming = checkpointed(dimensions.get_first_versions(records, order="record_id"))
    existing = read_matching_rows(txn, DIM_EMPLOYEE.with_lineage(), incoming)
    txn.upsert(
        DIM_EMPLOYEE,
        dimensions.get_employee_upserts(incoming, existing, order="record_id"),
    )


def stream_warehouse_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Process all available extracts in `folder` and return the fact counts per employee."""
    warehouse = Warehouse(spark, target)
    extracts = read_feed(
        spark, f"{folder}/{EXTRACT_HISTORY.name}.parquet", EXTRACT_HISTORY
    )
    start(extracts, warehouse).awaitTermination()
    return steps.count_facts_per_employee(spark, warehouse.snapshot())
