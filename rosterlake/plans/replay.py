"""Replay the full history of dated extracts into the star schema, applying each load exactly once.

Each range of loads is processed as one batch, so the number of Spark jobs does not grow with the
number of loads. The result matches applying them sequentially: the first version of an employee
is kept, and later loads get higher fact ids.

A ledger of applied and rejected loads is committed atomically with their rows. An interrupted run
can be restarted safely: it skips the loads in the ledger and never reads partial writes.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx

from rosterlake.functions.workforce import IS_EXIT
from rosterlake.operators import deliveries, dimensions, facts
from rosterlake.operators.skew import lookup_join
from rosterlake.plans import steps
from rosterlake.schema import (
    DIM_EMPLOYEE,
    EXTRACT_HISTORY,
    PERFORMANCE_FACT,
    RETENTION_FACT,
    STAR_SCHEMA,
    Field,
    Table,
)
from rosterlake.session import checkpointed, run_concurrently
from rosterlake.sources.warehouse import (
    Source,
    Transaction,
    Warehouse,
    read_table,
    read_tables,
)

LOAD_LEDGER = Table(
    "load_ledger",
    (
        Field("load_id", "bigint"),
        Field("status", "string"),
        Field("reason", "string"),
        Field("records", "bigint"),
    ),
    key="load_id",
)


def replay(warehouse: Warehouse, extracts: DataFrame, commits: int = 1) -> None:
    """Apply the loads in `extracts` that are not yet in the ledger, in `load_id` order.

    Loads are split about evenly across up to `commits` transactions, limiting the work lost to a
    failure. A load must be complete when it is first replayed. A late-arriving load with a lower
    id still counts as the earlier one in the dimension, but its facts get new ids.

    Raises `LoadRejectedError` for a warehouse loaded by a stream, whose records are in no ledger.
    """
    if deliveries.REJECTED_RECORDS.name in warehouse.snapshot().parts:
        raise steps.LoadRejectedError(
            f"{warehouse.root} is loaded by a stream; send the records to that"
        )
    warehouse.create([*STAR_SCHEMA, LOAD_LEDGER])
    if not warehouse.snapshot().is_new(LOAD_LEDGER):
        processed_loads = warehouse.read(LOAD_LEDGER).select("load_id")
        extracts = lookup_join(extracts, processed_loads, "load_id", "left_anti")
    for range_filter in _split_load_ranges(extracts, commits):
        with warehouse.transaction() as txn:
            _apply_loads(txn, extracts.filter(range_filter))


def _split_load_ranges(extracts: DataFrame, max_ranges: int) -> list[Column]:
    """Return filters for up to `max_ranges` consecutive load ranges; empty if there is no load."""
    if extracts.isEmpty():
        return []
    if max_ranges == 1:
        return [lit(True)]
    quantiles = [i / max_ranges for i in range(1, max_ranges)]
    load_ids = extracts.select("load_id").distinct()
    [(split_points, max_load_id)] = load_ids.agg(
        percentile_approx("load_id", quantiles), F.max("load_id")
    ).collect()
    upper_bounds = [
        *sorted({point for point in split_points if point < max_load_id}),
        max_load_id,
    ]
    remaining_filters = [
        col("load_id").between(low + 1, high) for low, high in pairwise(upper_bounds)
    ]
    return [col("load_id") <= upper_bounds[0], *remaining_filters]


def _apply_loads(txn: Transaction, extracts: DataFrame) -> None:
    ordered_records = deliveries.deduplicate_in_load_order(extracts)
    records = checkpointed(facts.with_position(ordered_records))
    ledger_entries = txn.append(LOAD_LEDGER, deliveries.validate_loads(records))
    rejected_loads = ledger_entries.filter("status = 'refused'").select("load_id")
    accepted_records = lookup_join(records, rejected_loads, "load_id", "left_anti")
    run_concurrently(
        txn.spark,
        [
            partial(_merge_employees, txn, accepted_records),
            partial(steps.extend_calendar, txn, accepted_records),
            partial(steps.append_facts, txn, PERFORMANCE_FACT, accepted_records),
            partial(steps.append_facts, txn, RETENTION_FACT, accepted_records),
        ],
    )


def _merge_employees(txn: Transaction, records: DataFrame) -> None:
    incoming_employees = dimensions.get_first_versions(records, order="load_id")
    existing_employees = txn.read(DIM_EMPLOYEE.with_lineage())
    txn.upsert(
        DIM_EMPLOYEE,
        dimensions.get_employee_upserts(
            incoming_employees, existing_employees, order="load_id"
        ),
    )


def load_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ledger entry with its counts of stored employees, scores, events and exits."""
    ledger, employees, scores, events = read_tables(
        spark,
        source,
        LOAD_LEDGER,
        DIM_EMPLOYEE.with_lineage(),
        PERFORMANCE_FACT.with_lineage(),
        RETENTION_FACT.with_lineage(),
    )
    per_load_counts = [
        employees.groupBy("load_id").agg(expr("count(*) AS new_employees")),
        scores.groupBy("load_id").agg(expr("count(*) AS score_rows")),
        events.groupBy("load_id").agg(
            expr("count(*) AS event_rows"), expr(f"count_if({IS_EXIT}) AS exit_events")
        ),
    ]
    summary = ledger.drop("reason")
    for counts_df in per_load_counts:
        summary = summary.join(counts_df, "load_id", "left")
    return summary.fillna(
        0, ["new_employees", "score_rows", "event_rows", "exit_events"]
    )


def replay_extract_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the extract history of `source` and return the stored fact counts per employee."""
    warehouse = Warehouse(spark, target)
    replay(warehouse, read_table(spark, source, EXTRACT_HISTORY))
    return steps.count_facts_per_employee(spark, warehouse.snapshot())
