"""Build a copy of the star schema that satisfies every declared rule. No row is modified or lost.

A row that violates a rule moves to its table's quarantine with the first applicable reason:
repeated_key, not_null, length, range, or foreign_key if its employee is not in the repaired
dimension. A date missing from the calendar does not invalidate a fact; the date is added instead.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnull, lit, when

from rosterlake.functions import rules
from rosterlake.operators import dimensions
from rosterlake.operators.skew import lookup_join_with_counts, explode_copies
from rosterlake.plans.maintenance import arranged
from rosterlake.plans.steps import require_sound
from rosterlake.schema import (
    DIM_EMPLOYEE,
    DIM_TIME,
    PERFORMANCE_FACT,
    RETENTION_FACT,
    STAR_SCHEMA,
    Field,
    Table,
)
from rosterlake.session import overridden, materialize_to_parquet, run_concurrently
from rosterlake.sources.warehouse import (
    Snapshot,
    Source,
    Transaction,
    Warehouse,
    resolve_snapshot,
)

_FACT_TABLES = (PERFORMANCE_FACT, RETENTION_FACT)
ADDED_DAYS = Table("added_days", DIM_TIME.fields)
# Keep partitions small: keys take about 20x their compressed size in a hash aggregation.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table definition for `table`, with an added `reason` column."""
    fields = (*table.fields, Field("reason", "string"))
    return Table(f"quarantined_{table.name}", fields, lineage=table.lineage)


def _first_rule_violation(table: Table) -> Column:
    """Return a column with the first rule type that a row's values violate, or null if none."""
    checks = [check for field in table.fields for check in rules.value_checks(field)]
    checks.sort(key=lambda check: rules.ALL_RULES.index(check.rule))
    return coalesce(*(when(expr(check.breach), check.rule) for check in checks))


def _repair_employees(txn: Transaction, employees: DataFrame) -> None:
    checked_df = employees.withColumn("reason", _first_rule_violation(DIM_EMPLOYEE))
    txn.replace(DIM_EMPLOYEE, checked_df.filter("reason IS NULL"))
    txn.replace(
        get_quarantine_table(DIM_EMPLOYEE), checked_df.filter("reason IS NOT NULL")
    )


def _repair_facts(txn: Transaction, table: Table, facts: DataFrame) -> None:
    employees = txn.read(DIM_EMPLOYEE).selectExpr("employee_id", "true AS known")
    reason = coalesce(
        _first_rule_violation(table), when(isnull("known"), rules.FOREIGN_KEY)
    )
    counts_df = lookup_join_with_counts(facts, employees, "employee_id", "left")
    checked_df = materialize_to_parquet(
        counts_df.select(*facts.columns, reason.alias("reason"), "copies"), "repair"
    )
    duplicates_df = (
        explode_copies(checked_df).drop("run").withColumn("reason", lit("repeated_key"))
    )
    invalid_df = checked_df.filter("reason IS NOT NULL").drop("copies")
    txn.replace(table, arranged(table, checked_df.filter("reason IS NULL")))
    txn.replace(get_quarantine_table(table), invalid_df.unionByName(duplicates_df))


def _repair_calendar(txn: Transaction, calendar: DataFrame) -> None:
    fact_dates = [
        txn.read(table).selectExpr(f"{table.partition_by} AS date_key")
        for table in _FACT_TABLES
    ]
    required_dates = reduce(DataFrame.union, fact_dates).distinct()
    txn.replace(
        ADDED_DAYS,
        dimensions.build_calendar_rows(
            required_dates.join(calendar, "date_key", "left_anti")
        ),
    )
    txn.replace(DIM_TIME, calendar.union(txn.read(ADDED_DAYS)))


def repair(warehouse: Warehouse, source: Snapshot) -> None:
    """Repair the star schema of `source` and commit it atomically once it passes the audit."""
    source_dfs = {
        table: source.read(warehouse.spark, table.with_lineage())
        for table in STAR_SCHEMA
    }
    with overridden(
        warehouse.spark, _SMALL_PARTITION_SETTINGS
    ), warehouse.transaction() as txn:
        _repair_employees(txn, source_dfs[DIM_EMPLOYEE])
        run_concurrently(
            txn.spark,
            [partial(_repair_facts, txn, t, source_dfs[t]) for t in _FACT_TABLES],
        )
        _repair_calendar(txn, source_dfs[DIM_TIME])
        audits = [
            partial(require_sound, txn, table, txn.read(table)) for table in STAR_SCHEMA
        ]
        run_concurrently(txn.spark, audits)


def count_repair_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return `row_count` per `table_name` and `outcome` (kept, added, or a quarantine reason)."""
    read = partial(warehouse.snapshot().read, warehouse.spark)
    retained_dfs = {table: read(table) for table in STAR_SCHEMA}
    retained_dfs[DIM_TIME] = retained_dfs[DIM_TIME].join(
        read(ADDED_DAYS), "date_key", "left_anti"
    )
    outcome_sources = [
        *((table, df, "'kept'") for table, df in retained_dfs.items()),
        *(
            (table, read(get_quarantine_table(table)), "reason")
            for table in (DIM_EMPLOYEE, *_FACT_TABLES)
        ),
        (DIM_TIME, read(ADDED_DAYS), "'added'"),
    ]
    outcomes = (
        df.selectExpr(f"'{table.name}' AS table_name", f"{outcome_sql} AS outcome")
        for table, df, outcome_sql in outcome_sources
    )
    grouped_outcomes = reduce(DataFrame.union, outcomes).groupBy(
        "table_name", "outcome"
    )
    return grouped_outcomes.agg(expr("count(*) AS row_count"))


def repair_warehouse(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Repair the star schema of `source` into a new warehouse, and count the outcomes."""
    warehouse = Warehouse(spark, target)
    warehouse.require_empty()
    repair(warehouse, resolve_snapshot(spark, source))
    return count_repair_outcomes(warehouse)
