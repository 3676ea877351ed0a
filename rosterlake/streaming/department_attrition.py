"""Maintain headcount and attrition per department from extracts, accounting for transfers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from rosterlake.functions.workforce import IS_LEAVER
from rosterlake.operators.segments import with_attrition_rate
from rosterlake.schema import EXTRACT_HISTORY, Field, Table
from rosterlake.session import checkpointed, run_concurrently
from rosterlake.sources.feeds import read_feed
from rosterlake.sources.warehouse import Transaction, Warehouse
from rosterlake.streaming.runner import start_merging, read_matching_rows

# Records are ordered by date and then id, so the maximum is the employee's current record.
_RECORD = (
    "struct<extract_date: date, record_id: bigint, Department: string, leaver: int>"
)
CURRENT_RECORDS = Table(
    "current_records",
    (Field("employee_id", "bigint"), Field("record", _RECORD)),
    key="employee_id",
)
DEPARTMENT_ATTRITION = Table(
    "department_attrition",
    (
        Field("Department", "string"),
        Field("total_employees", "bigint"),
        Field("attrition_count", "bigint"),
        Field("attrition_rate_percent", "double"),
    ),
)


def start(
    extracts: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each employee's latest record and the department totals."""
    records = extracts.filter("EmployeeNumber IS NOT NULL").selectExpr(
        "EmployeeNumber AS employee_id",
        f"struct(extract_date, record_id, Department, int({IS_LEAVER}) AS leaver) AS record",
    )
    tables = [CURRENT_RECORDS, DEPARTMENT_ATTRITION]
    return start_merging(
        "department_attrition", records, warehouse, tables, _merge_records, every
    )


def _merge_records(txn: Transaction, records: DataFrame) -> None:
    """Upsert newer records, add them to the totals and retract the records they supersede."""
    incoming = checkpointed(
        records.groupBy("employee_id").agg(expr("max(record) AS record"))
    )
    existing = read_matching_rows(txn, CURRENT_RECORDS, incoming).withColumnRenamed(
        "record", "before"
    )
    changes = checkpointed(
        incoming.join(existing, "employee_id", "left").filter(
            "before IS NULL OR record > before"
        )
    )
    added = changes.selectExpr("record.Department", "1", "record.leaver")
    superseded = changes.filter("before IS NOT NULL")
    retracted = superseded.selectExpr("before.Department", "-1", "-before.leaver")
    totals = (
        txn.read(DEPARTMENT_ATTRITION)
        .select("Department", "total_employees", "attrition_count")
        .union(added)
        .union(retracted)
        .groupBy("Department")
        .agg(
            expr("sum(total_employees) AS total_employees"),
            expr("sum(attrition_count) AS attrition_count"),
        )
        .filter("total_employees > 0")
    )
    run_concurrently(
        txn.spark,
        [
            partial(txn.upsert, CURRENT_RECORDS, changes),
            partial(txn.replace, DEPARTMENT_ATTRITION, with_attrition_rate(totals)),
        ],
    )


def stream_department_attrition(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Process all available extracts in `folder` and return the department attrition table."""
    warehouse = Warehouse(spark, target)
    extracts = read_feed(
        spark, f"{folder}/{EXTRACT_HISTORY.name}.parquet", EXTRACT_HISTORY
    )
    start(extracts, warehouse).awaitTermination()
    return warehouse.read(DEPARTMENT_ATTRITION)
