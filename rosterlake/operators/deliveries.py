"""Record deduplication and load validation for the feed of dated extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rosterlake.functions.rules import (
    STAR_SCHEMA_CHECKS,
    PRIMARY_KEY,
    Check,
    violation_summary,
)
from rosterlake.operators.skew import reduce_hot_keys
from rosterlake.schema import EXTRACT_HISTORY, STAGING, Field, Table

# Columns used by the star schema. No other columns need to be read or shuffled.
LOADED_COLUMNS = (
    "record_id",
    "load_id",
    "extract_date",
    "EmployeeNumber",
    "Gender",
    "Department",
    "JobRole",
    "PerformanceRating",
    "Attrition",
    "YearsAtCompany",
)

# Quarantine table for jobs that validate and reject records individually.
REJECTED_RECORDS = Table(
    "rejected_records",
    (*map(EXTRACT_HISTORY.field, LOADED_COLUMNS), Field("reason", "string")),
    key="record_id",
)


def deduplicate_records(extracts: DataFrame) -> DataFrame:
    """Drop duplicate records. Rows sharing a `record_id` are identical and combine map-side."""
    return extracts.select(*LOADED_COLUMNS).distinct()


def deduplicate_in_load_order(extracts: DataFrame) -> DataFrame:
    """Deduplicate records and sort by `load_id` and `record_id`, using a single range shuffle."""
    sort_columns = ("load_id", "record_id")
    records = reduce_hot_keys(extracts.select(*LOADED_COLUMNS), "record_id")
    return (
        records.repartitionByRange(*sort_columns)
        .distinct()
        .sortWithinPartitions(*sort_columns)
    )


def validate_loads(records: DataFrame) -> DataFrame:
    """Validate deduplicated records and return (`load_id`, `status`, `reason`, `records`) per load.

    A load is rejected if it has any invalid record or duplicate employee; `reason` lists every
    violated rule. Grouping by load and employee first distributes a large load across tasks.
    """
    checks_by_flag = {
        f"breach_{i}": check for i, check in enumerate(STAR_SCHEMA_CHECKS)
    }
    per_employee = records.groupBy("load_id", STAGING.key).agg(
        expr("count(*) AS listed"),
        *(
            expr(f"any({check.breach}) AS {flag}")
            for flag, check in checks_by_flag.items()
        ),
    )
    load_checks = [
        Check(
            STAGING.key, PRIMARY_KEY, f"any(listed > 1 AND {STAGING.key} IS NOT NULL)"
        ),
        *(
            check._replace(breach=f"any({flag})")
            for flag, check in checks_by_flag.items()
        ),
    ]
    return (
        per_employee.groupBy("load_id")
        .agg(
            violation_summary(load_checks).alias("reason"),
            expr("sum(listed) AS records"),
        )
        .selectExpr(
            "load_id",
            "nvl2(reason, 'refused', 'loaded') AS status",
            "reason",
            "records",
        )
    )
