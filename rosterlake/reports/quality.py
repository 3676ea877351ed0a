"""Data quality reports for warehouse tables and pending extracts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions import rules
from rosterlake.operators import audits, csv_extracts, deliveries, dimensions
from rosterlake.schema import (
    CSV_LINES,
    DIM_EMPLOYEE,
    EXTRACT_HISTORY,
    PERFORMANCE_FACT,
    RETENTION_FACT,
    STAGING,
    STAR_SCHEMA,
    WAREHOUSE_TABLES,
    Table,
)
from rosterlake.sources.warehouse import Source, read_table, read_tables


def missing_hire_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row counting employees in the dimension with no hire date."""
    return audits.count_missing_hire_dates(read_table(spark, source, DIM_EMPLOYEE))


def missing_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row counting employees in the dimension with a null or empty gender."""
    return audits.count_missing_gender(read_table(spark, source, DIM_EMPLOYEE))


def invalid_departments(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and empty departments in the dimension separately; return no rows if none."""
    return audits.count_invalid_departments(read_table(spark, source, DIM_EMPLOYEE))


def rule_violations(
    spark: SparkSession,
    source: Source,
    rule_types: Collection[str] = rules.ALL_RULES,
    tables: Collection[Table] = WAREHOUSE_TABLES,
) -> DataFrame:
    """Count the rows that violate each declared rule. Audits the full warehouse by default."""
    return audits.audit(
        dict(zip(tables, read_tables(spark, source, *tables))), rule_types
    )


def null_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in each required column."""
    return rule_violations(spark, source, [rules.NOT_NULL], STAR_SCHEMA).drop("rule")


def primary_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows with a null or duplicate value per primary key, including first occurrences."""
    return rule_violations(spark, source, [rules.PRIMARY_KEY]).drop("rule")


def foreign_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphaned facts per foreign key (employee or date missing from its dimension)."""
    return rule_violations(spark, source, [rules.FOREIGN_KEY], STAR_SCHEMA).drop("rule")


def score_range_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row counting stored scores outside the range 1 to 5."""
    return rule_violations(spark, source, [rules.RANGE], [PERFORMANCE_FACT]).drop(
        "rule"
    )


def length_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values that exceed the declared maximum length of each string column."""
    tables_with_strings = [STAGING, DIM_EMPLOYEE, RETENTION_FACT]
    return rule_violations(spark, source, [rules.LENGTH], tables_with_strings).drop(
        "rule"
    )


def unfit_staging_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return invalid staging values and the violated rules. The next load rejects their rows."""
    return audits.find_invalid_values(read_table(spark, source, STAGING))


def invalid_csv_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return CSV lines that block their file from loading, with errors for the sender to fix."""
    return csv_extracts.find_invalid_lines(read_table(spark, source, CSV_LINES))


def rejected_csv_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return each CSV file ingestion would reject, with its main error and invalid line count."""
    return csv_extracts.find_rejected_files(read_table(spark, source, CSV_LINES))


def rejected_loads(spark: SparkSession, source: Source) -> DataFrame:
    """Return each delivered load a replay would reject, with its violated rules and row count."""
    records = deliveries.deduplicate_records(read_table(spark, source, EXTRACT_HISTORY))
    return (
        deliveries.validate_loads(records).filter("status = 'refused'").drop("status")
    )


def dimension_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return employees who are new, missing or changed in staging relative to the dimension.

    The dimension keeps each employee's first version, so this drift explains discrepancies between
    reports on the two tables.
    """
    return dimensions.find_profile_drift(
        *read_tables(spark, source, STAGING, DIM_EMPLOYEE)
    )
