"""Data quality checks for declared constraints and for missing values that they allow."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit

from rosterlake.functions import rules
from rosterlake.operators.skew import hint_sort_merge_join
from rosterlake.schema import Field, Table

_BLOCK_BITS = 4


def audit(
    tables: Mapping[Table, DataFrame],
    rule_types: Collection[str] = rules.ALL_RULES,
    parents: Mapping[Table, DataFrame] | None = None,
) -> DataFrame:
    """Count the rows in `tables` that violate each declared rule of the given `rule_types`.

    Returns (`table_name`, `column_name`, `rule`, `violations`) for every audited rule, including
    those with no violations. Foreign keys are looked up in `parents`, which defaults to `tables`.
    """
    violation_dfs, audited_rules = [], []
    for table, df in tables.items():
        checks = [
            c
            for field in table.fields
            for c in rules.value_checks(field)
            if c.rule in rule_types
        ]
        if checks:
            invalid_df = _explode_violations(df, checks)
            violation_dfs.append(
                invalid_df.selectExpr(f"'{table.name}'", "column_name", "rule", "1")
            )
            audited_rules += [
                (table.name, check.column, check.rule) for check in checks
            ]
        for column, rule, counts in _count_key_violations(
            table, df, rule_types, parents or tables
        ):
            violation_dfs.append(
                counts.selectExpr(
                    f"'{table.name}'", f"'{column}'", f"'{rule}'", "count"
                )
            )
            audited_rules.append((table.name, column, rule))

    values_clause = f"VALUES {', '.join(map(repr, audited_rules))} AS rules(table_name, column_name, rule)"
    zero_counts = violation_dfs[0].sparkSession.sql(
        f"SELECT *, 0L AS violations FROM {values_clause}"
    )
    return (
        reduce(DataFrame.union, violation_dfs, zero_counts)
        .groupBy("table_name", "column_name", "rule")
        .agg(expr("sum(violations) AS violations"))
    )


def _explode_violations(df: DataFrame, checks: Sequence[rules.Check]) -> DataFrame:
    """Return each row once per failed check, with that check's `column_name` and `rule`."""
    return df.filter(rules.fails_any_check(checks)).select(
        "*", inline(rules.failed_checks(checks))
    )


def _count_key_violations(
    table: Table,
    df: DataFrame,
    rule_types: Collection[str],
    parents: Mapping[Table, DataFrame],
) -> Iterator[tuple[str, str, DataFrame]]:
    """Yield (column, rule, partial violation counts) for each audited key of `table`."""
    if rules.PRIMARY_KEY in rule_types and table.key:
        yield table.key, rules.PRIMARY_KEY, _count_null_or_duplicate_keys(
            df, table.field(table.key)
        )
    for field in table.fields:
        if rules.FOREIGN_KEY in rule_types and field.parent:
            parent_keys = parents[field.parent].selectExpr(
                f"{field.parent.key} AS {field.name}"
            )
            yield field.name, rules.FOREIGN_KEY, _count_orphan_keys(
                df, parent_keys, field.name
            )


def _count_null_or_duplicate_keys(df: DataFrame, key: Field) -> DataFrame:
    """Return the `count` of rows with a null or duplicate key per block of consecutive keys.

    Grouping by a nearly unique key would shuffle every row. IDs are mostly sequential, so grouping
    by block, with one counter per key, shuffles far less data and still gives exact counts.
    """
    numeric_key = f"unix_date({key.name})" if key.type == "date" else key.name
    counters = {
        f"key_{n}": f"count(if(slot = {n}, 1, NULL))" for n in range(2**_BLOCK_BITS)
    }
    duplicate_count = " + ".join(f"if({name} > 1, {name}, 0)" for name in counters)
    return (
        df.selectExpr(
            f"shiftright({numeric_key}, {_BLOCK_BITS}) AS block",
            f"{numeric_key} & {2**_BLOCK_BITS - 1} AS slot",
        )
        .groupBy("block")
        .agg(
            expr("count(*) AS size"),
            *(expr(f"{c} AS {name}") for name, c in counters.items()),
        )
        .selectExpr(f"if(block IS NULL, size, {duplicate_count}) AS count")
    )


def _count_orphan_keys(df: DataFrame, parent_keys: DataFrame, key: str) -> DataFrame:
    """Count the rows for each value of `key` that is missing from `parent_keys`.

    Aggregating before the join reduces a hot key to one row. A left outer join is used because
    Spark would push an anti-join below the aggregation.
    """
    key_counts = df.filter(f"{key} IS NOT NULL").groupBy(key).count()
    flagged_parents = parent_keys.withColumn("known", lit(True))
    return (
        key_counts.join(hint_sort_merge_join(flagged_parents), key, "left")
        .filter("known IS NULL")
        .drop("known")
    )


def find_invalid_rows(extract: DataFrame) -> DataFrame:
    """Return extract rows that fail star schema validation, with the violated rules in `reason`."""
    reason = rules.violation_summary(rules.STAR_SCHEMA_CHECKS)
    return extract.filter(~rules.is_valid_record()).withColumn("reason", reason)


def find_invalid_values(staging: DataFrame) -> DataFrame:
    """Return (`employee_id`, `column_name`, `rule`) for each star schema violation in staging."""
    violations = _explode_violations(staging, rules.STAR_SCHEMA_CHECKS)
    return violations.selectExpr("EmployeeNumber AS employee_id", "column_name", "rule")


def count_missing_hire_dates(employees: DataFrame) -> DataFrame:
    return employees.filter("hire_date IS NULL").selectExpr(
        "count(*) AS missing_hire_dates"
    )


def count_missing_gender(employees: DataFrame) -> DataFrame:
    return _filter_null_or_empty(employees, "gender").selectExpr(
        "count(*) AS missing_gender"
    )


def count_invalid_departments(employees: DataFrame) -> DataFrame:
    return _filter_null_or_empty(employees, "department").groupBy("department").count()


def _filter_null_or_empty(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is null or empty. Whitespace-only values do not count as empty."""
    return df.filter(f"{column} IS NULL OR {column} = ''")
