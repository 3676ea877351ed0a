"""The declared rules of `rosterlake.schema` as SQL predicates that are true for a breach."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rosterlake.schema import DIM_EMPLOYEE, PERFORMANCE_FACT, STAGING, Field

NOT_NULL = "not_null"
LENGTH = "length"
RANGE = "range"
PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"
ALL_RULES = (NOT_NULL, LENGTH, RANGE, PRIMARY_KEY, FOREIGN_KEY)


class Check(NamedTuple):
    """One rule on one column. `breach` is true where it is broken, and false or null elsewhere."""

    column: str
    rule: str
    breach: str


def value_checks(field: Field, column: str | None = None) -> list[Check]:
    """The checks on a single value of `field`, applied to it or to a `column` that feeds it.

    Length is counted in code points, and trailing spaces are free, as for SQL's varchar.
    """
    column = column or field.name
    checks = []
    if field.required:
        checks.append(Check(column, NOT_NULL, f"`{column}` IS NULL"))
    if field.max_length:
        checks.append(
            Check(column, LENGTH, f"length(rtrim(`{column}`)) > {field.max_length}")
        )
    if field.bounds:
        low, high = field.bounds
        checks.append(
            Check(column, RANGE, f"`{column}` < {low} OR `{column}` > {high}")
        )
    return checks


# Staging is laxer than the star schema. A staged row is fit if the columns it feeds accept it.
STAR_SCHEMA_CHECKS = (
    *value_checks(PERFORMANCE_FACT.field("employee_id"), STAGING.key),
    *value_checks(DIM_EMPLOYEE.field("gender"), "Gender"),
    *value_checks(DIM_EMPLOYEE.field("department"), "Department"),
    *value_checks(DIM_EMPLOYEE.field("role"), "JobRole"),
    *value_checks(PERFORMANCE_FACT.field("performance_score"), "PerformanceRating"),
)


def fails_any_check(checks: Iterable[Check]) -> Column:
    """True if the row breaks at least one of the checks, and otherwise false or null.

    As a filter on null and range checks it lets Parquet statistics skip clean files.
    """
    return expr(" OR ".join(f"({check.breach})" for check in checks))


def failed_checks(checks: Iterable[Check]) -> Column:
    """The checks that the row breaks, as an array of (`column_name`, `rule`)."""
    outcomes = ", ".join(
        f"if({breach}, named_struct('column_name', '{column}', 'rule', '{rule}'), NULL)"
        for column, rule, breach in checks
    )
    return expr(f"array_compact(array({outcomes}))")


def violation_summary(checks: Iterable[Check]) -> Column:
    """The broken checks as text, such as `Gender not_null, JobRole length`; null if none."""
    outcomes = ", ".join(
        f"if({breach}, '{column} {rule}', NULL)" for column, rule, breach in checks
    )
    return expr(f"nullif(concat_ws(', ', {outcomes}), '')")


def is_valid_record() -> Column:
    """Whether the star schema accepts an extract row."""
    return ~fails_any_check(STAR_SCHEMA_CHECKS).eqNullSafe(True)
