"""Exit and retention metrics over time and by hiring cohort."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from rosterlake.functions.arithmetic import rounded_percent, rounded_ratio
from rosterlake.functions.workforce import IS_EXIT
from rosterlake.operators.skew import hint_sort_merge_join


def monthly_exits(events: DataFrame) -> DataFrame:
    """Count all exit rows per `month`, omitting months with none. Supports streaming input."""
    month = expr("trunc(event_date, 'month') AS month")
    return events.filter(IS_EXIT).groupBy(month).agg(expr("count(*) AS exits"))


def _trailing_window(months: int) -> str:
    """Return an OVER clause for the trailing `months` rows of `monthly_exits`.

    With at most one row per month, the input is small enough for a single partition. The frame is
    row-based, so months without exits are skipped rather than treated as 0.
    """
    return f"OVER (ORDER BY month ROWS {months - 1} PRECEDING)"


def rolling_total(months: int) -> Column:
    """Sum exits over up to `months` rows of `monthly_exits`, ending at the current row."""
    return expr(f"sum(exits) {_trailing_window(months)}")


def rolling_mean(months: int) -> Column:
    """Average exits over up to `months` rows of `monthly_exits`, ending at the current row."""
    return rounded_ratio(
        f"sum(exits) {_trailing_window(months)}",
        f"count(exits) {_trailing_window(months)}",
    )


def exit_counts_by(employees: DataFrame, events: DataFrame, *keys: str) -> DataFrame:
    """Return `total_employees` and `total_exits` per segment of the employee dimension.

    A leaver has one exit event per load they appear in, and each event counts toward both totals.
    """
    exit_counts = (
        events.filter(IS_EXIT).groupBy("employee_id").agg(expr("count(*) AS exits"))
    )
    return (
        employees.join(hint_sort_merge_join(exit_counts), "employee_id", "left")
        .groupBy(*keys)
        .agg(
            expr("sum(coalesce(exits, 1)) AS total_employees"),
            expr("sum(coalesce(exits, 0)) AS total_exits"),
        )
    )


def _years_to_first_exit(
    employees: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Return each employee's `hire_year` and calendar years to their first exit (`exit_after`).

    `exit_after` is null if there is no exit. Employees without a hire date are assigned to the
    cohort of the report year.
    """
    exit_years = (
        events.filter(IS_EXIT)
        .groupBy("employee_id")
        .agg(expr("collect_set(year(event_date)) AS exit_years"))
    )
    cohorts = employees.selectExpr(
        "employee_id", f"ifnull(year(hire_date), {as_of.year}) AS hire_year"
    )
    return cohorts.join(
        hint_sort_merge_join(exit_years), "employee_id", "left"
    ).selectExpr(
        "hire_year",
        "array_min(filter(exit_years, y -> y >= hire_year)) - hire_year AS exit_after",
    )


def first_year_retention(
    employees: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Return the hire count, same-year exit count and retention rate per `hire_year`."""
    cohorts = (
        _years_to_first_exit(employees, events, as_of)
        .groupBy("hire_year")
        .agg(
            expr("count(*) AS total_hired"),
            expr("count_if(exit_after = 0) AS exited_in_hire_year"),
        )
    )
    retention_rate = rounded_percent("total_hired - exited_in_hire_year", "total_hired")
    return cohorts.withColumn("retention_rate_percent", retention_rate)


def retention_curve(employees: DataFrame, events: DataFrame, as_of: date) -> DataFrame:
    """Return each cohort's retention for every year from its `hire_year` through `as_of`.

    Employees are aggregated by hire and exit year first, so only the counts are exploded by year.
    """
    first_exits = _years_to_first_exit(employees, events, as_of)
    cohort_counts = first_exits.groupBy("hire_year", "exit_after").count()
    year_offsets = expr(f"sequence(0, greatest({as_of.year} - hire_year, 0))")
    return (
        cohort_counts.withColumn("years_after", explode(year_offsets))
        .groupBy("hire_year", "years_after")
        .agg(
            expr("sum(count) AS total_hired"),
            expr("sum(if(exit_after <= years_after, 0, count)) AS retained"),
        )
        .withColumn(
            "retention_rate_percent", rounded_percent("retained", "total_hired")
        )
    )
