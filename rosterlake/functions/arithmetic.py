"""Means, rates and correlations that are deterministic regardless of partitioning.

Each is computed from exact integer sums and rounded once, half away from zero. Arguments are
column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide two integers and round to 2 decimals, returning null if the denominator is 0.

    Uses decimal division because a double can fall just below a rounding tie, as 1.005 does.
    """
    quotient = f"try_divide(CAST({numerator} AS DECIMAL(20, 0)), {denominator})"
    return expr(f"CAST(round({quotient}, 2) AS DOUBLE)")


def rounded_percent(part: str, total: str) -> Column:
    """Return `part` as a percentage of `total`, rounded to 2 decimals."""
    return rounded_ratio(f"100 * ({part})", total)


def rounded_mean(value: str) -> Column:
    """Aggregate non-null integers to their mean, rounded to 2 decimals; null if there are none."""
    return rounded_ratio(f"sum({value})", f"count({value})")


def flag_correlation(
    value: str, row_count: str, flagged_count: str, decimals: int
) -> Column:
    """Aggregate a histogram to the population correlation between an integer and a binary flag.

    Each input row represents `row_count` occurrences of `value`, `flagged_count` of them flagged.
    Null values are excluded from the covariance but included in the flag's standard deviation, so
    the result can exceed 1 when nulls are concentrated in one flag class. Returns null if
    either variable is constant. Both behaviours differ from Spark's `corr`.
    """
    decimal_value = f"CAST({value} AS DECIMAL(10, 0))"
    n_non_null, n_non_null_flagged = (
        f"sum(nvl2({value}, {count}, 0))" for count in (row_count, flagged_count)
    )
    total = f"sum({decimal_value} * {row_count})"
    scaled_cov = f"double({n_non_null} * sum({decimal_value} * {flagged_count}) - {total} * {n_non_null_flagged})"
    scaled_value_var = f"double({n_non_null} * sum({decimal_value} * {decimal_value} * {row_count}) - {total} * {total})"
    scaled_flag_var = (
        f"double(sum({flagged_count})) * sum({row_count} - {flagged_count})"
    )
    denominator = f"{n_non_null} * sqrt({scaled_value_var} * {scaled_flag_var})"
    return expr(
        f"round(try_divide({scaled_cov} * sum({row_count}), {denominator}), {decimals})"
    )
