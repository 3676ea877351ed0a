"""Compare pay by department and gender with the pay predicted by role and level alone.

Expected income is a role effect plus a level effect, fitted by least squares. Given the level
effects, the optimal effect for a role is its mean residual income, so only the level effects (one
per job level) are solved for, using the conjugate gradient method. All per-role and per-level
state stays in Spark; each iteration collects three scalars to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from rosterlake.operators.skew import fits_broadcast
from rosterlake.schema import STAGING
from rosterlake.session import checkpointed
from rosterlake.sources.warehouse import Source, read_table

# Money is fixed-point, so sums are order-independent and do not lose precision to outliers.
# The product of the two types just fits Spark's maximum decimal precision.
_MONEY_TYPE = "DECIMAL(24, 12)"
_HEADCOUNT_TYPE = "DECIMAL(13, 0)"
# The fit has converged when no level's mean residual exceeds this in magnitude.
_TOLERANCE = 1e-9

_JoinHint = Callable[[DataFrame], DataFrame]


def expected_pay_by(staging: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `employee_count` and the unrounded mean actual and expected income by `keys`."""
    # Wrap role and level in structs to make the join keys null-safe.
    cells = checkpointed(
        staging.filter("MonthlyIncome IS NOT NULL")
        .groupBy(
            *keys, expr("struct(JobRole) AS role"), expr("struct(JobLevel) AS level")
        )
        .agg(
            expr(f"CAST(count(*) AS {_HEADCOUNT_TYPE}) AS employees"),
            expr("sum(MonthlyIncome) AS income"),
        )
    )
    # Roles and levels never outnumber cells, so one broadcast size check covers every iteration.
    join_hint = broadcast if fits_broadcast(cells) else lambda df: df
    with_effects = cells.join(join_hint(_fit_level_effects(cells, join_hint)), "level")
    return (
        _with_role_mean(with_effects, "income - employees * amount", join_hint)
        .withColumn("expected", expr("employees * (amount + role_mean)"))
        .groupBy(*keys)
        .agg(
            expr("bigint(sum(employees)) AS employee_count"),
            expr("double(sum(income)) / sum(employees) AS avg_monthly_income"),
            expr("double(sum(expected)) / sum(employees) AS avg_expected_income"),
        )
    )


def _with_role_mean(
    cells: DataFrame, total_sql: str, join_hint: _JoinHint
) -> DataFrame:
    """Add `role_mean`: the sum of `total_sql` over the role's cells, divided by its headcount."""
    mean = expr(
        f"CAST(sum({total_sql}) / sum(employees) AS {_MONEY_TYPE}) AS role_mean"
    )
    return cells.join(join_hint(cells.groupBy("role").agg(mean)), "role")


def _residual_by_level(
    cells: DataFrame, total_sql: str, join_hint: _JoinHint, *extra_keys: str
) -> DataFrame:
    """Compute each level's mean residual (`excess`) of `total_sql` after subtracting role means."""
    excess = f"CAST(sum({total_sql} - employees * role_mean) / sum(employees) AS {_MONEY_TYPE}) AS excess"
    levels = _with_role_mean(cells, total_sql, join_hint).groupBy("level", *extra_keys)
    return levels.agg(expr(excess), expr("double(sum(employees)) AS size"))


def _add_scaled_sql(base: str, factor: float, step: str) -> str:
    """Build SQL for `base + factor * step`, rounding `factor` to 12 digits for an exact product."""
    rounded = round(float(f"{factor:.12g}"), 12)
    return (
        f"CAST({base} + CAST({rounded!r}BD * {step} AS {_MONEY_TYPE}) AS {_MONEY_TYPE})"
    )


def _fit_level_effects(cells: DataFrame, join_hint: _JoinHint) -> DataFrame:
    """Solve for the least-squares effect (`amount`) of each `level`, controlling for role.

    Uses the Chronopoulos-Gear conjugate gradient variant, which computes both dot products of an
    iteration in one aggregation. `effect` is the system matrix applied to the search `direction`.
    """
    state_cols = ("amount", "direction", "effect")
    levels = checkpointed(_residual_by_level(cells, "income", join_hint)).selectExpr(
        "level",
        "excess AS residual",
        *(f"CAST(0 AS {_MONEY_TYPE}) AS {name}" for name in state_cols),
    )
    prev_error = alpha = float("inf")
    # In exact arithmetic this would converge in fewer iterations than there are levels.
    for _ in range(10 * levels.count() + 1):
        with_state = cells.join(join_hint(levels), "level")
        levels = checkpointed(
            _residual_by_level(
                with_state, "employees * residual", join_hint, "residual", *state_cols
            )
        )
        [(max_residual, error, curvature)] = levels.selectExpr(
            "ifnull(max(abs(residual)), 0)",
            "sum(size * residual * residual)",
            "sum(size * residual * excess)",
        ).collect()
        if max_residual <= _TOLERANCE:
            return levels.select("level", "amount")
        beta = error / prev_error
        alpha = error / (curvature - beta * error / alpha)
        prev_error = error
        direction = _add_scaled_sql("residual", beta, "direction")
        effect = _add_scaled_sql("excess", beta, "effect")
        levels = levels.selectExpr(
            "level",
            f"{direction} AS direction",
            f"{effect} AS effect",
            f"{_add_scaled_sql('amount', alpha, direction)} AS amount",
            f"{_add_scaled_sql('residual', -alpha, effect)} AS residual",
        )
    raise ArithmeticError("the amounts of the job levels did not converge")


def adjusted_pay_equity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean actual and expected monthly income per department and gender."""
    return expected_pay_by(read_table(spark, source, STAGING), ["Department", "Gender"])
