"""Weights for the attrition risk factors, fitted to the data instead of set by hand."""

from __future__ import annotations

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rosterlake.functions.workforce import (
    IS_LEAVER,
    LOW_SCORE_THRESHOLD,
    SHORT_TENURE_THRESHOLD,
)
from rosterlake.schema import STAGING
from rosterlake.session import checkpointed
from rosterlake.sources.warehouse import Source, read_table

TERMS = {
    "intercept": "1",
    "low_rating": f"if(PerformanceRating < {LOW_SCORE_THRESHOLD}, 1, 0)",
    "short_tenure": f"if(YearsAtCompany < {SHORT_TENURE_THRESHOLD}, 1, 0)",
    "overtime": "if(OverTime = 'Yes', 1, 0)",
    "distance": "DistanceFromHome",
}

_MAX_PASSES = 200
# Stop after the first step whose predicted relative loss reduction is below this value.
_CONVERGENCE_TOLERANCE = 1e-13


class _Objective(NamedTuple):
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_weights(staging: DataFrame, penalty: float = 1.0) -> dict[str, float]:
    """Fit a logistic regression of attrition on `TERMS` for employees with a known commute.

    Minimizes the summed log loss plus `penalty` times half the sum of all squared weights.
    Staging is scanned once to count employees per distinct feature combination. Newton's method
    then needs only a few aggregations over those counts to reach full precision.
    """
    counts = checkpointed(
        staging.filter("DistanceFromHome IS NOT NULL")
        .selectExpr(
            *(f"double({term}) AS {name}" for name, term in TERMS.items()), "Attrition"
        )
        .groupBy(*TERMS)
        .agg(
            expr(f"count_if({IS_LEAVER}) AS leavers"),
            expr(f"count_if(NOT {IS_LEAVER}) AS stayers"),
        )
    )
    weights, step_size = np.zeros(len(TERMS)), 1.0
    current = _evaluate_objective(counts, weights, penalty)
    for _ in range(_MAX_PASSES):
        step = np.linalg.solve(current.curvature, current.gradient)
        tolerance = _CONVERGENCE_TOLERANCE * current.loss
        if current.gradient @ step <= tolerance:
            return dict(zip(TERMS, (weights - step).tolist()))
        candidate = _evaluate_objective(counts, weights - step_size * step, penalty)
        if candidate.loss <= current.loss + tolerance:
            weights = weights - step_size * step
            current = candidate
            step_size = 1.0
        else:
            step_size /= 2
    raise ArithmeticError(f"the risk weights did not converge in {_MAX_PASSES} passes")


def _softplus(value: str) -> str:
    """Build overflow-safe SQL for ln(1 + e^value)."""
    return f"(greatest({value}, 0) + log1p(exp(-abs({value}))))"


def _evaluate_objective(
    counts: DataFrame, weights: np.ndarray, penalty: float
) -> _Objective:
    """Compute the L2-regularized loss, gradient and Hessian at `weights` in one pass."""
    log_odds = " + ".join(
        f"{weight!r}D * {name}" for name, weight in zip(TERMS, weights.tolist())
    )
    gradient_sql = ", ".join(f"sum(error * {name})" for name in TERMS)
    hessian_sql = ", ".join(
        f"sum(spread * {a} * {b})" for a, b in combinations_with_replacement(TERMS, 2)
    )
    [(loss, gradient, upper_triangle)] = (
        counts.selectExpr("*", f"{log_odds} AS z")
        .selectExpr(
            "*",
            f"stayers * {_softplus('z')} + leavers * {_softplus('-z')} AS loss",
            "stayers / (1 + exp(-z)) - leavers / (1 + exp(z)) AS error",
            "(stayers + leavers) / (2 + 2 * cosh(z)) AS spread",
        )
        .selectExpr("sum(loss)", f"array({gradient_sql})", f"array({hessian_sql})")
        .collect()
    )
    hessian = np.zeros((len(TERMS), len(TERMS)))
    if loss is None:
        loss, gradient, upper_triangle = 0.0, 0.0, 0.0
    rows, columns = np.triu_indices(len(TERMS))
    hessian[rows, columns] = hessian[columns, rows] = upper_triangle
    return _Objective(
        loss + penalty * (weights @ weights) / 2,
        np.asarray(gradient) + penalty * weights,
        hessian + penalty * np.eye(len(TERMS)),
    )


def fit_risk_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fitted `weight` of each `term`, in log odds of leaving."""
    weights = fit_weights(read_table(spark, source, STAGING))
    rows = ", ".join(f"('{term}', {weight!r}D)" for term, weight in weights.items())
    return spark.sql(f"VALUES {rows} AS t(term, weight)")
