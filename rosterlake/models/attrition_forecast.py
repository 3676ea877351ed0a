"""Predict each employee's attrition probability from their attributes with logistic regression.

Unlike the risk score, the model never uses an employee's outcome as a feature.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, expr, lit

from rosterlake.functions.workforce import IS_LEAVER
from rosterlake.operators.segments import compute_attrition_by_attributes
from rosterlake.operators.skew import lookup_join
from rosterlake.schema import STAGING, Field, Table
from rosterlake.session import checkpointed, run_concurrently
from rosterlake.sources.warehouse import Source, Warehouse, read_table

logger = logging.getLogger(__name__)

# Every fifth employee number is held out for evaluation. All employees are still scored.
IS_HELD_OUT = "(EmployeeNumber % 5 = 0)"

_NUMERIC_COLUMNS = [field.name for field in STAGING.fields if field.type == "int"]
_CATEGORICAL_COLUMNS = [
    f.name for f in STAGING.fields if f.type == "string" and f.name != "Attrition"
]
_CATEGORY_PRIOR_ROWS = 300
_PROBABILITY_DECIMALS = 6

LEAVE_PROBABILITIES = Table(
    "leave_probabilities",
    (
        Field("employee_id", "bigint"),
        Field("held_out", "boolean"),
        Field("is_leaver", "boolean"),
        Field("leave_probability", "double"),
    ),
    key="employee_id",
)
MODEL_QUALITY = Table(
    "attrition_model_quality",
    (
        Field("held_out_employees", "bigint"),
        Field("held_out_leavers", "bigint"),
        Field("area_under_roc", "double"),
        Field("brier_score", "double"),
    ),
)


def _log_scale(column: str) -> str:
    return f"sign({column}) * ln(1 + abs(double({column})))"


def _compute_training_means(training: DataFrame) -> tuple[float | None, list[float]]:
    """Return the attrition rate (None if empty) and the mean of each log-scaled numeric column."""
    means = ", ".join(
        f"ifnull(round(avg({_log_scale(name)}), 3), 0)" for name in _NUMERIC_COLUMNS
    )
    return training.selectExpr(f"avg(int({IS_LEAVER}))", f"array({means})").first()


def _count_by_category(training: DataFrame) -> DataFrame:
    """Count `employees` and `leavers` for each value (`label`) of each categorical `attribute`."""
    counts = compute_attrition_by_attributes(training, _CATEGORICAL_COLUMNS).drop(
        "attrition_rate_percent"
    )
    return checkpointed(counts.toDF("attribute", "label", "employees", "leavers"))


def _with_target_encoding(
    df: DataFrame, category_counts: DataFrame, base_rate: float
) -> DataFrame:
    """Add `<column>_excess`: the category's attrition above `base_rate`, shrunk towards 0 if rare."""
    excess = (
        f"(leavers - {base_rate!r}D * employees) / (employees + {_CATEGORY_PRIOR_ROWS})"
    )
    for name in _CATEGORICAL_COLUMNS:
        column_counts = category_counts.filter(f"attribute = '{name}'")
        lookup = column_counts.selectExpr(
            f"label AS {name}", f"{excess} AS {name}_excess"
        )
        df = lookup_join(df, lookup, name, "left")
    return df


def _build_feature_vector(means: list[float]) -> Column:
    """Build the model's feature vector.

    Numeric columns are log-scaled to dampen outliers such as annual pay in a monthly field. Nulls
    are mean-imputed and flagged with a missing indicator. Categorical columns are target-encoded as
    excess attrition, with 0 for null or unseen categories.
    """
    scaled = [
        f"ifnull({_log_scale(name)} - {mean}D, 0)"
        for name, mean in zip(_NUMERIC_COLUMNS, means)
    ]
    # The lambda makes Spark generate several small methods for the vector. A single fused method
    # is too large for the JVM's JIT compiler and runs five times slower.
    missing = expr(
        f"transform(array({', '.join(_NUMERIC_COLUMNS)}), number -> double(number IS NULL))"
    )
    encoded = [f"ifnull({name}_excess, 0)" for name in _CATEGORICAL_COLUMNS]
    return array_to_vector(concat(array(*map(expr, [*scaled, *encoded])), missing))


def predict_leave_probabilities(
    staging: DataFrame, regularization: float = 0.02
) -> DataFrame:
    """Train on the rows that are not held out, and score every row.

    Returns `employee_id`, `held_out`, `is_leaver` and `leave_probability`.
    """
    training = staging.filter(f"NOT {IS_HELD_OUT}")
    (base_rate, means), category_counts = run_concurrently(
        staging.sparkSession,
        [
            partial(_compute_training_means, training),
            partial(_count_by_category, training),
        ],
    )
    if base_rate in (None, 0.0, 1.0):
        # The training set is empty or has a single class, so predict a constant.
        scored = staging
        probability = lit(0.5 if base_rate is None else base_rate)
    else:
        features_df = _with_target_encoding(
            staging, category_counts, base_rate
        ).withColumns(
            {
                "features": _build_feature_vector(means),
                "label": expr(f"double({IS_LEAVER})"),
            }
        )
        examples = features_df.filter(f"NOT {IS_HELD_OUT}").select("features", "label")
        scored = (
            LogisticRegression(regParam=regularization, tol=1e-4)
            .fit(examples)
            .transform(features_df)
        )
        probability = F.round(
            vector_to_array(col("probability"))[1], _PROBABILITY_DECIMALS
        )
    return scored.select(
        expr("EmployeeNumber AS employee_id"),
        expr(f"{IS_HELD_OUT} AS held_out"),
        expr(f"{IS_LEAVER} AS is_leaver"),
        probability.alias("leave_probability"),
    )


def evaluate_held_out(predictions: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: employee count, leaver count, ROC AUC and Brier score.

    The AUC counts ties as half and is null unless both classes are present. Its window runs over
    distinct probabilities, which rounding limits to about a million rows.
    """
    stayers_below = "sum(stayers) OVER (ORDER BY chance) - stayers / 2"
    squared_error = "leavers * pow(1 - chance, 2) + stayers * pow(chance, 2)"
    return (
        predictions.filter("held_out")
        .groupBy(F.round("leave_probability", _PROBABILITY_DECIMALS).alias("chance"))
        .agg(
            expr("count_if(is_leaver) AS leavers"),
            expr("count_if(NOT is_leaver) AS stayers"),
        )
        .selectExpr("*", f"leavers * ({stayers_below}) AS ordered_pairs")
        .selectExpr(
            "ifnull(sum(leavers + stayers), 0) AS held_out_employees",
            "ifnull(sum(leavers), 0) AS held_out_leavers",
            "try_divide(sum(ordered_pairs), double(sum(leavers)) * sum(stayers)) AS area_under_roc",
            f"sum({squared_error}) / sum(leavers + stayers) AS brier_score",
        )
    )


def publish_forecast(
    spark: SparkSession, source: Source, target: str | None = None
) -> Warehouse:
    """Fit the model once and write `LEAVE_PROBABILITIES` and `MODEL_QUALITY` in one transaction."""
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as txn:
        txn.replace(
            LEAVE_PROBABILITIES,
            predict_leave_probabilities(read_table(spark, source, STAGING)),
        )
        txn.replace(MODEL_QUALITY, evaluate_held_out(txn.read(LEAVE_PROBABILITIES)))
    logger.info("attrition model: %s", warehouse.read(MODEL_QUALITY).first().asDict())
    return warehouse


def predict_attrition(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the forecast and its metrics, and return each staged employee's leave probability."""
    return publish_forecast(spark, source, target).read(LEAVE_PROBABILITIES)


def attrition_model_quality(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the forecast and return the attrition model's holdout metrics."""
    return publish_forecast(spark, source, target).read(MODEL_QUALITY)
