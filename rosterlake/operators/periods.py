"""Department metrics per calendar period, computed over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, hll_sketch_agg

from rosterlake.functions.arithmetic import rounded_percent, rounded_ratio
from rosterlake.functions.workforce import IS_EXIT
from rosterlake.operators.skew import (
    broadcast_if_small,
    lookup_join,
    estimate_task_count,
    reduce_hot_keys,
)
from rosterlake.session import checkpointed, overridden

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_SKETCH_BITS = 14
# By default a task falls back to sort-based aggregation at 128 groups. At the threshold below,
# the sketches use 64 MB.
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 4096
}


def _aggregate_by_quarter(facts: DataFrame) -> DataFrame:
    """Aggregate by employee and quarter, keeping column names so output can be re-aggregated."""
    aggregations = {
        "score_sum": F.sum,
        "known_scores": F.sum,
        "on_record": F.max,
        "first_exit": F.min,
    }
    return facts.groupBy("employee_id", "year", "quarter").agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )


def compute_quarterly_metrics(
    scores: DataFrame, events: DataFrame, employees: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute mean score, employees on record and new leavers per year, quarter and department.

    Facts without a match in both dimensions are excluded. A leaver counts as new in the quarter of
    their first matched exit. Hot keys are pre-aggregated map-side. The quarterly aggregation, the
    first-exit window and the join then share one shuffle by employee. Its partition count scales
    with the input to keep partition size stable.
    """
    score_facts = scores.selectExpr(
        "employee_id",
        "date_key",
        "bigint(performance_score) AS score_sum",
        "bigint(performance_score IS NOT NULL) AS known_scores",
    )
    event_facts = events.selectExpr(
        "employee_id",
        "event_date AS date_key",
        "true AS on_record",
        f"if({IS_EXIT}, event_date, NULL) AS first_exit",
    )
    # Safe to broadcast: the calendar has one row per day regardless of headcount.
    quarters = broadcast(calendar.select("date_key", "year", "quarter"))
    departments = broadcast_if_small(employees.select("employee_id", "department"))
    facts = score_facts.unionByName(event_facts, allowMissingColumns=True)
    facts_with_quarter = facts.join(quarters, "date_key").drop("date_key")
    pre_aggregated = reduce_hot_keys(
        facts_with_quarter, "employee_id", _aggregate_by_quarter
    )
    per_employee = _aggregate_by_quarter(
        pre_aggregated.repartition(estimate_task_count(facts), "employee_id")
    ).withColumn(
        "newly_left",
        expr("first_exit = min(first_exit) OVER (PARTITION BY employee_id)"),
    )
    return (
        per_employee.join(departments, "employee_id")
        .groupBy("year", "quarter", "department")
        .agg(
            rounded_ratio("sum(score_sum)", "sum(known_scores)").alias(
                "avg_performance_score"
            ),
            expr("count_if(on_record) AS employees_on_record"),
            expr("count_if(newly_left) AS new_leavers"),
        )
        .withColumn(
            "attrition_rate_percent",
            rounded_percent("new_leavers", "employees_on_record"),
        )
    )


def monthly_rating_sketches(scores: DataFrame, employees: DataFrame) -> DataFrame:
    """Return `score_rows` and a HyperLogLog `sketch` of rated employees by department and month."""
    sketch = hll_sketch_agg("employee_id", _SKETCH_BITS).alias("sketch")
    sketches = (
        lookup_join(
            scores, employees.select("employee_id", "department"), "employee_id"
        )
        .groupBy("department", expr("trunc(date_key, 'month') AS month"))
        .agg(expr("count(*) AS score_rows"), sketch)
    )
    with overridden(scores.sparkSession, SKETCH_AGGREGATION_CONF):
        return checkpointed(sketches)


def estimate_rated_employees(sketches: DataFrame) -> DataFrame:
    """Return `approx_employees` per department and month, plus department totals (null `month`).

    The totals merge the monthly sketches, which avoids a second scan of the facts.
    """
    grouping_sets = [["department", "month"], ["department"]]
    return sketches.groupingSets(grouping_sets, "department", "month").agg(
        expr("sum(score_rows) AS score_rows"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_employees"),
    )
