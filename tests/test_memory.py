"""Tests that no process loads a whole table that scales with headcount, even if it is small on disk."""

from __future__ import annotations

import re

import pytest

from rosterlake.operators import dimensions, skew
from rosterlake.plans.maintenance import arranged
from rosterlake.reports import attrition, departments, performance, quality
from rosterlake.reports.catalog import get_standard_reports
from rosterlake.schema import DIM_EMPLOYEE, PERFORMANCE_FACT, RETENTION_FACT
from rosterlake.session import overridden
from rosterlake.sources.warehouse import read_table, read_tables
from tests.helpers import TODAY, collect_multiset, get_query_plan


@pytest.fixture
def underestimated(spark):
    """Simulate tables that are too large to broadcast but that Spark estimates as small."""
    settings = {
        skew.BROADCAST_BYTES_CONF: 0,
        "spark.sql.autoBroadcastJoinThreshold": "10m",
    }
    with overridden(spark, settings):
        yield


def broadcasts_employees(plan: str) -> bool:
    return "BroadcastHashJoin [employee_id" in plan


def max_partition_rows(df) -> int:
    return max(collect_multiset(df.selectExpr("spark_partition_id()")).values())


@pytest.mark.usefixtures("underestimated")
def test_mean_scores_do_not_broadcast_employees(spark, awkward_tables, capsys):
    plan = get_query_plan(
        performance.performance_by_department_and_role(spark, awkward_tables), capsys
    )
    assert not broadcasts_employees(plan)
    assert plan.count("Exchange hashpartitioning(employee_id") == 2


@pytest.mark.usefixtures("underestimated")
def test_standard_reports_do_not_broadcast_employees(
    spark, awkward_tables, monkeypatch, capsys
):
    monkeypatch.setattr("rosterlake.operators.scores.checkpointed", lambda df: df)
    for name, report in get_standard_reports(TODAY).items():
        assert not broadcasts_employees(
            get_query_plan(report(spark, awkward_tables), capsys)
        ), name


@pytest.mark.usefixtures("underestimated")
def test_foreign_key_audit_preaggregates_and_does_not_broadcast(
    spark, awkward_tables, capsys
):
    plan = get_query_plan(quality.foreign_key_violations(spark, awkward_tables), capsys)
    assert not broadcasts_employees(plan)
    _, *joins = plan.split("SortMergeJoin [employee_id")
    assert ["partial_count" in join.partition("FileScan")[0] for join in joins] == [
        True,
        True,
    ]


@pytest.mark.usefixtures("underestimated")
def test_find_new_employees_does_not_broadcast(spark, awkward_tables, capsys):
    employees = read_table(spark, awkward_tables, DIM_EMPLOYEE)
    new_employees = dimensions.find_new_employees(
        spark.range(10).toDF("employee_id"), employees
    )
    assert not broadcasts_employees(get_query_plan(new_employees, capsys))


def test_single_partition_facts_are_sorted_into_bounded_partitions(spark):
    facts = spark.range(0, 10_000, 1, 1).selectExpr(
        "id AS perf_id", f"DATE '{TODAY}' AS date_key"
    )
    with overridden(spark, {skew.TASK_ROWS_CONF: 250}):
        assert max_partition_rows(arranged(PERFORMANCE_FACT, facts)) < 1500


@pytest.mark.usefixtures("underestimated")
def test_duplicate_count_and_lookup_join_share_one_shuffle_with_bounded_partitions(
    spark, capsys
):
    facts = spark.range(0, 10_000, 1, 1).selectExpr("id", "id % 2000 AS employee_id")
    with overridden(spark, {skew.TASK_ROWS_CONF: 1000}):
        joined = skew.lookup_join_with_counts(
            facts, spark.range(2000).toDF("employee_id"), "employee_id"
        )
    plan = get_query_plan(joined, capsys)
    assert not broadcasts_employees(plan) and plan.count("Exchange") == 2
    assert max_partition_rows(joined) < 1500


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_counts_are_exact_for_hot_null_and_unmatched_keys(spark):
    key_expr = "CASE WHEN id < 100 THEN id % 2 WHEN id < 395 THEN id END AS key"
    df = spark.range(1000).selectExpr("id % 400 AS id").selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 400, 2).selectExpr("id AS key", "id * 10 AS value")
    expected = df.join(lookup_df, "key", "left").groupBy("key", "id", "value").count()
    assert collect_multiset(
        skew.lookup_join_with_counts(df, lookup_df, "key", "left")
    ) == collect_multiset(expected.selectExpr("key", "id", "count - 1", "value"))


@pytest.mark.usefixtures("underestimated")
def test_retention_watchlist_shuffles_each_table_once(
    spark, awkward_tables, monkeypatch, capsys
):
    plans = []
    monkeypatch.setattr(
        "rosterlake.operators.scores.checkpointed",
        lambda df: plans.append(get_query_plan(df, capsys)) or df,
    )
    attrition.retention_watchlist(spark, awkward_tables)
    assert not broadcasts_employees(plans[0])
    assert plans[0].count("Exchange hashpartitioning(employee_id") == 3


@pytest.mark.usefixtures("underestimated")
def test_quarterly_trend_partition_count_scales_with_fact_rows(
    spark, awkward_tables, capsys
):
    fact_dfs = read_tables(spark, awkward_tables, PERFORMANCE_FACT, RETENTION_FACT)
    with overridden(spark, {skew.TASK_ROWS_CONF: 10}):
        plan = get_query_plan(
            departments.quarterly_department_trend(spark, awkward_tables), capsys
        )
    assert not broadcasts_employees(plan)
    fact_partitions, dim_partitions = re.findall(
        r"Exchange hashpartitioning\(employee_id#\w+, (\d+)", plan
    )
    assert fact_partitions == dim_partitions and 10 * int(fact_partitions) >= sum(
        df.count() for df in fact_dfs
    )
