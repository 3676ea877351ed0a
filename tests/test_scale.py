"""Scalability tests for query plans: pruning, shuffle counts, and hot key splitting."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lag, spark_partition_id

from rosterlake.operators import skew
from rosterlake.operators.deliveries import deduplicate_in_load_order
from rosterlake.operators.score_history import with_previous_score
from rosterlake.operators.scores import get_last_two_scores, with_rank_in_role
from rosterlake.plans.maintenance import write_star_schema
from rosterlake.reports import attrition, composition, departments, performance
from rosterlake.reports.catalog import get_standard_reports
from rosterlake.schema import EXTRACT_HISTORY, PERFORMANCE_FACT
from rosterlake.session import overridden
from rosterlake.sources.warehouse import read_table
from tests.helpers import TODAY, collect_multiset, get_query_plan, collect_rows


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.select(spark_partition_id().alias("task"))
    sizes = [size for _, size in partition_ids.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


def test_standard_reports_avoid_python_udfs_and_cartesian_joins(
    spark, awkward_tables, capsys
):
    for name, report in get_standard_reports(TODAY).items():
        plan = get_query_plan(report(spark, awkward_tables), capsys)
        assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan), name


def test_department_ranking_prunes_columns_and_uses_partial_aggregation(
    spark, sample_tables, capsys
):
    plan = get_query_plan(
        departments.daily_rate_by_department(spark, sample_tables), capsys
    )
    assert "ReadSchema: struct<DailyRate:int,Department:string>" in plan
    assert "partial_sum" in plan


def test_exit_filter_is_pushed_down(spark, sample_tables, capsys):
    assert "EqualTo(event_type,exit)" in get_query_plan(
        attrition.rolling_year_attrition(spark, sample_tables), capsys
    )


def test_top_n_query_avoids_shuffle(spark, sample_tables, capsys):
    plan = get_query_plan(composition.longest_serving(spark, sample_tables), capsys)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_performance_trend_prunes_partitions_and_shuffles_once(
    spark, awkward_tables, tmp_path, capsys
):
    write_star_schema(spark, awkward_tables, str(tmp_path))
    plan = get_query_plan(performance.performance_trend(spark, str(tmp_path)), capsys)
    assert re.search(r"PartitionFilters: \[[^\]]*date_key#\d+ >= 2025-02-28", plan)
    assert plan.count("Exchange") == 1


@pytest.mark.usefixtures("as_if_large")
def test_score_aggregation_and_join_share_one_shuffle(spark, sample_tables, capsys):
    plan = get_query_plan(performance.top_departments(spark, sample_tables), capsys)
    assert plan.count("Exchange hashpartitioning(employee_id") == 2
    assert "Broadcast" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_risk_scores_shuffle_each_table_once_without_checkpointing(
    spark, sample_tables, capsys
):
    plan = get_query_plan(attrition.attrition_risk_scores(spark, sample_tables), capsys)
    assert plan.count("Exchange hashpartitioning") == 3 and "ExistingRDD" not in plan


def test_quarterly_trend_shuffles_facts_once(spark, sample_tables, capsys):
    plan = get_query_plan(
        departments.quarterly_department_trend(spark, sample_tables), capsys
    )
    assert plan.count("Exchange hashpartitioning(employee_id") == 1


def test_last_two_scores_apply_window_limit_before_single_shuffle(
    spark, sample_tables, capsys
):
    plan = get_query_plan(
        get_last_two_scores(read_table(spark, sample_tables, PERFORMANCE_FACT)), capsys
    )
    _, pre_shuffle_plan = plan.split("Exchange")
    assert re.search("WindowGroupLimit .*, 2, Partial", pre_shuffle_plan)


def test_hot_key_with_many_duplicates_is_reduced_without_skew(spark, as_if_large):
    scores = (
        spark.range(0, 30_000, 1, 8)
        .selectExpr("least(id, 20000) AS perf_id")
        .selectExpr(
            "perf_id",
            "least(perf_id, 10000) AS employee_id",
            "DATE '2025-08-01' AS date_key",
            "int(perf_id % 5) AS performance_score",
        )
    )
    reduced = skew.reduce_hot_keys(scores, "employee_id")
    assert reduced.count() == 20_001 and max_partition_share(reduced) < 0.2
    [(_, last_two)] = get_last_two_scores(scores).where("employee_id = 10000").collect()
    assert [score.perf_id for score in last_two] == [20_000, 19_999]


def test_deduplication_and_sort_share_one_shuffle(spark, sample_tables, capsys):
    records = deduplicate_in_load_order(
        read_table(spark, sample_tables, EXTRACT_HISTORY)
    )
    assert get_query_plan(records, capsys).count("Exchange") == 1


def test_hot_key_detection_does_not_shuffle_on_key(spark, monkeypatch, capsys):
    skewed_df = spark.range(0, 600_000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN -id END AS k"
    )
    plans = []
    original_collect = type(skewed_df).collect
    monkeypatch.setattr(
        type(skewed_df),
        "collect",
        lambda df: plans.append(get_query_plan(df, capsys)) or original_collect(df),
    )
    is_hot_key = skew.detect_hot_keys(skewed_df, "k")
    assert re.findall(r"hashpartitioning\((\w+)", "".join(plans)) == ["item", "part"]
    assert collect_multiset(skewed_df.where(is_hot_key).distinct()) == Counter(
        [(7,), (None,)]
    )


def test_broadcast_size_check_includes_string_bytes(spark):
    with overridden(spark, {skew.BROADCAST_BYTES_CONF: 1000}):
        assert skew.fits_broadcast(
            spark.range(10).selectExpr("struct('x' AS label) AS key")
        )
        assert not skew.fits_broadcast(
            spark.range(10).selectExpr("struct(repeat('x', 100) AS label) AS key")
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_matches_regular_join_when_hot_keys_exceed_limit(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    key_expr = "CASE WHEN id < 1500 THEN id % 4 WHEN id < 2900 THEN id END AS key"
    df = spark.range(3000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "id * 10 AS value")
    assert collect_multiset(
        skew.lookup_join(df, lookup_df, "key", how)
    ) == collect_multiset(df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(0, 30_000, 1, 10).selectExpr("if(id % 10 < 7, 0, id) AS key")
    assert (
        max_partition_share(
            skew.lookup_join(df, spark.range(30_000).toDF("key"), "key")
        )
        < 0.15
    )


@pytest.mark.usefixtures("as_if_large")
def test_ranking_single_role_is_distributed_across_partitions(spark):
    df = spark.range(30_000, numPartitions=10)
    scores = df.selectExpr("'Rep' AS role", "int(id % 3) AS performance_score")
    ranked = with_rank_in_role(scores)
    assert collect_multiset(ranked) == Counter(
        {("Rep", 2 - n, 1 + 10_000 * n): 10_000 for n in range(3)}
    )
    assert max_partition_share(ranked) < 0.15


@pytest.mark.parametrize(
    ("rows", "perf_id", "tasks"),
    [(1_200_000, "if(id < 400000, 500001, id)", 16), (1_800_000, "id % 30 * 2", 8)],
    ids=["one pile", "thirty neighbouring piles"],
)
def test_previous_score_matches_lag_without_skew_for_hot_key_with_duplicates(
    spark, rows, perf_id, tasks
):
    scores = (
        spark.range(0, rows, 1, 8)
        .selectExpr(f"{perf_id} AS perf_id")
        .selectExpr(
            "perf_id",
            "if(perf_id < 800000, 1, 2 + perf_id % 50000) AS employee_id",
            "date_add(DATE '2025-08-01', int(perf_id % 2)) AS date_key",
            "nullif(pmod(hash(perf_id), 6), 0) AS performance_score",
        )
    )
    window = Window.partitionBy("employee_id").orderBy("date_key", "perf_id")
    expected = scores.withColumn(
        "previous_score", lag("performance_score").over(window)
    )
    checksum_exprs = [
        "count(*)",
        "sum(hash(perf_id, employee_id, date_key, performance_score, 0, previous_score))",
    ]
    with overridden(spark, {"spark.sql.shuffle.partitions": tasks}):
        result = with_previous_score(scores)
        assert collect_rows(result.selectExpr(*checksum_exprs)) == collect_rows(
            expected.selectExpr(*checksum_exprs)
        )
        assert max_partition_share(result) < 0.2


@pytest.mark.parametrize("hot_key_rows", [20, 1_000_000])
def test_performance_trend_is_sorted_by_employee_and_date(
    spark, awkward_tables, hot_key_rows
):
    with overridden(
        spark,
        {skew.HOT_KEY_ROWS_CONF: hot_key_rows, "spark.sql.adaptive.enabled": "false"},
    ):
        sort_keys = [
            row[:2]
            for row in collect_rows(
                performance.performance_trend(spark, awkward_tables, date(2022, 1, 1))
            )
        ]
    assert sort_keys == sorted(sort_keys)
