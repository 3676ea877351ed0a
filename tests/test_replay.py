from __future__ import annotations

from datetime import date

import pytest

from rosterlake.plans.replay import (
    LOAD_LEDGER,
    load_summary,
    replay,
    replay_extract_history,
)
from rosterlake.plans.steps import count_facts_per_employee
from rosterlake.reports.quality import rule_violations
from rosterlake.schema import (
    DIM_EMPLOYEE,
    DIM_TIME,
    EXTRACT_HISTORY,
    PERFORMANCE_FACT,
    RETENTION_FACT,
    STAR_SCHEMA,
)
from rosterlake.sources.warehouse import Warehouse, read_table
from tests.helpers import (
    TODAY,
    Stopped,
    FailOnWriteWarehouse,
    collect_multiset,
    delivered,
    get_expected_multiset,
    make_dataframe,
    collect_rows,
)


@pytest.fixture(scope="module")
def extracts(spark, awkward_tables):
    return read_table(spark, awkward_tables, EXTRACT_HISTORY)


@pytest.fixture(scope="module")
def uninterrupted(spark, extracts, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("replayed")))
    replay(warehouse, extracts)
    return warehouse


def collect_warehouse_rows(warehouse: Warehouse) -> dict:
    """Return each table's rows, including lineage columns and excluding fact IDs."""
    return {
        table.name: collect_multiset(
            warehouse.read(table.with_lineage()).drop("perf_id", "event_id")
        )
        for table in (*STAR_SCHEMA, LOAD_LEDGER)
    }


def assert_ids_follow_load_order(warehouse: Warehouse) -> None:
    for table in (PERFORMANCE_FACT, RETENTION_FACT):
        fact_ids, load_ids = zip(
            *sorted(
                collect_rows(
                    warehouse.read(table.with_lineage()).select(table.key, "load_id")
                )
            )
        )
        assert len(set(fact_ids)) == len(fact_ids)
        assert list(load_ids) == sorted(load_ids)


def test_replay_produces_valid_warehouse(spark, uninterrupted, awkward_tables):
    summary = load_summary(spark, uninterrupted.root)
    assert collect_multiset(summary) == get_expected_multiset(
        load_summary, awkward_tables
    )
    audit = rule_violations(spark, uninterrupted.root, tables=STAR_SCHEMA)
    assert collect_rows(audit.filter("violations > 0")) == []
    assert_ids_follow_load_order(uninterrupted)


@pytest.mark.parametrize(
    ("table", "commit"),
    [(RETENTION_FACT, 1), (DIM_EMPLOYEE, 2), (LOAD_LEDGER, 2), (PERFORMANCE_FACT, 3)],
    ids=lambda value: getattr(value, "name", value),
)
def test_restart_after_failure_matches_uninterrupted_replay(
    spark, extracts, uninterrupted, tmp_path, table, commit
):
    root = str(tmp_path)
    with pytest.raises(Stopped):
        replay(
            FailOnWriteWarehouse(spark, root, at=table, occasion=commit),
            extracts,
            commits=3,
        )

    warehouse = Warehouse(spark, root)
    committed_loads = load_summary(spark, root).filter("status = 'loaded'").collect()
    assert bool(committed_loads) == (commit > 1)
    assert all(
        load.score_rows == load.event_rows == load.records for load in committed_loads
    )
    assert warehouse.read(PERFORMANCE_FACT).count() == sum(
        load.records for load in committed_loads
    )

    replay(warehouse, extracts)
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(uninterrupted)
    assert_ids_follow_load_order(warehouse)


def test_rerun_of_completed_replay_commits_nothing(extracts, uninterrupted):
    before = uninterrupted.snapshot()
    replay(uninterrupted, extracts, commits=2)
    assert uninterrupted.snapshot() == before


@pytest.mark.usefixtures("as_if_large")
def test_restart_with_ledger_too_large_to_broadcast(
    spark, extracts, awkward_tables, tmp_path
):
    replay(Warehouse(spark, str(tmp_path)), extracts.filter("load_id < 5"))
    totals = replay_extract_history(spark, awkward_tables, str(tmp_path))
    assert collect_multiset(totals) == get_expected_multiset(
        replay_extract_history, awkward_tables
    )
    assert_ids_follow_load_order(Warehouse(spark, str(tmp_path)))


def test_invalid_record_rejects_entire_load(spark, tmp_path):
    leap_day = date(2024, 2, 29)
    old_date = date(2001, 1, 1)
    extract_rows = [
        delivered(1, 1, old_date, 10, Department="Refused", YearsAtCompany=1),
        delivered(2, 1, old_date, 11, PerformanceRating=6),
        delivered(3, 2, TODAY, 10, Department="Lab"),
        delivered(3, 2, TODAY, 10, Department="Lab"),
        delivered(4, 3, leap_day, 10, YearsAtCompany=1, Attrition="Yes"),
        delivered(5, 4, TODAY, 12),
        delivered(6, 4, TODAY, 12),
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    replay(warehouse, make_dataframe(spark, EXTRACT_HISTORY, extract_rows))

    assert sorted(collect_rows(warehouse.read(LOAD_LEDGER))) == [
        (1, "refused", "PerformanceRating range", 2),
        (2, "loaded", None, 1),
        (3, "loaded", None, 1),
        (4, "refused", "EmployeeNumber primary_key", 2),
    ]
    totals = collect_rows(count_facts_per_employee(spark, warehouse.root))
    assert totals == [(10, "Female", "Lab", "Rep", date(2023, 2, 28), 2, 6, 1, 1)]
    assert warehouse.read(DIM_TIME).count() == 366 + 365


def test_late_arriving_loads_match_in_order_replay(
    spark, extracts, uninterrupted, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    replay(warehouse, extracts.filter("load_id >= 5"))
    replay(warehouse, extracts)
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(uninterrupted)
