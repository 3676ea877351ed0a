from __future__ import annotations

from datetime import date

from rosterlake.cli import main
from rosterlake.operators import timelines
from rosterlake.plans import history
from rosterlake.schema import EXTRACT_HISTORY, RETENTION_FACT
from rosterlake.sources.warehouse import Warehouse
from tests.helpers import (
    collect_multiset,
    delivered,
    get_expected_multiset,
    make_dataframe,
    collect_rows,
)

JAN, FEB, MAR, APR = (date(2025, month, 1) for month in range(1, 5))


def test_reverted_attribute_creates_new_version_and_rejects_are_deduplicated(
    spark, tmp_path
):
    history_rows = [
        delivered(1, 1, JAN, 10),
        delivered(3, 2, FEB, 10, Department="Lab"),
        delivered(2, 2, FEB, 10, Department="Superseded"),
        *[delivered(4, 3, MAR, 10, Department="Unfit", PerformanceRating=0)] * 2,
        delivered(5, 4, APR, 10),
    ]
    with Warehouse(spark, str(tmp_path)).transaction() as txn:
        versions_df = history.store_versions(
            txn, make_dataframe(spark, EXTRACT_HISTORY, history_rows)
        )
    assert sorted(collect_rows(versions_df.drop("employee_id", "gender", "role"))) == [
        (1, "Sales", JAN, FEB),
        (2, "Lab", FEB, APR),
        (3, "Sales", APR, None),
    ]
    rejected_df = txn.read(history.HISTORY_REJECTS).select("record_id", "reason")
    assert collect_rows(rejected_df) == [(4, "PerformanceRating range")]


def test_employment_spells_deduplicate_exit_events_across_loads(spark):
    events = [
        (JAN, "exit"),
        (FEB, "exit"),
        (FEB, "hire"),
        (MAR, "exit"),
        (APR, "exit"),
        (APR, "Hire"),
    ]
    events_df = make_dataframe(
        spark, RETENTION_FACT, [(n, 10, *event) for n, event in enumerate(events)]
    )
    assert sorted(collect_rows(timelines.employment_spells(events_df))) == [
        (10, 1, None, None, JAN),
        (10, 2, FEB, FEB, MAR),
    ]


def test_headcount_bridge_carries_forward_unchanged_departments_and_drops_empty_ones(
    spark,
):
    history_rows = [
        delivered(1, 1, JAN, 10, Department=None),
        delivered(2, 1, JAN, 11),
        delivered(3, 2, FEB, 11, Department="Lab"),
        delivered(4, 3, MAR, 11, Department="Lab", Attrition="Yes"),
    ]
    assert set(
        collect_rows(
            timelines.build_headcount_bridge(
                make_dataframe(spark, EXTRACT_HISTORY, history_rows)
            )
        )
    ) == {
        (JAN, None, 0, 1, 0, 0, 0, 1),
        (FEB, None, 1, 0, 0, 0, 0, 1),
        (MAR, None, 1, 0, 0, 0, 0, 1),
        (JAN, "Sales", 0, 1, 0, 0, 0, 1),
        (FEB, "Sales", 1, 0, 0, 1, 0, 0),
        (FEB, "Lab", 0, 0, 1, 0, 0, 1),
        (MAR, "Lab", 1, 0, 0, 0, 1, 0),
    }


def test_history_command_writes_all_history_tables(spark, awkward_tables, tmp_path):
    warehouse = Warehouse.branch(spark, awkward_tables, str(tmp_path))
    main(["history", f"{awkward_tables}/extract_history.parquet", warehouse.root])
    for table, job in (
        (history.EMPLOYEE_HISTORY, history.build_employee_history),
        (history.RESTATED_SCORES, history.restate_performance_fact),
        (history.EMPLOYMENT_SPELLS, history.build_employment_spells),
    ):
        assert collect_multiset(warehouse.read(table)) == get_expected_multiset(
            job, awkward_tables
        )
