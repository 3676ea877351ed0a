from __future__ import annotations

import pytest

from rosterlake.cli import main
from rosterlake.plans.repair import get_quarantine_table, repair, repair_warehouse
from rosterlake.reports.quality import rule_violations
from rosterlake.schema import (
    DIM_EMPLOYEE,
    DIM_TIME,
    PERFORMANCE_FACT,
    RETENTION_FACT,
    STAR_SCHEMA,
)
from rosterlake.sources.warehouse import Warehouse, read_table, resolve_snapshot
from tests.helpers import Stopped, FailOnWriteWarehouse, collect_multiset, collect_rows


@pytest.fixture(scope="module")
def repaired(spark, awkward_tables, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("repaired")))
    main(["repair", awkward_tables, warehouse.root])
    return warehouse


@pytest.mark.parametrize("table", [DIM_EMPLOYEE, PERFORMANCE_FACT, RETENTION_FACT])
def test_every_row_is_retained_or_quarantined_unchanged(
    spark, awkward_tables, repaired, table
):
    quarantined_rows = collect_multiset(
        repaired.read(get_quarantine_table(table)).drop("reason")
    )
    source_rows = collect_multiset(read_table(spark, awkward_tables, table))
    assert (
        quarantined_rows
        and collect_multiset(repaired.read(table)) + quarantined_rows == source_rows
    )


def test_repair_removes_all_violations_and_is_idempotent(spark, repaired):
    audit = rule_violations(spark, repaired.root, tables=STAR_SCHEMA)
    assert collect_rows(audit.filter("violations > 0")) == []
    assert {
        row.outcome for row in repair_warehouse(spark, repaired.root).collect()
    } == {"kept"}


def test_interrupted_repair_commits_no_tables(spark, awkward_tables, tmp_path):
    with pytest.raises(Stopped):
        failing_warehouse = FailOnWriteWarehouse(spark, str(tmp_path), at=DIM_TIME)
        repair(failing_warehouse, resolve_snapshot(spark, awkward_tables))
    assert Warehouse(spark, str(tmp_path)).snapshot().parts == {}
