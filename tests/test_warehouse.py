from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pytest

from rosterlake.operators.skew import HOT_KEY_ROWS_CONF
from rosterlake.plans import maintenance
from rosterlake.plans.replay import LOAD_LEDGER
from rosterlake.schema import PERFORMANCE_FACT, Field, Table
from rosterlake.session import overridden
from rosterlake.sources import warehouse as warehouse_module
from rosterlake.sources.warehouse import Warehouse, read_table, register_views
from tests.helpers import (
    Stopped,
    collect_multiset,
    make_dataframe,
    collect_rows,
    run_sql,
    write_tables,
)

DESKS = Table("desks", (Field("id", "bigint"), Field("floor", "string")), key="id")
CHAIRS = Table("chairs", DESKS.fields, partition_by="floor")


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "with space"))
    with warehouse.transaction() as txn:
        txn.append(DESKS, make_dataframe(spark, DESKS, [(1, "first")]))
    return warehouse


def test_writes_become_visible_atomically_on_commit(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append(DESKS, make_dataframe(spark, DESKS, [(2, "")]))
        txn.append(CHAIRS, make_dataframe(spark, CHAIRS, [(3, "top")]))
        assert txn.read(DESKS).count() == 2
        assert warehouse.read(DESKS).count() == 1
    assert sorted(collect_rows(warehouse.read(DESKS))) == [(1, "first"), (2, "")]
    assert collect_rows(warehouse.read(CHAIRS)) == [(3, "top")]


def test_aborted_transaction_is_not_visible_to_readers(spark, warehouse):
    snapshot_before = warehouse.snapshot()
    with pytest.raises(Stopped), warehouse.transaction() as txn:
        txn.replace(DESKS, make_dataframe(spark, DESKS, [(2, "second")]))
        raise Stopped
    assert warehouse.snapshot() == snapshot_before
    assert collect_rows(warehouse.read(DESKS)) == [(1, "first")]


def test_replacing_table_from_itself_keeps_old_snapshot_readable(spark, warehouse):
    snapshot_before = warehouse.snapshot()
    with warehouse.transaction() as txn:
        txn.replace(DESKS, txn.read(DESKS).selectExpr("id + 1 AS id", "floor"))
    assert collect_rows(warehouse.read(DESKS)) == [(2, "first")]
    assert collect_rows(read_table(spark, snapshot_before, DESKS)) == [(1, "first")]


def test_snapshot_returns_latest_version_across_many_commits(warehouse):
    for version in range(2, 40):
        warehouse.create([Table(f"annex_{version}", DESKS.fields)])
        assert warehouse.snapshot().version == version


def test_concurrent_write_conflict_fails_second_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as slow_txn:
        slow_txn.append(DESKS, make_dataframe(spark, DESKS, [(2, "slower")]))
        with warehouse.transaction() as fast_txn:
            fast_txn.append(DESKS, make_dataframe(spark, DESKS, [(3, "faster")]))
    assert sorted(collect_rows(warehouse.read(DESKS))) == [(1, "first"), (3, "faster")]


def test_upsert_keeps_latest_row_per_key_across_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_PATCHES", 2)
    expected = {1: "first"}
    for changes in [{1: "a", 2: "a"}, {2: None, 3: "b"}, {1: "c"}, {3: "d"}, {}]:
        with warehouse.transaction() as txn:
            txn.upsert(DESKS, make_dataframe(spark, DESKS, list(changes.items())))
        expected |= changes
        assert sorted(collect_rows(warehouse.read(DESKS))) == sorted(expected.items())
        assert len(warehouse.snapshot().patches.get(DESKS.name, [])) <= 2


def test_branch_does_not_copy_or_modify_source(spark, tmp_path):
    source_root = write_tables(tmp_path / "source", {DESKS: [(1, "first")]})
    source_files = sorted(Path(source_root).rglob("*"))
    branch = Warehouse.branch(spark, source_root, str(tmp_path / "branch"))
    assert not list((tmp_path / "branch").rglob("*.parquet"))
    with branch.transaction() as txn:
        txn.append(DESKS, make_dataframe(spark, DESKS, [(2, "second")]))
    assert branch.read(DESKS).count() == 2
    assert sorted(Path(source_root).rglob("*")) == source_files
    with pytest.raises(FileExistsError):
        Warehouse.branch(spark, source_root, branch.root)


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    copy = Warehouse(
        spark, str(shutil.copytree(tmp_path / "with space", tmp_path / "copy"))
    )
    assert collect_rows(copy.read(DESKS)) == collect_rows(warehouse.read(DESKS))
    assert all("/copy/" in file for file in copy.read(DESKS).inputFiles())


def test_registered_views_can_be_queried_with_sql(spark, awkward_tables):
    register_views(spark, awkward_tables)
    query = "SELECT count(*) FROM performance_fact JOIN dim_time USING (date_key) WHERE quarter = 3"
    assert collect_rows(spark.sql(query)) == run_sql(query, awkward_tables)[1]


def test_missing_table_raises_and_created_table_is_empty(warehouse):
    with pytest.raises(LookupError, match="chairs"):
        warehouse.read(CHAIRS)
    warehouse.create([DESKS, CHAIRS])
    assert (warehouse.read(DESKS).count(), warehouse.read(CHAIRS).count()) == (1, 0)


def test_rewrite_compacts_and_only_superseded_folders_are_listed_as_unused(
    spark, warehouse
):
    with warehouse.transaction() as txn:
        txn.upsert(DESKS, make_dataframe(spark, DESKS, [(1, "moved")]))
    snapshot_before = warehouse.snapshot()
    maintenance.rewrite(warehouse, [DESKS, CHAIRS])
    assert collect_rows(warehouse.read(DESKS)) == [(1, "moved")]

    with warehouse.transaction() as open_txn:
        open_txn.append(DESKS, make_dataframe(spark, DESKS, [(2, "second")]))
        assert (
            warehouse.unused_folders()
            == snapshot_before.parts["desks"] + snapshot_before.patches["desks"]
        )


def test_small_patches_are_merged_without_rewriting_large_table(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_PATCHES", 2)
    with warehouse.transaction() as txn:
        txn.replace(
            DESKS, spark.range(5000).selectExpr("id", "md5(string(id)) AS floor")
        )
    parts = warehouse.snapshot().parts
    for change in [(1, "a"), (2, "b"), (1, "c")]:
        with warehouse.transaction() as txn:
            txn.upsert(DESKS, make_dataframe(spark, DESKS, [change]))
    assert (
        warehouse.snapshot().parts == parts
        and len(warehouse.snapshot().patches["desks"]) == 1
    )
    assert sorted(collect_rows(warehouse.read(DESKS).filter("id IN (1, 2)"))) == [
        (1, "c"),
        (2, "b"),
    ]


def test_rewrite_writes_about_one_file_per_partition_and_compacts_ledger(
    spark, tmp_path
):
    scores_df = (
        spark.range(0, 48_000, 1, 16)
        .selectExpr("if(id % 3 = 0, 0, id) AS perf_id")
        .selectExpr(
            "perf_id",
            "perf_id AS employee_id",
            "date_add(DATE '2025-01-01', int(perf_id % 29)) AS date_key",
            "3 AS performance_score",
        )
    )
    warehouse = Warehouse(spark, str(tmp_path))
    with warehouse.transaction() as txn:
        txn.append(Table(PERFORMANCE_FACT.name, PERFORMANCE_FACT.fields), scores_df)
        for load_id in range(2):
            txn.append(
                LOAD_LEDGER,
                make_dataframe(spark, LOAD_LEDGER, [(load_id, "loaded", None, 1)]),
            )
    with overridden(
        spark, {HOT_KEY_ROWS_CONF: 6000, "spark.sql.files.minPartitionNum": 16}
    ):
        maintenance.rewrite(warehouse)

    stored_df = warehouse.read(PERFORMANCE_FACT)
    files_per_partition = Counter(
        Path(file).parent.name for file in stored_df.inputFiles()
    )
    assert collect_multiset(stored_df) == collect_multiset(scores_df)
    assert (
        files_per_partition.total() < 29 + 9
        and files_per_partition["date_key=2025-01-01"] >= 3
    )
    assert len(warehouse.snapshot().parts[LOAD_LEDGER.name]) == 1


def test_compact_merges_small_folders_idempotently_and_skips_large_files(
    spark, warehouse
):
    with warehouse.transaction() as txn:
        txn.append(
            DESKS,
            spark.range(9, 5000, 1, 1).selectExpr("id", "md5(string(id)) AS floor"),
        )
        txn.append(DESKS, make_dataframe(spark, DESKS, [(2, "second")]))
    first_small_part, large_part, second_small_part = warehouse.snapshot().parts[
        "desks"
    ]
    expected = collect_multiset(warehouse.read(DESKS))
    maintenance.compact(warehouse, [DESKS, CHAIRS], small_file_bytes=10_000)
    snapshot_after = warehouse.snapshot()
    assert collect_multiset(warehouse.read(DESKS)) == expected
    assert (
        large_part in snapshot_after.parts["desks"]
        and len(snapshot_after.parts["desks"]) == 2
    )
    assert warehouse.unused_folders() == [first_small_part, second_small_part]

    maintenance.compact(warehouse, [DESKS], small_file_bytes=10_000)
    assert warehouse.snapshot() == snapshot_after


def test_compact_merges_small_files_patches_and_branch_source_folders(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.upsert(DESKS, make_dataframe(spark, DESKS, [(1, "moved")]))
        scores_df = spark.range(0, 200, 1, 20).selectExpr(
            "id", "id", "date_add(DATE '2025-01-01', int(id % 2))", "3"
        )
        txn.append(PERFORMANCE_FACT, scores_df.toDF(*PERFORMANCE_FACT.columns))
    for target in warehouse, Warehouse.branch(spark, warehouse.root):
        maintenance.compact(target, [DESKS, PERFORMANCE_FACT])
        stored_df = target.read(PERFORMANCE_FACT)
        assert (
            collect_multiset(stored_df) == collect_multiset(scores_df)
            and len(stored_df.inputFiles()) == 2
        )
        assert (
            collect_rows(target.read(DESKS)) == [(1, "moved")]
            and not target.snapshot().patches
        )
        assert target.snapshot().parts[PERFORMANCE_FACT.name][0].startswith(target.root)
