"""Streaming jobs store the same result regardless of batching, arrival order and restarts."""

from __future__ import annotations

import os
import re
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rosterlake.plans import maintenance
from rosterlake.plans.replay import replay
from rosterlake.plans.steps import LoadRejectedError, count_facts_per_employee
from rosterlake.reports.quality import rule_violations
from rosterlake.schema import (
    EXTRACT_HISTORY,
    PERFORMANCE_FACT,
    RETENTION_FACT,
    STAR_SCHEMA,
    Table,
)
from rosterlake.sources import warehouse as warehouse_module
from rosterlake.sources.feeds import read_feed
from rosterlake.sources.warehouse import Snapshot, Warehouse
from rosterlake.streaming import (
    department_attrition,
    monthly_exits,
    score_changes,
    warehouse_load,
)
from tests import awkward
from tests.helpers import (
    TODAY,
    Stopped,
    FailOnWriteWarehouse,
    make_arrow_table,
    collect_multiset,
    delivered,
    get_expected_multiset,
    make_dataframe,
    get_query_plan,
    collect_rows,
)

# Per job: start function, run-to-completion function, source table, and a table every batch writes.
JOBS = {
    "warehouse_load": (
        warehouse_load.start,
        warehouse_load.stream_warehouse_load,
        EXTRACT_HISTORY,
        RETENTION_FACT,
    ),
    "department_attrition": (
        department_attrition.start,
        department_attrition.stream_department_attrition,
        EXTRACT_HISTORY,
        department_attrition.DEPARTMENT_ATTRITION,
    ),
    "monthly_exits": (
        monthly_exits.start,
        monthly_exits.stream_monthly_exits,
        RETENTION_FACT,
        monthly_exits.MONTHLY_EXITS,
    ),
    "score_changes": (
        score_changes.start,
        score_changes.stream_score_changes,
        PERFORMANCE_FACT,
        score_changes.LATEST_SCORES,
    ),
}


class FailAfterCommitWarehouse(Warehouse):
    """Fails after committing a batch but before Spark checkpoints it, so the batch is retried."""

    def commit(self, state: Snapshot) -> None:
        super().commit(state)
        raise Stopped


def write_to_feed(input_dir: Path, table: Table, rows: list) -> str:
    feed_path = input_dir / f"{table.name}.parquet"
    feed_path.mkdir(parents=True, exist_ok=True)
    staging_path = feed_path / "_draft"
    pq.write_table(make_arrow_table(table, rows), staging_path)
    staging_path.rename(feed_path / f"{len(list(feed_path.iterdir()))}.parquet")
    return str(feed_path)


@pytest.mark.parametrize("job", JOBS)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, tmp_path, monkeypatch, job
):
    start_query, run_to_completion, source_table, sink_table = JOBS[job]
    monkeypatch.setattr(warehouse_module, "MAX_PATCHES", 2)
    rows = awkward.generate_tables(seed=2)[source_table]
    Random(job).shuffle(rows)
    input_dir = tmp_path / "inbox"
    root = str(tmp_path / "warehouse")
    for batch_index in range(3):
        feed_path = write_to_feed(input_dir, source_table, rows[batch_index::4])

    for warehouse in (
        FailOnWriteWarehouse(spark, root, at=sink_table, occasion=2),
        FailAfterCommitWarehouse(spark, root),
    ):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_query(
                read_feed(spark, feed_path, source_table, files_per_batch=1), warehouse
            ).awaitTermination()

    write_to_feed(input_dir, source_table, rows[3::4])
    assert collect_multiset(
        run_to_completion(spark, str(input_dir), root)
    ) == get_expected_multiset(run_to_completion, str(input_dir))


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_records_and_prefers_earlier_record_arriving_late(spark, tmp_path):
    invalid = delivered(9, 1, TODAY, None)
    later = delivered(5, 1, TODAY, 10, Department="Lab", YearsAtCompany=2)
    earlier = delivered(2, 2, date(2024, 2, 29), 10, Attrition="Yes")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for batch in ([invalid, later], [invalid, later, earlier, earlier], []):
        feed_path = write_to_feed(tmp_path, EXTRACT_HISTORY, batch)
        warehouse_load.start(
            read_feed(spark, feed_path, EXTRACT_HISTORY), warehouse
        ).awaitTermination()

    totals = collect_rows(count_facts_per_employee(spark, warehouse.root))
    assert totals == [(10, "Female", "Sales", "Rep", date(2023, 8, 31), 2, 6, 1, 1)]
    rejected_df = warehouse.read(warehouse_load.REJECTED_RECORDS).select(
        "record_id", "reason"
    )
    assert collect_rows(rejected_df) == [(9, "EmployeeNumber not_null")]
    violations_df = rule_violations(spark, warehouse.root, tables=STAR_SCHEMA)
    assert collect_rows(violations_df.filter("violations > 0")) == []


def test_streaming_after_replay_does_not_duplicate_records(spark, tmp_path):
    records = [delivered(1, 1, TODAY, 10), delivered(2, 2, TODAY, 10, YearsAtCompany=0)]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    replay(warehouse, make_dataframe(spark, EXTRACT_HISTORY, records[:1]))
    write_to_feed(tmp_path, EXTRACT_HISTORY, records)
    totals_df = warehouse_load.stream_warehouse_load(
        spark, str(tmp_path), warehouse.root
    )
    assert collect_rows(totals_df) == [
        (10, "Female", "Sales", "Rep", TODAY, 2, 6, 2, 0)
    ]

    with pytest.raises(LoadRejectedError, match="loaded by a stream"):
        replay(warehouse, make_dataframe(spark, EXTRACT_HISTORY, records))
    assert warehouse.read(PERFORMANCE_FACT).count() == 2


def test_small_batches_are_compacted_and_id_lookup_prunes_partitions(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(maintenance, "MAX_FOLDERS", 2)
    records = [delivered(1000 * n, n, date(2025, 1, 1 + n), n % 4) for n in range(6)]
    for record in [*records, records[2]]:
        feed_path = write_to_feed(tmp_path, EXTRACT_HISTORY, [record, records[0]])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse_load.start(
        read_feed(spark, feed_path, EXTRACT_HISTORY, 1), warehouse
    ).awaitTermination()

    parts = warehouse.snapshot().parts
    assert parts["rejected_records"] == [] and max(map(len, parts.values())) <= 2
    expected = get_expected_multiset(
        warehouse_load.stream_warehouse_load, str(tmp_path)
    )
    assert collect_multiset(count_facts_per_employee(spark, warehouse.root)) == expected
    with warehouse.transaction() as txn:
        stored_ids_df = warehouse_load.find_stored_ids(
            txn, make_dataframe(spark, EXTRACT_HISTORY, records[::5])
        )
    assert sorted(collect_rows(stored_ids_df)) == [(0,), (5000,)]
    plan = get_query_plan(stored_ids_df, capsys)
    assert re.search(
        r"PartitionFilters: \[date_key#\d+ IN \(2025-01-0[16],2025-01-0[16]\)", plan
    )
    assert re.search(r"record_id#\d+L >= 5000", plan)


def test_running_stream_applies_department_transfer_and_ignores_stale_record(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    stream_df = read_feed(
        spark, write_to_feed(tmp_path, EXTRACT_HISTORY, []), EXTRACT_HISTORY
    )
    query = department_attrition.start(stream_df, warehouse, every="100 milliseconds")

    def ingest_and_get_totals(record: dict) -> list[tuple]:
        write_to_feed(tmp_path, EXTRACT_HISTORY, [record])
        # The first call may return based on a directory listing started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return collect_rows(warehouse.read(department_attrition.DEPARTMENT_ATTRITION))

    try:
        assert ingest_and_get_totals(delivered(1, 1, date(2025, 1, 31), 10)) == [
            ("Sales", 1, 0, 0.0)
        ]
        expected = [(None, 1, 1, 100.0)]
        assert (
            ingest_and_get_totals(
                delivered(2, 2, TODAY, 10, Department=None, Attrition="Yes")
            )
            == expected
        )
        assert (
            ingest_and_get_totals(
                delivered(3, 3, date(2024, 1, 31), 10, Department="Lab")
            )
            == expected
        )
    finally:
        query.stop()


def test_processes_late_file_with_old_modification_time(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    write_to_feed(tmp_path, RETENTION_FACT, [(1, 1, TODAY, "exit")])
    monthly_exits.stream_monthly_exits(spark, str(tmp_path), root)
    feed_path = write_to_feed(
        tmp_path, RETENTION_FACT, [(2, 1, date(2025, 1, 31), "exit")] * 2
    )
    os.utime(f"{feed_path}/2.parquet", (10**9, 10**9))
    assert sorted(
        collect_rows(monthly_exits.stream_monthly_exits(spark, str(tmp_path), root))
    ) == [
        (date(2025, 1, 1), 2, 2, 2.0),
        (date(2025, 8, 1), 1, 3, 1.5),
    ]


def test_starting_stream_preserves_session_config(spark, empty_tables, tmp_path):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    monthly_exits.stream_monthly_exits(spark, empty_tables, str(tmp_path))
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
