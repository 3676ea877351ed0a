"""End-to-end tests for the report pack and CLI, from CSV files on disk to published reports."""

from __future__ import annotations

from datetime import date

import pytest

from rosterlake.cli import main
from rosterlake.plans import end_to_end, report_pack
from rosterlake.plans.daily_load import LoadRejectedError
from rosterlake.plans.report_pack import ReportPack
from rosterlake.reports.catalog import get_optional_reports, get_standard_reports
from rosterlake.schema import CSV_LINES, DIM_EMPLOYEE, PERFORMANCE_FACT, STAGING
from rosterlake.sources.warehouse import Warehouse, resolve_snapshot
from rosterlake.streaming.monthly_exits import MONTHLY_EXITS, stream_monthly_exits
from tests.helpers import (
    TODAY,
    collect_multiset,
    make_csv_rows,
    csv_text,
    get_expected_multiset,
    make_dataframe,
    get_query_plan,
    collect_rows,
    make_staging_row,
    write_tables,
)

TRAVEL_REPORT = "q28_count_by_travel"


def test_shared_aggregates_are_cached_for_reports_then_unpersisted(
    spark, awkward_tables, capsys
):
    snapshot = resolve_snapshot(spark, awkward_tables)
    reports = get_standard_reports(TODAY)
    report_names = [
        "q08_top_departments",
        "q11_performance_by_tenure",
        "q16_worklife_by_dept",
        "q50_rolling_3m_avg_exits",
    ]

    def get_cache_hits() -> list[bool]:
        return [
            "InMemoryTableScan"
            in get_query_plan(reports[name](spark, snapshot), capsys)
            for name in report_names
        ]

    with report_pack._cache_shared_aggregates(spark, snapshot):
        assert all(get_cache_hits())
    assert not any(get_cache_hits())


def test_rerun_overwrites_only_selected_reports_for_its_date(spark, tmp_path):
    one_row_dir = write_tables(tmp_path / "one", {STAGING: [make_staging_row(1)]})
    two_row_dir = write_tables(
        tmp_path / "two", {STAGING: [make_staging_row(1), make_staging_row(2)]}
    )
    current_pack, earlier_pack = (
        ReportPack(spark, str(tmp_path / "out"), day)
        for day in (TODAY, date(2025, 7, 31))
    )
    earlier_pack.publish(one_row_dir, [TRAVEL_REPORT])
    current_pack.publish(one_row_dir, [TRAVEL_REPORT, "q10_monthly_new_hires"])
    current_pack.publish(two_row_dir, [TRAVEL_REPORT])

    assert collect_rows(current_pack.read(TRAVEL_REPORT)) == [(None, 2)]
    assert collect_rows(earlier_pack.read(TRAVEL_REPORT)) == [(None, 1)]
    assert sorted(collect_rows(current_pack.row_counts())) == [
        ("q10_monthly_new_hires", 0),
        (TRAVEL_REPORT, 1),
    ]


def test_optional_reports_are_published_on_request(spark, empty_tables, tmp_path):
    pack = ReportPack(spark, str(tmp_path), TODAY)
    pack.publish(empty_tables, list(get_optional_reports(TODAY)))
    counts = dict(collect_rows(pack.row_counts()))
    assert counts.keys() == get_optional_reports(TODAY).keys()
    assert (counts["fit_risk_weights"], counts["retention_watchlist"]) == (5, 0)


def test_nothing_is_published_if_any_report_is_unknown_or_fails(spark, tmp_path):
    staging_only = write_tables(tmp_path / "in", {STAGING: [make_staging_row(1)]})
    pack = ReportPack(spark, str(tmp_path / "out"), TODAY)
    for failing_report in ("no_such_report", "q08_top_departments"):
        with pytest.raises(LookupError):
            pack.publish(staging_only, [TRAVEL_REPORT, failing_report])
    assert pack.folders() == {}


def test_failed_load_prevents_publishing(spark, tmp_path, monkeypatch):
    def reject_load(*_):
        raise LoadRejectedError

    monkeypatch.setattr(end_to_end, "load_csv", reject_load)
    with pytest.raises(LoadRejectedError):
        end_to_end.build_reports_from_csv_lines(
            make_dataframe(spark, CSV_LINES, []), str(tmp_path), TODAY
        )
    assert not (tmp_path / "reports").exists()


@pytest.fixture
def csv_folder(tmp_path):
    # south.csv is intentionally malformed.
    files = {
        "north.csv": [csv_text(1, Attrition="Yes"), csv_text(2)],
        "south.csv": [csv_text(3), ""],
    }
    folder = tmp_path / "csv"
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{text}\n" for _, _, text in make_csv_rows({name: lines}))
        )
    return str(folder)


def test_run_command_builds_reports_from_csv_files(spark, csv_folder, tmp_path, capsys):
    command = ["run", csv_folder, str(tmp_path / "out"), "--date", "2030-01-15"]
    main(command)
    with pytest.raises(FileExistsError):
        main(command)

    pack = ReportPack(spark, str(tmp_path / "out" / "reports"), date(2030, 1, 15))
    assert len(pack.folders()) == 50
    assert collect_rows(pack.read(end_to_end.HEADLINE_REPORT)) == [
        ("Sales", "Female", 2, 1, 50.0)
    ]
    assert pack.read("q02_performance_rank_in_role").count() == 2
    assert TRAVEL_REPORT in capsys.readouterr().out


def test_daily_workflow_commands(spark, csv_folder, tmp_path, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    root = tmp_path / "warehouse"
    extract_dir = write_tables(
        tmp_path / "typed", {STAGING: [make_staging_row(2), make_staging_row(4)]}
    )
    assert "field_count" in run_cli("check-csv", csv_folder, tmp_path / "faults")
    assert "south.csv" in run_cli("load-csv", csv_folder, root, "--date", "2025-07-31")
    run_cli(
        "load-parquet", f"{extract_dir}/{STAGING.name}.parquet", root, "--date", TODAY
    )
    assert "performance_fact/write=" in run_cli("compact", root)
    assert "foreign_key" in run_cli("audit", root)
    assert TRAVEL_REPORT in run_cli(
        "publish", root, tmp_path / "reports", "--date", TODAY, "--only", TRAVEL_REPORT
    )

    warehouse = Warehouse(spark, str(root))
    assert warehouse.read(DIM_EMPLOYEE).count() == 3
    assert warehouse.read(PERFORMANCE_FACT).count() == 4


def test_load_with_undeclared_encoding_fails_and_preserves_staging(spark, tmp_path):
    (tmp_path / "paris.csv").write_text(
        f"header\n{csv_text(1, Department='Qualité')}\n", "cp1252"
    )
    command = [
        "load-csv",
        f"{tmp_path}/paris.csv",
        f"{tmp_path}/warehouse",
        "--date",
        str(TODAY),
    ]
    main([*command, "--encoding", "windows-1252"])
    with pytest.raises(SystemExit, match="load refused"):
        main(command)
    assert (
        Warehouse(spark, f"{tmp_path}/warehouse").read(STAGING).first().Department
        == "Qualité"
    )


def test_replay_and_stream_commands(spark, awkward_tables, tmp_path, capsys):
    main(["replay", f"{awkward_tables}/extract_history.parquet", str(tmp_path)])
    assert "refused" in capsys.readouterr().out
    main(
        [
            "stream",
            f"{awkward_tables}/retention_fact.parquet",
            str(tmp_path),
            "--job",
            "monthly-exits",
        ]
    )
    monthly_exits = Warehouse(spark, str(tmp_path)).read(MONTHLY_EXITS)
    assert collect_multiset(monthly_exits) == get_expected_multiset(
        stream_monthly_exits, awkward_tables
    )
