"""CLI entry point: run `python -m rosterlake <command>` or pass `__main__.py` to `spark-submit`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlake.operators.csv_extracts import find_invalid_lines
from rosterlake.plans import (
    daily_load,
    end_to_end,
    history,
    maintenance,
    repair,
    replay,
)
from rosterlake.plans.ingest import REJECTED_FILES
from rosterlake.plans.report_pack import ReportPack
from rosterlake.plans.steps import LoadRejectedError
from rosterlake.reports import quality
from rosterlake.schema import (
    DIM_EMPLOYEE,
    EXTRACT_HISTORY,
    PERFORMANCE_FACT,
    RETENTION_FACT,
)
from rosterlake.session import session_builder
from rosterlake.sources.csv_folder import read_csv_lines
from rosterlake.sources.feeds import read_feed
from rosterlake.sources.warehouse import Warehouse
from rosterlake.streaming import (
    department_attrition,
    monthly_exits,
    score_changes,
    warehouse_load,
)

# Streaming job name -> (start function, table that defines the feed's schema).
STREAMS = {
    "warehouse-load": (warehouse_load.start, EXTRACT_HISTORY),
    "department-attrition": (department_attrition.start, EXTRACT_HISTORY),
    "monthly-exits": (monthly_exits.start, RETENTION_FACT),
    "score-changes": (score_changes.start, PERFORMANCE_FACT),
}
_MAX_DISPLAY_ROWS = 100


def _show_sorted(df: DataFrame) -> None:
    df.orderBy(df.columns).show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_quality_reports(warehouse: Warehouse) -> None:
    for report in (
        quality.missing_hire_dates,
        quality.missing_gender,
        quality.invalid_departments,
    ):
        _show_sorted(report(warehouse.spark, warehouse.root))


def _read_input_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    encodings = dict(entry.rpartition("=")[::2] for entry in args.encoding)
    return read_csv_lines(spark, args.csv_folder, encodings)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a new warehouse from a folder of CSV extracts and publish all standard reports."""
    pack = end_to_end.build_reports_from_csv_lines(
        _read_input_lines(spark, args), args.output, args.date
    )
    _show_sorted(pack.row_counts())


def check_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a folder of CSV extracts and write the invalid lines to a new Parquet folder."""
    find_invalid_lines(_read_input_lines(spark, args)).write.parquet(args.output)
    _show_sorted(spark.read.parquet(args.output).groupBy("file_name", "reason").count())


def load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of CSV extracts into a warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    daily_load.load_csv(warehouse, _read_input_lines(spark, args), args.date)
    _show_sorted(warehouse.read(REJECTED_FILES))
    _show_quality_reports(warehouse)


def load_parquet(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a typed Parquet extract into a warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    daily_load.load_staging(warehouse, args.date, spark.read.parquet(args.extract))
    _show_quality_reports(warehouse)


def replay_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay a feed of dated extracts into a warehouse, skipping loads it already has."""
    warehouse = Warehouse(spark, args.warehouse)
    extracts = spark.read.schema(EXTRACT_HISTORY.ddl).parquet(args.feed)
    replay.replay(warehouse, extracts, args.commits)
    _show_sorted(warehouse.read(replay.LOAD_LEDGER).groupBy("status", "reason").count())


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates warehouse tables from a feed."""
    start_job, table = STREAMS[args.job]
    feed = read_feed(spark, args.feed, table, args.files_per_batch)
    start_job(feed, Warehouse(spark, args.warehouse), args.every).awaitTermination()


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the warehouse rows that violate each schema constraint."""
    _show_sorted(quality.rule_violations(spark, args.warehouse))


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish all standard reports, or the selected ones, and print their output folders."""
    pack = ReportPack(spark, args.output, args.date)
    pack.publish(args.warehouse, args.only)
    for name, folder in pack.folders().items():
        print(name, folder)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a warehouse's small files and print the folders that are no longer used."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.compact(warehouse)
    for folder in warehouse.unused_folders():
        print(folder)


def repair_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a copy of a warehouse that satisfies all constraints, quarantining invalid rows."""
    _show_sorted(repair.repair_warehouse(spark, args.warehouse, args.output))


def build_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write employee version history, scores attributed to each version, and employment spells."""
    warehouse = Warehouse(spark, args.warehouse)
    extracts = spark.read.schema(EXTRACT_HISTORY.ddl).parquet(args.feed)
    with warehouse.transaction() as txn:
        versions = history.store_versions(txn, extracts)
        scores = txn.read(PERFORMANCE_FACT)
        employees = txn.read(DIM_EMPLOYEE)
        history.store_restated_scores(txn, scores, versions, employees)
        history.store_spells(txn, txn.read(RETENTION_FACT))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rosterlake", description="A workforce warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, *path_args: str, requires_date: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if "csv_folder" in path_args:
            subparser.add_argument(
                "--encoding",
                action="append",
                default=[],
                metavar="[SUBFOLDER=]ENCODING",
            )
        if requires_date:
            subparser.add_argument(
                "--date", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
            )
        return subparser

    add_command("run", run, "csv_folder", "output", requires_date=True)
    add_command("check-csv", check_csv, "csv_folder", "output")
    add_command("load-csv", load_csv, "csv_folder", "warehouse", requires_date=True)
    add_command(
        "load-parquet", load_parquet, "extract", "warehouse", requires_date=True
    )
    replay_parser = add_command("replay", replay_feed, "feed", "warehouse")
    replay_parser.add_argument(
        "--commits", type=int, default=1, help="save the work in this many steps"
    )
    stream_parser = add_command("stream", stream, "feed", "warehouse")
    stream_parser.add_argument("--job", choices=STREAMS, required=True)
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; by default stop when caught up"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    add_command("audit", audit, "warehouse")
    publish_parser = add_command(
        "publish", publish, "warehouse", "output", requires_date=True
    )
    publish_parser.add_argument("--only", nargs="+", metavar="REPORT")
    add_command("compact", compact, "warehouse")
    add_command("repair", repair_tables, "warehouse", "output")
    add_command("history", build_history, "feed", "warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rosterlake").setLevel(logging.INFO)
    try:
        args.action(
            SparkSession.getActiveSession() or session_builder().getOrCreate(), args
        )
    except LoadRejectedError as exc:
        raise SystemExit(f"load refused: {exc}") from exc
