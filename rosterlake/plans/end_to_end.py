"""End-to-end pipeline: stage CSV extracts, load and validate the star schema, publish reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlake import DEFAULT_AS_OF
from rosterlake.plans.daily_load import load_csv
from rosterlake.plans.report_pack import ReportPack
from rosterlake.schema import CSV_LINES
from rosterlake.session import new_scratch_path
from rosterlake.sources.csv_folder import Encodings, read_csv_lines
from rosterlake.sources.warehouse import Source, Warehouse, read_table

HEADLINE_REPORT = "q07_attrition_by_dept_gender"


def build_reports_from_csv_folder(
    spark: SparkSession,
    csv_folder: str,
    output_dir: str,
    as_of: date,
    encoding: Encodings = "utf-8",
) -> ReportPack:
    """Build a warehouse from the CSV files for `as_of` and publish its reports.

    Writes to `<output_dir>/warehouse` and `<output_dir>/reports`. The warehouse must be new, so
    that a rerun cannot duplicate the day's facts.
    """
    return build_reports_from_csv_lines(
        read_csv_lines(spark, csv_folder, encoding), output_dir, as_of
    )


def build_reports_from_csv_lines(
    lines: DataFrame, output_dir: str, as_of: date
) -> ReportPack:
    """Build a warehouse from numbered CSV lines, and publish reports once the load is committed."""
    warehouse = Warehouse(lines.sparkSession, f"{output_dir}/warehouse")
    warehouse.require_empty()
    load_csv(warehouse, lines, as_of)
    report_pack = ReportPack(lines.sparkSession, f"{output_dir}/reports", as_of)
    report_pack.publish(warehouse.snapshot())
    return report_pack


def run_csv_to_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the full pipeline on the CSV lines of `source`.

    Reads back and returns the published report of attrition by department and gender.
    """
    lines = read_table(spark, source, CSV_LINES)
    report_pack = build_reports_from_csv_lines(
        lines, target or new_scratch_path(spark, "run"), as_of
    )
    return report_pack.read(HEADLINE_REPORT)
