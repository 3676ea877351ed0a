"""Ingest CSV extracts into the staging table, accepting or rejecting each file as a whole."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rosterlake.operators import csv_extracts
from rosterlake.operators.skew import lookup_join
from rosterlake.plans.steps import LoadRejectedError
from rosterlake.schema import CSV_LINES, STAGING, Field, Table
from rosterlake.sources.csv_folder import Encodings, read_csv_lines
from rosterlake.sources.warehouse import Source, Transaction, Warehouse, read_table

REJECTED_FILES = Table(
    "refused_files",
    (
        Field("file_name", "string"),
        Field("reason", "string"),
        Field("faulty_lines", "bigint"),
    ),
    key="file_name",
)


def stage_csv(txn: Transaction, lines: DataFrame) -> bool:
    """Overwrite staging with the accepted files' records, and record rejected files with a reason.

    Every line and key is validated before the first record is written. An existing staging table
    is never overwritten with an empty result. Returns whether staging was written.
    """
    txn.replace(REJECTED_FILES, csv_extracts.find_rejected_files(lines))
    rejected_files = txn.read(REJECTED_FILES).select("file_name")
    accepted_lines = lookup_join(lines, rejected_files, "file_name", "left_anti")
    records = csv_extracts.parse_records(accepted_lines, "file_name")
    if not txn.is_new(STAGING) and records.isEmpty():
        return False
    txn.replace(STAGING, records)
    return True


@contextmanager
def staged_csv(
    warehouse: Warehouse, lines: DataFrame, creating: Iterable[Table] = ()
) -> Iterator[Transaction]:
    """Open a transaction, run `stage_csv` and yield the transaction.

    If staging is not written, commits only the file rejections and raises `LoadRejectedError`.
    """
    with warehouse.transaction(creating) as txn:
        if stage_csv(txn, lines):
            yield txn
            return
    raise LoadRejectedError(
        f"no record was accepted, so staging is unchanged; see {REJECTED_FILES.name}"
    )


def load_staging_csv(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Ingest the CSV lines of `source` and return the stored staging table."""
    with staged_csv(
        Warehouse(spark, target), read_table(spark, source, CSV_LINES)
    ) as txn:
        return txn.read(STAGING)


def load_csv_folder(
    spark: SparkSession,
    csv_folder: str,
    encoding: Encodings = "utf-8",
    target: str | None = None,
) -> DataFrame:
    """Ingest a directory tree of CSV files using their declared encodings.

    Returns the stored staging table with `folder` and `file_name` as the leading columns.
    """
    with staged_csv(
        Warehouse(spark, target), read_csv_lines(spark, csv_folder, encoding)
    ) as txn:
        return txn.read(STAGING.with_lineage()).selectExpr(
            "regexp_extract(file_name, '(.*)/') AS folder",
            "substring_index(file_name, '/', -1) AS file_name",
            *STAGING.columns,
        )
