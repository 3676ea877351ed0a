"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rosterlake.crosscheck import load_sql
from rosterlake.schema import (
    CSV_LINES,
    EXTRACT_HISTORY,
    STAGING,
    WAREHOUSE_TABLES,
    Table,
)
from rosterlake.sources.warehouse import Warehouse

TODAY = date(2025, 8, 31)
INPUT_TABLES = (CSV_LINES, EXTRACT_HISTORY, *WAREHOUSE_TABLES)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def make_staging_row(employee_id: int | None, **overrides) -> dict:
    """Build a staging row from valid defaults, with `overrides` applied."""
    defaults = {
        "Gender": "Female",
        "Department": "Sales",
        "JobRole": "Rep",
        "PerformanceRating": 3,
    }
    return {"EmployeeNumber": employee_id, **defaults, **overrides}


def delivered(
    record_id: int, load_id: int, day: date, employee_id: int | None, **overrides
) -> dict:
    """Build an extract feed record: a staging row plus load metadata."""
    received_at = datetime(2025, 9, 1, tzinfo=timezone.utc)
    metadata = {
        "record_id": record_id,
        "load_id": load_id,
        "extract_date": day,
        "received_at": received_at,
    }
    return {**metadata, **make_staging_row(employee_id, **overrides)}


def csv_text(employee_id: int | str, **raw_fields: str) -> str:
    """Build a CSV line from valid defaults, inserting `raw_fields` without quoting or escaping."""
    row = make_staging_row(employee_id, **raw_fields)
    return ",".join(str(row.get(column, "")) for column in STAGING.columns)


def make_csv_rows(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    """Build (file name, line number, text) rows from each file's data lines, prepending a header."""
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate([",".join(STAGING.columns), *lines], start=1)
    ]


def make_arrow_table(table: Table, rows: Sequence[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples in column order or from dicts (missing columns become null)."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Sequence[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(
    output_dir: Path, tables: Mapping[Table, Sequence], files: int = 1
) -> str:
    """Write each table to `output_dir` as a plain Parquet dataset, split round-robin into `files` files."""
    for table, rows in tables.items():
        dataset_dir = output_dir / f"{table.name}.parquet"
        dataset_dir.mkdir(parents=True)
        for part in range(files):
            pq.write_table(
                make_arrow_table(table, rows[part::files]),
                dataset_dir / f"part-{part}.parquet",
            )
    return str(output_dir)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows as a multiset, ignoring order but counting duplicates."""
    return Counter(collect_rows(df))


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` in DuckDB on the tables in `data_dir`; return the schema (in Spark types) and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        result = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(type_), str(type_).lower()) for type_ in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def get_expected_multiset(query_fn: Callable, data_dir: str) -> Counter:
    """Run the reference SQL for `query_fn` and return its rows as a multiset."""
    return Counter(run_sql(load_sql(query_fn), data_dir)[1])


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


class Stopped(Exception):
    """Raised to simulate a killed job."""


class FailOnWriteWarehouse(Warehouse):
    """Warehouse that raises `Stopped` just before write number `occasion` to the table `at`."""

    def __init__(self, spark: SparkSession, root: str, at: Table, occasion: int = 1):
        super().__init__(spark, root)
        self._at, self._writes_left = at.name, occasion

    def write_folder(self, table: Table, df: DataFrame, version: int) -> str:
        if table.name == self._at:
            self._writes_left -= 1
            if self._writes_left == 0:
                raise Stopped
        return super().write_folder(table, df, version)
