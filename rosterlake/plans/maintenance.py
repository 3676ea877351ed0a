"""Table maintenance: rewrite tables into the warehouse layout and compact small files."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from rosterlake.operators.deliveries import REJECTED_RECORDS
from rosterlake.operators.skew import estimate_task_count
from rosterlake.plans.daily_load import REJECTED_ROWS
from rosterlake.plans.replay import LOAD_LEDGER
from rosterlake.schema import WAREHOUSE_TABLES, Table
from rosterlake.session import run_concurrently
from rosterlake.sources.files import Folder
from rosterlake.sources.warehouse import Source, Transaction, Warehouse, read_tables

# All tables that accumulate folders as loads run.
LOADED_TABLES = (*WAREHOUSE_TABLES, REJECTED_ROWS, REJECTED_RECORDS, LOAD_LEDGER)
MAX_FOLDERS = 16
_SMALL_FOLDER_BYTES = 64 * 1024**2
SMALL_FILE_BYTES = 16 * 1024**2
# A folder with no others to merge with is compacted only above this many small files per date.
_FILE_COUNT_THRESHOLD = 8


def arranged(table: Table, rows: DataFrame) -> DataFrame:
    """Range-partition and sort facts by date and id, giving one file per date, or several if large.

    Other tables need no shuffle, since Spark packs their small files together as it reads them.
    """
    if not table.partition_by:
        return rows
    sort_columns = (table.partition_by, table.key)
    # Salt with the input partition id so that duplicates of one fact can span partitions.
    salted_df = rows.withColumn("salt", spark_partition_id())
    # Sorting takes far less memory than grouping, and larger tasks keep the files large.
    num_partitions = estimate_task_count(rows, times=4)
    return salted_df.repartitionByRange(
        num_partitions, *sort_columns, "salt"
    ).sortWithinPartitions(*sort_columns)


def rewrite(warehouse: Warehouse, tables: Collection[Table] = LOADED_TABLES) -> None:
    """Rewrite each table into a single folder of its own, partitioning the facts by date.

    This also imports externally referenced tables. For routine maintenance, `compact` is cheaper.
    """

    def rewrite_table(table: Table) -> None:
        txn.replace(table, arranged(table, txn.read(table.with_lineage())))

    with warehouse.transaction() as txn:
        existing_tables = [table for table in tables if not txn.is_new(table)]
        run_concurrently(
            txn.spark, [partial(rewrite_table, table) for table in existing_tables]
        )


def compact(
    warehouse: Warehouse,
    tables: Collection[Table] = LOADED_TABLES,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> None:
    """Merge each table's folders of small files, leaving folders of large files untouched.

    The cost scales with the fragmented data rather than the full history. Only tables with
    patches or external folders are fully rewritten.
    """

    def compact_table(table: Table) -> None:
        paths = txn.state.parts[table.name]
        table_root = f"{warehouse.root}/{table.name}/"
        if txn.state.patches.get(table.name) or not all(
            p.startswith(table_root) for p in paths
        ):
            txn.replace(table, arranged(table, txn.read(table.with_lineage())))
        elif fragmented_paths := _find_fragmented_folders(
            txn.spark, paths, small_file_bytes
        ):
            txn.merge(table, fragmented_paths, partial(arranged, table))

    with warehouse.transaction() as txn:
        existing_tables = [table for table in tables if not txn.is_new(table)]
        run_concurrently(
            txn.spark, [partial(compact_table, table) for table in existing_tables]
        )


def _find_fragmented_folders(
    spark: SparkSession, paths: list[str], small_file_bytes: int
) -> list[str]:
    """Return the folders with a small average file size, or [] if compaction would not help."""
    candidate_paths, has_excess_files = [], False
    for path in paths:
        folder = Folder(spark, path)
        file_count, date_count = folder.counts()
        if folder.size() <= file_count * small_file_bytes:
            candidate_paths.append(path)
            has_excess_files |= file_count > _FILE_COUNT_THRESHOLD * max(1, date_count)
    return candidate_paths if has_excess_files or len(candidate_paths) > 1 else []


def compact_small_folders(txn: Transaction, table: Table) -> None:
    """Compact a table that receives many small appends to keep it within `MAX_FOLDERS`.

    Folders are merged smallest first, stopping at one larger than all those selected combined.
    A row is thus rewritten only as often as its folder doubles, and large folders are untouched.
    """
    folders = txn.state.parts[table.name]
    if len(folders) <= MAX_FOLDERS:
        return
    folders_to_merge, total_bytes = [], 0
    for size, folder in sorted(zip(txn.sizes(folders), folders)):
        if len(folders_to_merge) >= 2 and size > max(total_bytes, _SMALL_FOLDER_BYTES):
            break
        folders_to_merge.append(folder)
        total_bytes += size
    txn.merge(table, folders_to_merge, partial(arranged, table))


def count_table_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return `table_name` and `row_count` for each of the five warehouse tables."""
    row_counts = [
        df.selectExpr(f"'{table.name}' AS table_name", "count(*) AS row_count")
        for table, df in zip(
            WAREHOUSE_TABLES, read_tables(spark, source, *WAREHOUSE_TABLES)
        )
    ]
    return reduce(DataFrame.union, row_counts)


def write_star_schema(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Copy the five tables of `source` into a new warehouse and return their stored row counts."""
    warehouse = Warehouse.branch(spark, source, target)
    rewrite(warehouse)
    return count_table_rows(spark, warehouse.snapshot())
