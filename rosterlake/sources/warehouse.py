"""Parquet tables with atomic multi-table commits.

A load writes to several tables and may fail at any point, so every write goes to a new folder and
the load ends by adding one small commit file that lists the current folders of each table:

    <root>/<table>/write=<version>-<random>/[<date column>=<date>/]part-*.parquet
    <root>/_commits/<version>.json

Readers use the latest commit and never see uncommitted data. Nothing is ever overwritten or
deleted. A plain folder of `<table>.parquet` datasets is treated as a warehouse without commits.
Concurrent readers are supported, but only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import logging
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from rosterlake.schema import WAREHOUSE_TABLES, Field, Table
from rosterlake.session import new_scratch_path
from rosterlake.sources.files import Folder

logger = logging.getLogger(__name__)

_COMMITS_FOLDER = "_commits"
MAX_PATCHES = 8


@dataclass
class Snapshot:
    """Metadata for one warehouse version, keyed by table name.

    `parts` are base data folders. `patches` are folders of rows that supersede earlier rows with
    the same key. `highest_ids` caches each fact table's maximum id to avoid a scan on every load.
    """

    version: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    patches: dict[str, list[str]] = field(default_factory=dict)
    highest_ids: dict[str, int] = field(default_factory=dict)

    def is_new(self, table: Table) -> bool:
        """Return whether the table has never been written to."""
        return not self.parts.get(table.name)

    def with_folders(self, map_path: Callable[[str], str]) -> Snapshot:
        """Return a copy of this snapshot with `map_path` applied to each folder path."""
        parts, patches = (
            {
                table: list(map(map_path, folders))
                for table, folders in folders_by_table.items()
            }
            for folders_by_table in (self.parts, self.patches)
        )
        return replace(self, parts=parts, patches=patches)

    def read(
        self, spark: SparkSession, table: Table, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read `table` with its declared schema, optionally filtered to the given `keys`."""
        if table.name not in self.parts:
            raise LookupError(
                f"there is no table {table.name}; found {sorted(self.parts)}"
            )

        def scan(folders: list[str]) -> DataFrame:
            df = _scan(spark, table, folders)
            return df if keys is None else df.join(keys, table.key, "left_semi")

        base_rows = scan(self.parts[table.name]).selectExpr(*table.columns)
        if not self.patches.get(table.name):
            return base_rows
        patches = scan(self.patches[table.name])
        unchanged = base_rows.join(patches.select(table.key), table.key, "left_anti")
        return _get_latest_patch_rows(table, patches).unionByName(unchanged)


# Report input: the path of a warehouse or of a plain folder of tables, or a pinned snapshot.
Source = str | Snapshot


def resolve_snapshot(spark: SparkSession, source: Source) -> Snapshot:
    """Pin `source` to a snapshot so that reads stay consistent during concurrent loads."""
    return (
        source if isinstance(source, Snapshot) else Warehouse(spark, source).snapshot()
    )


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    return resolve_snapshot(spark, source).read(spark, table)


def read_tables(spark: SparkSession, source: Source, *tables: Table) -> list[DataFrame]:
    """Read several tables from the same snapshot."""
    snapshot = resolve_snapshot(spark, source)
    return [snapshot.read(spark, table) for table in tables]


def register_views(spark: SparkSession, source: Source) -> None:
    """Register the five warehouse tables from one snapshot as temp views under their own names."""
    snapshot = resolve_snapshot(spark, source)
    for table in WAREHOUSE_TABLES:
        snapshot.read(spark, table).createOrReplaceTempView(table.name)


def infer_table(name: str, df: DataFrame) -> Table:
    """Infer a table definition without constraints from the schema of `df`."""
    return Table(name, tuple(Field(column, type_) for column, type_ in df.dtypes))


def _commit_file(version: int) -> str:
    return f"{_COMMITS_FOLDER}/{version:010d}.json"


def _write_prefix(version: int) -> str:
    return f"write={version:010d}"


def _get_latest_patch_rows(table: Table, patches: DataFrame) -> DataFrame:
    latest_row = max_by(struct(table.columns), "write").alias("row")
    return patches.groupBy(table.key).agg(latest_row).select("row.*")


def _scan(spark: SparkSession, table: Table, folders: list[str]) -> DataFrame:
    """Read `folders`, including the `write` partition column, which increases with each commit."""
    schema = f"{table.ddl}, write string"
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    by_parent = defaultdict(list)
    for folder in folders:
        by_parent[posixpath.dirname(folder)].append(folder)
    scans = [
        spark.read.schema(schema).option("basePath", parent).parquet(*paths)
        for parent, paths in by_parent.items()
    ]
    return reduce(DataFrame.unionByName, scans)


class Warehouse:
    """Versioned tables under `root`, which defaults to a new scratch path in the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, root or new_scratch_path(spark, "warehouse"))
        self.root = self._folder.path
        self._seen_version = 0

    @classmethod
    def branch(
        cls, spark: SparkSession, source: Source, root: str | None = None
    ) -> Warehouse:
        """Create a shallow clone of `source`, without copying or modifying its files."""
        base_snapshot = resolve_snapshot(spark, source)
        warehouse = cls(spark, root)
        warehouse.require_empty()
        warehouse.commit(base_snapshot)
        return warehouse

    def require_empty(self) -> None:
        if self.snapshot().parts:
            raise FileExistsError(f"{self.root} already holds tables")

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        if version := self._newest_version():
            stored = Snapshot(
                **json.loads(self._folder.read_text(_commit_file(version)))
            )
        else:
            datasets = [
                name for name in self._folder.names() if name.endswith(".parquet")
            ]
            stored = Snapshot(
                parts={name.removesuffix(".parquet"): [name] for name in datasets}
            )
        return stored.with_folders(
            lambda path: path if ":/" in path else f"{self.root}/{path}"
        )

    def _newest_version(self) -> int:
        """Return the latest version, listing commits once and then only probing for newer ones."""
        version = self._seen_version
        if not version and (
            latest_commit := self._folder.last_name(f"{_COMMITS_FOLDER}/*.json")
        ):
            version = int(latest_commit.removesuffix(".json"))
        while self._folder.is_file(_commit_file(version + 1)):
            version += 1
        self._seen_version = version
        return version

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(self.spark, table)

    @contextmanager
    def transaction(self, creating: Iterable[Table] = ()) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an error.

        Tables in `creating` are created empty if they do not exist. The commit is skipped if
        nothing changed.
        """
        base_snapshot = self.snapshot()
        txn = Transaction(self, copy.deepcopy(base_snapshot))
        for table in creating:
            txn.state.parts.setdefault(table.name, [])
        yield txn
        if txn.state != base_snapshot:
            self.commit(txn.state)

    def create(self, tables: Iterable[Table]) -> None:
        """Create any missing `tables` as empty tables in one commit."""
        with self.transaction(creating=tables):
            pass

    def write_folder(self, table: Table, df: DataFrame, version: int) -> str:
        """Write `df` to a new folder and return its path. Readers see it only once committed."""
        folder = (
            f"{self.root}/{table.name}/{_write_prefix(version)}-{uuid.uuid4().hex[:12]}"
        )
        fields = [*table.fields, *(f for f in table.lineage if f.name in df.columns)]
        typed = df.selectExpr(
            *(f"CAST(`{f.name}` AS {f.type}) AS `{f.name}`" for f in fields)
        )
        typed.write.parquet(folder, partitionBy=table.partition_by)
        return folder

    def unused_folders(self) -> list[str]:
        """List folders from superseded versions and aborted loads, for retention cleanup.

        Folders that a running load may still commit are excluded. Readers of an older snapshot
        and branches of this warehouse may still reference the returned folders.
        """
        current = self.snapshot()
        referenced = set(chain(*current.parts.values(), *current.patches.values()))
        candidates = [
            f"{self.root}/{table}/{name}"
            for table in current.parts
            for name in self._folder.names(table)
            if _write_prefix(0) < name < _write_prefix(current.version + 1)
        ]
        return [folder for folder in candidates if folder not in referenced]

    def commit(self, state: Snapshot) -> None:
        """Commit `state` as the next version.

        Folders under the root are stored as relative paths, so the warehouse can be moved.
        """
        stored = state.with_folders(lambda path: path.removeprefix(f"{self.root}/"))
        stored.version += 1
        text = json.dumps(asdict(stored), indent=1, sort_keys=True)
        self._folder.create_text(_commit_file(stored.version), text)
        logger.info("committed version %d of %s", stored.version, self.root)


class Transaction:
    """A set of writes committed atomically. Different tables may be written concurrently."""

    def __init__(self, warehouse: Warehouse, state: Snapshot):
        self.spark = warehouse.spark
        self.state = state
        self._warehouse = warehouse

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Read the table, including this transaction's uncommitted writes."""
        return self.state.read(self.spark, table, keys)

    def is_new(self, table: Table) -> bool:
        return self.state.is_new(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return the new rows as read back from storage."""
        folder = self._write(table, df)
        self.state.parts.setdefault(table.name, []).append(folder)
        return _scan(self.spark, table, [folder]).selectExpr(*table.columns)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self.state.parts[table.name] = [self._write(table, df)]
        self.state.patches.pop(table.name, None)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert or update by key, at most once per transaction; `df` must have one row per key.

        Only the changed rows are written, as a patch. More than `MAX_PATCHES` patches are
        compacted into one to bound read amplification. Compaction rewrites the whole table only
        once the patches reach a quarter of the base data size.
        """
        if self.is_new(table):
            self.replace(table, df)
            return
        patch = self._write(table, df)
        if _scan(self.spark, table, [patch]).isEmpty():
            return
        patches = self.state.patches.setdefault(table.name, [])
        table_with_lineage = table.with_lineage()
        patches.append(patch)
        if len(patches) <= MAX_PATCHES:
            return
        if 4 * sum(self.sizes(patches)) < sum(self.sizes(self.state.parts[table.name])):
            patches[:] = [
                self._write(
                    table,
                    _get_latest_patch_rows(
                        table_with_lineage,
                        _scan(self.spark, table_with_lineage, patches),
                    ),
                )
            ]
        else:
            self.replace(table, self.read(table_with_lineage))

    def merge(
        self,
        table: Table,
        folders: list[str],
        apply_layout: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact some of the table's `parts` into one folder, laid out by `apply_layout`."""
        df = _scan(self.spark, table.with_lineage(), folders).drop("write")
        remaining = [
            folder for folder in self.state.parts[table.name] if folder not in folders
        ]
        self.state.parts[table.name] = [
            *remaining,
            self._write(table, apply_layout(df)),
        ]

    def sizes(self, folders: list[str]) -> list[int]:
        return [Folder(self.spark, folder).size() for folder in folders]

    def _write(self, table: Table, df: DataFrame) -> str:
        return self._warehouse.write_folder(table, df, self.state.version + 1)
