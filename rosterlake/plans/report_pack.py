"""Publish the standard reports for a report date.

Each date's reports are stored as tables in a separate warehouse at `<output>/<date>`. They are
committed atomically, and a rerun overwrites them atomically.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager, nullcontext
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from rosterlake import DEFAULT_AS_OF
from rosterlake.operators import exits, scores, segments
from rosterlake.reports.catalog import (
    Report,
    get_optional_reports,
    get_standard_reports,
)
from rosterlake.schema import PERFORMANCE_FACT, RETENTION_FACT, STAGING
from rosterlake.session import new_scratch_path, overridden, run_concurrently
from rosterlake.sources.warehouse import (
    Snapshot,
    Source,
    Transaction,
    Warehouse,
    resolve_snapshot,
    infer_table,
)


class ReportPack:
    """The reports published under `output` for the report date `as_of`."""

    def __init__(self, spark: SparkSession, output: str, as_of: date):
        self._spark = spark
        self._as_of = as_of
        self._store = Warehouse(spark, f"{output}/{as_of}")

    def publish(self, source: Source, names: Collection[str] | None = None) -> None:
        """Publish the standard reports, or those in `names`, from one snapshot of `source`."""
        reports = get_standard_reports(self._as_of)
        if names:
            available = reports | get_optional_reports(self._as_of)
            if unknown := sorted(set(names) - set(available)):
                raise LookupError(
                    f"there is no report {unknown}; choose from {list(available)}"
                )
            reports = {name: available[name] for name in names}

        snapshot = resolve_snapshot(self._spark, source)
        cache_context = (
            nullcontext() if names else _cache_shared_aggregates(self._spark, snapshot)
        )
        with cache_context, self._store.transaction() as txn:
            write_tasks = [
                partial(_write, txn, snapshot, *item) for item in reports.items()
            ]
            run_concurrently(self._spark, write_tasks)

    def folders(self) -> dict[str, str]:
        """Return the Parquet directory of each published report."""
        return {name: folder for name, [folder] in self._store.snapshot().parts.items()}

    def read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(self.folders()[name])

    def row_counts(self) -> DataFrame:
        """Return (`report`, `row_count`) for each published report, using a single file scan."""
        folders = self.folders()
        empty_schema_df = self._spark.read.schema(StructType()).parquet(
            *folders.values()
        )
        file_counts = empty_schema_df.groupBy("_metadata.file_path").count()
        counts = file_counts.selectExpr(
            "split_part(file_path, '/', -3) AS report", "count"
        )
        zero_counts = self._spark.sql(
            "SELECT explode(:names), 0", args={"names": lit(list(folders))}
        )
        return (
            counts.union(zero_counts)
            .groupBy("report")
            .agg(expr("sum(count) AS row_count"))
        )


def _write(txn: Transaction, snapshot: Snapshot, name: str, report: Report) -> None:
    result = report(txn.spark, snapshot)
    txn.replace(infer_table(name, result), result)


@contextmanager
def _cache_shared_aggregates(spark: SparkSession, snapshot: Snapshot) -> Iterator[None]:
    """Cache aggregates shared by several reports; Spark reuses them by matching query plans.

    This saves two shuffles of the performance facts, one scan of the retention facts and
    thirteen scans of staging.
    """
    shared_aggregates = [
        scores.aggregate_scores_by_employee(snapshot.read(spark, PERFORMANCE_FACT)),
        exits.monthly_exits(snapshot.read(spark, RETENTION_FACT)),
        segments.compute_department_measures(snapshot.read(spark, STAGING)),
    ]
    # Let AQE coalesce the cached output, or a few rows would stay spread over all shuffle partitions.
    with overridden(
        spark, {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    ):
        for aggregate in shared_aggregates:
            aggregate.persist()
    try:
        yield
    finally:
        for aggregate in shared_aggregates:
            aggregate.unpersist()


def run_report_pack(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish all standard reports from `source` and return the row count of each."""
    pack = ReportPack(spark, target or new_scratch_path(spark, "reports"), as_of)
    pack.publish(source)
    return pack.row_counts()
