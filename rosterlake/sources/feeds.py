"""Read incoming Parquet files as a streaming DataFrame."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from rosterlake.schema import Table
from rosterlake.sources.files import Folder

# A backlog is processed in micro-batches of this size, so a restart reprocesses at most one.
BYTES_PER_BATCH = 256 * 1024**3


def read_feed(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of `table` from the Parquet folder or single file at `path`.

    Each micro-batch is limited to `files_per_batch` files if given, or else to `BYTES_PER_BATCH`.
    """
    if Folder(spark, path).is_file():
        # Spark streams only from a folder or a glob, so convert the file path to a glob.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    # By default Spark skips files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(path)
