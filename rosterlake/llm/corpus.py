"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from rosterlake.llm.arrays import iter_chunks
from rosterlake.operators.skew import lookup_join
from rosterlake.session import checkpointed, overridden

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitised_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def row_key() -> Column:
    """Build a join key from `doc_id` and a text hash to disambiguate null or duplicate ids."""
    return struct(document_id(), xxhash64("text").alias("digest")).alias("key")


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Return whether the id string's CRC-32 modulo `num_folds` is `fold_index`; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


def wrap_rows(docs: DataFrame, *temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `temp_cols`."""
    return docs.select(struct("*").alias("row"), *temp_cols)


def unwrap_rows(df: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the `row` struct created by `wrap_rows` and append `added_cols`."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *added_cols
    )


def split_by_id_uniqueness(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those with a unique, non-null `doc_id` and the rest (None if empty).

    The check reads only the ids, so texts are not shuffled when all ids are valid.
    """
    id_counts = df.groupBy("doc_id").count()
    invalid_ids = checkpoint_and_free_shuffles(
        id_counts.where("count > 1 OR doc_id IS NULL").select("doc_id")
    )
    if invalid_ids.isEmpty():
        return df, None
    non_null_id_rows = df.where("doc_id IS NOT NULL")
    invalid_id_rows = df.where("doc_id IS NULL").unionByName(
        lookup_join(non_null_id_rows, invalid_ids, "doc_id")
    )
    return (
        lookup_join(non_null_id_rows, invalid_ids, "doc_id", "left_anti"),
        invalid_id_rows,
    )


def with_text_fields(
    docs: DataFrame,
    compute_fn: Callable[[pa.Array], pa.StructArray],
    fields: pa.StructType,
) -> DataFrame:
    """Apply `compute_fn` to the texts in chunks and add the resulting `fields` to `docs`."""

    @arrow_udf(from_arrow_type(fields))
    def compute_fields(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute_fn(chunk) for _, chunk in iter_chunks(texts)])

    # Mark the UDF nondeterministic so a downstream filter on one field doesn't evaluate it twice.
    fields_col = compute_fields.asNondeterministic()(sanitised_text()).alias("fields")
    wrapped_df = wrap_rows(docs, fields_col).select("row", "fields.*")
    return unwrap_rows(wrapped_df, *(field.name for field in fields))


def to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema)


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and immediately clean up its upstream shuffle files."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # Spark reads this setting when a DataFrame is created, so create a new one here.
        return checkpointed(df.select("*"))
