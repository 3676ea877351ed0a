"""Skew-aware joins that stay balanced when one key holds a large share of the rows.

Most reports aggregate before they join, which removes skew. These helpers are for the joins that
must keep every row. The choice of join strategy never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import DataType, StringType, StructType

# Session settings and their defaults: the broadcast size limit in bytes, the maximum rows of one
# key in a single task, and the approximate maximum rows that a task should sort or group.
BROADCAST_BYTES_CONF = "spark.rosterlake.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.rosterlake.hotKeyRows"
TASK_ROWS_CONF = "spark.rosterlake.taskRows"
_DEFAULTS = {
    BROADCAST_BYTES_CONF: 32 * 1024 * 1024,
    HOT_KEY_ROWS_CONF: 100_000,
    TASK_ROWS_CONF: 1_000_000,
}

MAX_HOT_KEYS = 10_000
_BYTES_PER_VALUE = 8
# Per-task sketches are first merged into this many groups, so that no task has to read them all.
_SKETCH_GROUPS = 256
# The maximum copies of one row generated without a shuffle, and by a single task, respectively.
_MAX_INLINE_COPIES = 16
_COPIES_PER_RUN = 2**14


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _estimated_size_sql(column: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's size in bytes in a broadcast row."""
    terms = [str(_BYTES_PER_VALUE)]
    if isinstance(data_type, StringType):
        terms.append(f"coalesce(octet_length({column}), 0)")
    elif isinstance(data_type, StructType):
        terms.extend(
            _estimated_size_sql(f"{column}.`{field.name}`", field.dataType)
            for field in data_type
        )
    return " + ".join(terms)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df`, which should be stored or checkpointed, fits the broadcast limit."""
    row_size_sql = " + ".join(
        _estimated_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    [(size_bytes,)] = df.selectExpr(
        f"coalesce(sum({_BYTES_PER_VALUE} + {row_size_sql}), 0)"
    ).collect()
    return size_bytes <= _get_int_conf(df, BROADCAST_BYTES_CONF)


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint `df` for a sort-merge join, which holds neither side fully in memory.

    Without the hint, Spark estimates from compressed file sizes, so a table with millions of
    employees can look small enough to collect and broadcast.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint `df` for a broadcast join if it fits the limit, and otherwise for a sort-merge join."""
    return broadcast(df) if fits_broadcast(df) else hint_sort_merge_join(df)


def detect_hot_keys(df: DataFrame, key: str) -> Column | None:
    """Return a predicate matching `key` values with too many rows for one task, or None if none.

    A single scan builds mergeable frequent-items sketches, and only those are shuffled. At most
    the `MAX_HOT_KEYS` most frequent keys count as hot. Any other key's share of the rows is then
    at most a small multiple of 1 / `MAX_HOT_KEYS`, which a regular shuffle distributes well.
    """
    key_hash_sql = (
        f"xxhash64(CAST(`{key}` AS {df.schema[key].dataType.simpleString()}))"
    )
    max_tracked = max(MAX_HOT_KEYS, 1000)
    sketch = expr(f"approx_top_k(digest, {MAX_HOT_KEYS}, {max_tracked}) AS frequent")
    hot_keys = (
        df.selectExpr(
            f"{key_hash_sql} AS digest",
            f"spark_partition_id() % {_SKETCH_GROUPS} AS part",
        )
        .groupBy("part")
        .agg(sketch, expr(f"3 * count(*) div {max_tracked} AS overestimate"))
        .selectExpr("inline(frequent)", "overestimate")
        .filter("count > overestimate")
        .groupBy("item")
        .agg(expr("sum(count - overestimate) AS count"))
        .filter(f"count > {_get_int_conf(df, HOT_KEY_ROWS_CONF)}")
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return (
        expr(f"{key_hash_sql} IN ({', '.join(f'{row.item}L' for row in hot_keys)})")
        if hot_keys
        else None
    )


def estimate_task_count(df: DataFrame, times: int = 1) -> int:
    """Estimate a task count for `df`, which should be stored: usually its read parallelism or less.

    The count is always high enough to limit each task to `times` * `TASK_ROWS_CONF` rows. Facts
    compress so well that a task sized by stored or shuffled bytes would hold many millions of them.
    """
    row_count = df.count()
    parallelism = max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
    preferred_tasks = min(
        parallelism, row_count // _get_int_conf(df, HOT_KEY_ROWS_CONF) + 1
    )
    return max(
        preferred_tasks, row_count // (times * _get_int_conf(df, TASK_ROWS_CONF)) + 1
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per `key`; `how` is inner, left or left_anti.

    A small lookup table is broadcast. For a large one, only its hot-key rows are broadcast, so
    those keys are never shuffled, and all other rows use a shuffle join. For a composite or
    null-safe join key, use a struct column.
    """
    return chain_lookup_joins(df, key, (lookup_df, how))


def chain_lookup_joins(
    df: DataFrame, key: str, *joins: tuple[DataFrame, str]
) -> DataFrame:
    """Apply a `lookup_join` per (lookup_df, how) in order, sharing one hot-key scan and shuffle."""
    broadcastable = [fits_broadcast(lookup_df) for lookup_df, _ in joins]
    is_hot = None if all(broadcastable) else detect_hot_keys(df, key)
    regular_df = df if is_hot is None else df.filter(~is_hot)
    for (lookup_df, how), fits in zip(joins, broadcastable):
        regular_df = regular_df.join(
            broadcast(lookup_df) if fits else hint_sort_merge_join(lookup_df), key, how
        )
    if is_hot is None:
        return regular_df
    hot_df = df.filter(is_hot)
    for lookup_df, how in joins:
        hot_df = hot_df.join(broadcast(lookup_df.filter(is_hot)), key, how)
    return regular_df.unionByName(hot_df)


def lookup_join_with_counts(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Deduplicate `df` and apply a `lookup_join`, counting each row's extra duplicates in `copies`.

    `df` should be stored. One shuffle by key, into tasks of bounded size, serves both the count
    and the join. Hot-key rows are partitioned by all their columns instead.
    """

    def count_and_join(subset_df: DataFrame, hinted_lookup_df: DataFrame) -> DataFrame:
        counts_df = subset_df.groupBy(df.columns).agg(expr("count(*) - 1 AS copies"))
        return counts_df.join(hinted_lookup_df, key, how)

    is_hot = detect_hot_keys(df, key)
    regular_df = df if is_hot is None else df.filter(~is_hot)
    joined_df = count_and_join(
        regular_df.repartition(estimate_task_count(df), key),
        broadcast_if_small(lookup_df),
    )
    if is_hot is None:
        return joined_df
    return joined_df.unionByName(
        count_and_join(df.filter(is_hot), broadcast(lookup_df.filter(is_hot)))
    )


def reduce_hot_keys(
    df: DataFrame, key: str, reducer: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return `df` with its hot-key rows pre-aggregated by `reducer`, or deduplicated by default.

    An aggregation combines a hot key's rows map-side. The result can then be shuffled by key,
    and all other rows skip the aggregation's own shuffle.
    """
    is_hot = detect_hot_keys(df, key)
    if is_hot is None:
        return df
    hot_df = df.filter(is_hot)
    return df.filter(~is_hot).unionByName(
        reducer(hot_df) if reducer else hot_df.distinct()
    )


def explode_copies(counts_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, replacing that column with the batch number `run`.

    A row's copies are split into batches of bounded size, which different tasks generate.
    """
    # Unexpanded batches are tiny, so sizing tasks by shuffled bytes would coalesce them.
    num_partitions = int(
        counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    inline_df = counts_df.filter(
        f"copies BETWEEN 1 AND {_MAX_INLINE_COPIES}"
    ).selectExpr("*", "0L AS run")
    split_df = counts_df.filter(f"copies > {_MAX_INLINE_COPIES}").selectExpr(
        "*", f"explode(sequence(0L, (copies - 1) div {_COPIES_PER_RUN})) AS run"
    )
    batch_size_sql = f"least({_COPIES_PER_RUN}, copies - run * {_COPIES_PER_RUN})"
    batches_df = inline_df.union(
        split_df.repartition(num_partitions, *split_df.columns)
    )
    return batches_df.selectExpr(
        "*", f"explode(sequence(1, {batch_size_sql})) AS copy"
    ).drop("copies", "copy")
