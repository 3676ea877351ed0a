"""Sharding by extendible hashing.

A bucket holds the documents whose hash starts with its prefix. A bucket above the byte limit
splits on the next bit, and no other bucket changes, so most shards are stable as the corpus grows.

A bucket id is a single integer: a 1 followed by the bits of its prefix. The root is 1, and the
children of bucket b are 2b and 2b + 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    overlay,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rosterlake.llm.corpus import text_bytes, unwrap_rows, wrap_rows
from rosterlake.operators.skew import lookup_join
from rosterlake.session import checkpointed

SHARD_BYTES = 32 << 20
HASH_BITS = 62
# Extra bits each pass examines beyond the depth at which buckets are expected to fit.
_LOOKAHEAD = 4
# Target number of overflow pages per window partition when numbering rows.
_PAGES_PER_RUN = 4


def key_hash() -> Column:
    """Hash `doc_id`, or the text if the id is null, to a bucket id at the maximum depth."""
    doc_id = col("doc_id").cast("long")
    raw_hash = when(doc_id.isNull(), xxhash64("text")).otherwise(xxhash64(doc_id))
    return (shiftrightunsigned(raw_hash, 64 - HASH_BITS) + (1 << HASH_BITS)).alias(
        "hash"
    )


def _bucket_at_depth(depth: int | str) -> Column:
    return expr(f"shiftright(hash, {HASH_BITS} - {depth})")


def _aggregate_bucket_stats(df: DataFrame, *keys: Column | str) -> DataFrame:
    agg_funcs = {
        "bytes": F.sum,
        "docs": F.sum,
        "largest": F.max,
        "hash": F.min,
        "last_hash": F.max,
    }
    return df.groupBy(*keys).agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )


def _split_levels(
    sizes_df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets that exist from `min_depth` to `max_depth`, with a `splits` flag."""
    deepest_df = _aggregate_bucket_stats(sizes_df, _bucket_at_depth(max_depth))
    levels_df = deepest_df.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    buckets_df = _aggregate_bucket_stats(
        levels_df, "depth", _bucket_at_depth("depth").alias("bucket")
    )
    sibling_window = Window.partitionBy(shiftright("bucket", 1))
    parent_splits = (F.sum("bytes").over(sibling_window) > max_bytes) & (
        F.min("hash").over(sibling_window) < F.max("last_hash").over(sibling_window)
    )
    should_split = (col("bytes") > max_bytes) & (col("hash") < col("last_hash"))
    flagged_df = buckets_df.withColumns(
        {"exists": (col("depth") == min_depth) | parent_splits, "splits": should_split}
    )
    return flagged_df.filter("exists")


def _estimate_depth(n_bytes: int, max_bytes: int) -> int:
    return (n_bytes // max_bytes).bit_length()


def build_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return one row per non-empty bucket: `bucket`, `depth`, `bytes`, `docs` and `largest`.

    Texts are scanned once to get their sizes. Each pass resolves several bits from aggregated
    totals, and only rows in buckets that are still oversized are processed in the next pass.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hashed_df = checkpointed(docs.select(key_hash(), text_bytes().alias("bytes")))
    sizes_df = hashed_df.selectExpr(
        "*", "1L AS docs", "bytes AS largest", "hash AS last_hash"
    )
    largest_bucket_bytes = hashed_df.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    leaf_dfs = []
    while largest_bucket_bytes is not None:
        max_depth = min(
            HASH_BITS,
            min_depth + _estimate_depth(largest_bucket_bytes, max_bytes) + _LOOKAHEAD,
        )
        buckets_df = checkpointed(
            _split_levels(sizes_df, min_depth, max_depth, max_bytes)
        )
        leaf_dfs.append(buckets_df.filter("NOT splits"))
        oversized_df = buckets_df.filter(f"splits AND depth = {max_depth}")
        largest_bucket_bytes = oversized_df.agg(F.max("bytes")).first()[0]
        min_depth = max_depth + 1
        if largest_bucket_bytes is not None:
            bucketed_df = sizes_df.withColumn("bucket", _bucket_at_depth(max_depth))
            sizes_df = checkpointed(
                lookup_join(bucketed_df, oversized_df.select("bucket"), "bucket")
            )
    directory = reduce(DataFrame.unionByName, leaf_dfs)
    return directory.select("bucket", "depth", "bytes", "docs", "largest")


def _join_directory(df: DataFrame, directory: DataFrame, bits: int) -> DataFrame:
    """Join each row to its directory entry, using the leading `bits` of `hash` as the join key.

    The index has about one slot per bucket. Shallow buckets span several slots and deep buckets
    share one, so a single skewed prefix cannot repeatedly double the size of the directory.
    """
    slots = expr(
        f"""if(depth >= {bits}, array(shiftright(bucket, depth - {bits})),
        sequence(shiftleft(bucket, {bits} - depth), shiftleft(bucket + 1, {bits} - depth) - 1))"""
    )
    entries_df = directory.select(
        explode(slots).alias("slot"), struct("*").alias("entry")
    )
    index_df = checkpointed(
        entries_df.groupBy("slot").agg(collect_list("entry").alias("entries"))
    )
    joined_df = lookup_join(
        df.withColumn("slot", _bucket_at_depth(bits)), index_df, "slot"
    )
    entry_expr = f"filter(entries, e -> e.bucket = shiftright(hash, {HASH_BITS} - e.depth))[0] AS entry"
    return joined_df.selectExpr("row", "n_bytes", entry_expr).select(
        "row", "n_bytes", "entry.*"
    )


def _assign_overflow_pages(overflow_df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign rows with identical hashes to overflow pages, salting to spread them across tasks."""
    rows_per_page = greatest(floor(max_bytes / col("largest")), lit(1))
    n_salts = ceil(col("docs") / (rows_per_page * _PAGES_PER_RUN))
    numbered_df = checkpointed(
        overflow_df.withColumn("serial", monotonically_increasing_id())
    )
    salted_df = numbered_df.withColumn("run", pmod(xxhash64("serial"), n_salts))
    rank = row_number().over(Window.partitionBy("bucket", "run").orderBy("serial")) - 1
    page = floor(rank / rows_per_page) * n_salts + col("run")
    return salted_df.withColumn("page", page).drop("serial", "run")


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    directory: DataFrame | None = None,
    gather: bool = False,
) -> DataFrame:
    """Add `shard`, its prefix `depth` and the text's UTF-8 size `n_bytes` to `docs`.

    A shard is named `b` followed by its prefix bits and holds at most `max_bytes` of text, except
    that a single oversized text gets its own shard. Rows with the same id share a shard if they
    fit. Otherwise they cannot be split by hash, so they go to overflow pages named like `b0110-3`.

    Null texts count as zero bytes, rows with a null id are hashed by text, and empty input produces
    no shards. Added columns overwrite those of the same name. `directory`, if given, must have been
    built from the same rows and limit. `gather` repartitions the shards by directory slot.
    """
    if directory is None:
        directory = build_directory(docs, max_bytes)
    is_overflow = (col("bytes") > max_bytes) & (col("docs") > 1)
    n_pages = when(is_overflow, ceil(col("bytes") / max_bytes)).otherwise(1)
    n_shards, n_overflow_buckets = directory.agg(
        F.sum(n_pages), count_if(is_overflow)
    ).first()
    bits = (n_shards or 0).bit_length()
    joined_df = _join_directory(
        wrap_rows(docs, key_hash(), text_bytes().alias("n_bytes")), directory, bits
    )
    assigned_df = joined_df.withColumn("page", lit(None).cast("long"))
    if n_overflow_buckets:
        assigned_df = assigned_df.filter(~is_overflow).unionByName(
            _assign_overflow_pages(joined_df.filter(is_overflow), max_bytes)
        )
    if gather:
        slot = expr(
            f"shiftright(shiftleft(bucket, {HASH_BITS} - depth), {HASH_BITS - bits})"
        )
        assigned_df = assigned_df.repartitionById(
            1 << bits, (slot + zeroifnull("page")).cast("int")
        )
    shard_name = concat_ws("-", overlay(F.bin("bucket"), lit("b"), 1), "page")
    return unwrap_rows(
        assigned_df.withColumn("shard", shard_name), "shard", "depth", "n_bytes"
    )


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard and return the `assign_shards` rows read back from them.

    Shards are written to `<output_dir>/shards/shard=<name>`. `<output_dir>/directory` is written
    last and serves as the completion marker. Neither path may already exist.
    """
    directory = build_directory(docs, max_bytes)
    sharded_df = assign_shards(docs, max_bytes, directory, gather=True)
    sharded_df.write.parquet(f"{output_dir}/shards", partitionBy="shard")
    directory.hint("rebalance").write.parquet(f"{output_dir}/directory")
    written_df = docs.sparkSession.read.schema(sharded_df.schema).parquet(
        f"{output_dir}/shards"
    )
    return written_df.to(sharded_df.schema.toNullable())
