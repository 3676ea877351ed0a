"""Near-duplicate detection using weighted MinHash LSH over TF-IDF shingles.

Documents with the same band key share an LSH bucket, whose *leader* is the member with the lowest
rarity. All documents that share a bucket with a leader form its *candidate group*, so every
candidate pair falls in some group without the pairs being materialised. Groups are verified with
exact weighted Jaccard similarity in *tiles* of bounded size:

1. Each group forms one or more tiles that all include the leader. Tiles emit similarity edges.
2. If a group spans several tiles, any missing edge must involve a member outside its largest
   duplicate class. Only those members are compared against the rest of the group.

The cost of a group of duplicates is therefore linear in its size, and no candidate is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from rosterlake.llm import arrays
from rosterlake.llm.components import find_connected_components
from rosterlake.llm.corpus import (
    document_id,
    checkpoint_and_free_shuffles,
    split_by_id_uniqueness,
    unwrap_rows,
    wrap_rows,
)
from rosterlake.llm.shingle_weights import BUCKET_BYTES, build_shared_vectors
from rosterlake.llm.weighted_minhash import WeightedSets
from rosterlake.operators.skew import broadcast_if_small, lookup_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    With 20 bands of 5 samples, a pair with similarity 0.8 is a candidate with probability 0.9996.
    `tile_shingles` and `bucket_bytes` limit memory use per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    rows: int = 5
    tile_shingles: int = 200_000
    bucket_bytes: int = BUCKET_BYTES


def _compute_signatures(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_band_keys(shingles: pa.Array, weights: pa.Array) -> pa.Array:
        keys = WeightedSets.of(shingles, weights).band_keys(config.bands, config.rows)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * config.bands, keys.ravel()
        )

    size = expr("octet_length(weights) div 4 AS size")
    return vectors.select(
        "doc_id",
        "rarity",
        size,
        compute_band_keys("shingles", "weights").alias("bands"),
    )


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return `leader`, `doc_id` and `size` for each non-leader member of each candidate group."""
    members = signatures.select(
        "doc_id", "rarity", "size", explode("bands").alias("band")
    )
    # Encode rarity (six digits) and then the id as one number so a hash aggregate can minimise it.
    rank = expr(f"CAST(rarity * 1e6 AS DECIMAL(7, 0)) * {1 << 64} + doc_id")
    leader = min_by("doc_id", rank).alias("leader")
    buckets = members.groupBy("band").agg(leader, count("*").alias("members"))
    leaders = checkpoint_and_free_shuffles(
        buckets.filter("members > 1").drop("members")
    )
    candidates = members.join(leaders, "band").filter("doc_id != leader")
    return candidates.select("leader", "doc_id", "size").distinct()


def _block(block_count_col: str) -> Column:
    return pmod(xxhash64("leader", "doc_id"), col(block_count_col))


def _explode_block_ids(block_count_col: str) -> Column:
    return explode(sequence(lit(0), col(block_count_col) - 1))


def _find_similarity_edges(
    tiles: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Compare documents within each tile and return (`node`, `parent`) edges.

    `tiles` has columns `tile`, `doc_id`, `label` and `turn` (probe order; null for non-probes).
    """

    def find_tile_edges(tile: pa.RecordBatch) -> np.ndarray:
        labels = tile["label"].to_numpy()
        probe_order = tile["turn"].fill_null(-1).to_numpy()
        probes = np.argsort(probe_order, kind="stable")[
            np.count_nonzero(probe_order < 0) :
        ]
        merged_labels = WeightedSets.of(tile["shingles"], tile["weights"]).linked(
            labels, probes, threshold
        )
        return np.stack([labels, merged_labels])[:, labels != merged_labels]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_tile: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*pending_tile, batch])
            offsets = arrays.find_run_offsets(
                *(field.to_numpy() for field in rows["tile"].flatten())
            )
            *complete_tiles, last_tile = (
                rows[start:end] for start, end in zip(offsets, offsets[1:])
            )
            pending_tile = [last_tile]
            if complete_tiles:
                yield pa.record_batch(
                    list(np.hstack([find_tile_edges(t) for t in complete_tiles])),
                    ["node", "parent"],
                )
        for tile in pending_tile:
            yield pa.record_batch(list(find_tile_edges(tile)), ["node", "parent"])

    tile_vectors = vectors.select("doc_id", "shingles", "weights").join(
        tiles.hint("merge"), "doc_id"
    )
    sorted_vectors = tile_vectors.repartition("tile").sortWithinPartitions("tile")
    return sorted_vectors.mapInArrow(process_batches, "node long, parent long")


def _build_tile_rows(
    df: DataFrame, label_col: str, probe_order: int | None
) -> DataFrame:
    tile = struct("leader", "block", "side").alias("tile")
    return df.select(
        tile,
        "doc_id",
        col(label_col).alias("label"),
        lit(probe_order).cast("int").alias("turn"),
    )


def _build_leader_tiles(candidates: DataFrame, block_counts: DataFrame) -> DataFrame:
    members = candidates.join(block_counts, "leader").withColumn(
        "block", _block("blocks")
    )
    leaders = block_counts.withColumn("block", _explode_block_ids("blocks")).withColumn(
        "doc_id", col("leader")
    )
    leader_rows, member_rows = (
        df.withColumn("side", lit(0)) for df in (leaders, members)
    )
    return _build_tile_rows(leader_rows, "doc_id", 0).union(
        _build_tile_rows(member_rows, "doc_id", 1)
    )


def _build_unmatched_tiles(
    candidates: DataFrame, classes: DataFrame, tile_shingles: int
) -> DataFrame:
    """Build tiles that use the members outside a group's largest class as probes.

    Each block of probes is paired with each block of the whole candidate group.
    """
    labelled = candidates.join(
        classes.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    members = checkpoint_and_free_shuffles(
        labelled.withColumn("label", coalesce("parent", "doc_id"))
    )
    classes = members.groupBy("leader", "label").agg(F.sum("size").alias("size"))
    largest_classes = classes.groupBy("leader").agg(
        F.max(struct("size", "label"))["label"].alias("largest"),
        ceil((F.sum("size") - F.max("size")) / tile_shingles).alias("sides"),
    )
    multi_class_groups = members.join(
        checkpoint_and_free_shuffles(largest_classes.filter("sides > 0")), "leader"
    )
    unmatched = multi_class_groups.filter("label != largest").withColumn(
        "side", _block("sides")
    )
    probes = unmatched.withColumn("block", _explode_block_ids("blocks"))
    targets = multi_class_groups.withColumn("block", _block("blocks")).withColumn(
        "side", _explode_block_ids("sides")
    )
    return _build_tile_rows(probes, "label", 0).union(
        _build_tile_rows(targets, "label", None)
    )


def _find_cluster_roots(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `doc_id` and `parent` (the minimum id in its class) for every non-root document."""
    threshold = config.threshold
    tile_shingles = config.tile_shingles
    shared_vectors = build_shared_vectors(
        docs, config.shingle_words, threshold, config.bucket_bytes
    )
    vectors = checkpoint_and_free_shuffles(shared_vectors)
    candidates = checkpoint_and_free_shuffles(
        _build_candidate_groups(
            checkpoint_and_free_shuffles(_compute_signatures(vectors, config))
        )
    )
    block_counts = checkpoint_and_free_shuffles(
        candidates.groupBy("leader").agg(
            ceil(F.sum("size") / tile_shingles).alias("blocks")
        )
    )
    classes = find_connected_components(
        _find_similarity_edges(
            _build_leader_tiles(candidates, block_counts), vectors, threshold
        )
    )
    large_groups = block_counts.filter("blocks > 1")
    if not large_groups.isEmpty():
        large_group_members = checkpoint_and_free_shuffles(
            candidates.join(large_groups, "leader")
        )
        member_vectors = vectors.join(
            broadcast_if_small(large_group_members.select("doc_id")),
            "doc_id",
            "left_semi",
        )
        extra_edges = checkpoint_and_free_shuffles(
            _find_similarity_edges(
                _build_unmatched_tiles(large_group_members, classes, tile_shingles),
                member_vectors,
                threshold,
            )
        )
        if not extra_edges.isEmpty():
            classes = find_connected_components(classes.union(extra_edges))
    return classes.withColumnRenamed("node", "doc_id")


def assign_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate class.

    Returns `doc_id`, `class_id` (the minimum id in the class) and `kept` (true for that id).

    Two documents are linked if the weighted Jaccard similarity of their shingles is at least the
    threshold, and each connected component is a class. Words are lowercased runs of letters and
    digits. A text shorter than a shingle counts as one shingle. A text without words matches only
    exact duplicates, and null is treated as empty. Long texts are not truncated.

    Rows that share an id are treated as one document with their shingles combined. A row with a
    null id has no class and is kept. Other columns are ignored, and empty input gives empty output.
    """
    with_roots = docs.select(document_id()).join(
        _find_cluster_roots(docs, config), "doc_id", "left"
    )
    return with_roots.selectExpr(
        "doc_id", "coalesce(parent, doc_id) AS class_id", "parent IS NULL AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the original rows kept by `assign_duplicate_classes`, deduplicated on id and text."""
    duplicate_ids = _find_cluster_roots(docs, config).select("doc_id")
    rows, non_unique_rows = split_by_id_uniqueness(
        wrap_rows(docs, document_id(), xxhash64("text").alias("digest"))
    )
    if non_unique_rows is not None:
        rank = row_number().over(Window.partitionBy("doc_id", "digest").orderBy(lit(0)))
        rows = rows.unionByName(
            non_unique_rows.withColumn("rank", rank).filter("rank = 1").drop("rank")
        )
    return unwrap_rows(lookup_join(rows, duplicate_ids, "doc_id", "left_anti"))
