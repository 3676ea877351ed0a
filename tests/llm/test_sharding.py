from __future__ import annotations

import random
from collections import Counter, defaultdict

from rosterlake.llm.sharding import assign_shards, key_hash, write_shards
from tests.helpers import collect_multiset
from tests.llm.corpora import make_corpus, make_edge_case_rows, with_conflicting_columns


def make_variable_size_rows(count: int) -> list[tuple]:
    rng = random.Random(1)
    return [(i, "é" * int(rng.paretovariate(1.2) * 10)) for i in range(count)]


def reference_extendible_hashing(
    entries: list[tuple], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    """Assign (id, hash bits, byte size) entries to shards using standard extendible hashing."""
    if len(entries) <= 1 or sum(size for _, _, size in entries) <= max_bytes:
        return {doc_id: f"b{prefix}" for doc_id, _, _ in entries}
    child_assignments = (
        reference_extendible_hashing(
            [e for e in entries if e[1][len(prefix)] == bit], max_bytes, prefix + bit
        )
        for bit in "01"
    )
    return next(child_assignments) | next(child_assignments)


def collect_shard_contents(sharded_df) -> dict[str, list[int]]:
    sizes_by_shard = defaultdict(list)
    for row in sharded_df.collect():
        sizes_by_shard[row.shard].append(len((row.text or "").encode()))
    return sizes_by_shard


def test_only_oversized_buckets_split(spark, as_if_large):
    docs = make_corpus(spark, make_variable_size_rows(1500))
    hashed_rows = docs.select("doc_id", "text", key_hash()).collect()
    entries = [
        (row.doc_id, bin(row.hash)[3:], len(row.text.encode())) for row in hashed_rows
    ]
    rows = assign_shards(docs, max_bytes=1500).collect()
    assert {row.doc_id: row.shard for row in rows} == reference_extendible_hashing(
        entries, 1500
    )
    assert len(rows) == 1500 and all(row.depth == len(row.shard) - 1 for row in rows)


def test_corpus_growth_moves_documents_only_to_child_shards(spark):
    before, after = (
        dict(
            assign_shards(make_corpus(spark, make_variable_size_rows(n)), 9000)
            .select("doc_id", "shard")
            .collect()
        )
        for n in (900, 1000)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert sum(after[doc_id] == shard for doc_id, shard in before.items()) > 500


def test_duplicate_rows_fill_overflow_pages(spark):
    docs = make_corpus(
        spark, [(i, "x" * 30) for i in range(400)] + [(7, "x" * 30)] * 200
    )
    sizes_by_shard = collect_shard_contents(assign_shards(docs, max_bytes=300))
    assert (
        max(map(sum, sizes_by_shard.values())) <= 300
        and sum(map(len, sizes_by_shard.values())) == 600
    )
    assert 21 <= sum("-" in name for name in sizes_by_shard) <= 27


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    docs = with_conflicting_columns(
        make_corpus(spark, make_edge_case_rows()), "hash", "bucket", "shard", "bytes"
    )
    stored_df = write_shards(docs, str(tmp_path), max_bytes=400)
    assert collect_multiset(
        stored_df.drop("shard", "depth", "n_bytes")
    ) == collect_multiset(docs.drop("shard"))
    sizes_by_shard = collect_shard_contents(stored_df)
    assert all(
        sum(sizes) <= 400 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    file_counts = Counter(
        path.parent.name for path in tmp_path.glob("shards/*/*.parquet")
    )
    assert file_counts == {f"shard={name}": 1 for name in sizes_by_shard}


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(make_corpus(spark, []), str(tmp_path)).count() == 0
