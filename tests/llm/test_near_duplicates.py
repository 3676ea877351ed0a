from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rosterlake.llm import parcels, queries, shingle_weights
from rosterlake.llm.components import find_connected_components
from rosterlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_duplicate_classes,
)
from rosterlake.llm.weighted_minhash import consistent_samples
from tests.helpers import collect_multiset, get_query_plan, collect_rows
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    replace_words,
    with_conflicting_columns,
)


def least_connected(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_classes(rows) -> dict[int, int]:
    """Compute the expected duplicate classes from all-pairs weighted Jaccard similarity."""
    counts = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\W_]+", text.lower())
        counts[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        )
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    n = len(rows) + 1
    idf = {shingle: 1 + math.log(n / count, n) for shingle, count in doc_freq.items()}
    totals = {
        doc: sum(tf * idf[s] for s, tf in shingles.items())
        for doc, shingles in counts.items()
    }

    def is_similar(a: int, b: int) -> bool:
        intersection = sum(
            min(counts[a][s], counts[b][s]) * idf[s]
            for s in counts[a].keys() & counts[b].keys()
        )
        return intersection >= 0.8 * (totals[a] + totals[b] - intersection)

    return least_connected(
        counts, [pair for pair in combinations(counts, 2) if is_similar(*pair)]
    )


def collect_classes(df) -> dict[int, int]:
    return {row.doc_id: row.class_id for row in df.collect()}


@pytest.mark.parametrize("scale", [1.0, 1.25, 3.0])
def test_minhash_collision_rate_matches_weighted_jaccard(scale):
    rng = np.random.default_rng(4)
    elements = np.arange(400)
    a = rng.uniform(0.5, 5, 400).astype(np.float32)
    b = a * np.float32(scale) * (elements >= 40)
    collisions = consistent_samples(elements, a, 4000) == consistent_samples(
        elements[40:], b[40:], 4000
    )
    assert collisions.mean() == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.025
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, i) for i in range(300, 400)), (5, 5)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    expected = least_connected({node for edge in edges for node in edge}, edges)
    components_df = find_connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    )
    assert sorted(collect_rows(components_df)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(tile_shingles=1500, bucket_bytes=3000)],
)
def test_classes_match_brute_force_across_tile_and_bucket_sizes(
    spark, as_if_large, monkeypatch, similarity
):
    monkeypatch.setattr(parcels, "FAN_OUT", 32)
    base = generate_text(1, 150)
    footer = generate_text(2, 60)
    revisions = [generate_text(3, 200)]
    for step in range(8):
        revisions.append(replace_words(revisions[-1], 3, 900 + step))
    variants = [replace_words(base, 1 + seed % 6, seed) for seed in range(60)]
    texts = [
        *[base] * 50,
        *variants,
        *(
            replace_words(variant, 1, 100 + seed)
            for seed, variant in enumerate(variants)
        ),
        *revisions,
        *(f"{generate_text(seed, 40)} {footer}" for seed in range(200, 230)),
        generate_text(4, 50),
        generate_text(4, 50).upper().replace(" ", ",\n"),
        " ".join([generate_text(4, 50)] * 3),
    ]
    rows = list(zip(random.Random(2).sample(range(-500, 500), len(texts)), texts))
    assert collect_classes(
        assign_duplicate_classes(make_corpus(spark, rows), similarity)
    ) == brute_force_classes(rows)


def test_handles_edge_cases(spark):
    rows = make_edge_case_rows()
    long_id, long_text = rows[-1][:2]
    rows += [
        (10, replace_words(long_text, 300, 1)),
        (11, rows[3][1]),
        (12, "?"),
        (13, "!"),
        (14, "12."),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, rows), "parent", "digest", "rank", "class_id"
    )
    duplicate_of = {2: 1, long_id: 10, 11: 4, 14: 3}
    expected = Counter(
        (row[0], duplicate_of.get(row[0], row[0]), row[0] not in duplicate_of)
        for row in rows
    )
    assert collect_multiset(assign_duplicate_classes(docs)) == expected
    assert collect_multiset(drop_near_duplicates(docs)) == Counter(
        {row for row in collect_rows(docs) if row[0] not in duplicate_of}
    )


def test_distinct_short_texts_are_not_merged_in_large_bucket(spark, monkeypatch):
    monkeypatch.setattr(shingle_weights, "_MIN_BUCKETS", 1)
    titles_df = spark.range(300_000).selectExpr(
        "id AS doc_id",
        "concat(if(id % 2 = 0, 'page ', 'this is page no '), id) AS text",
    )
    classes_df = assign_duplicate_classes(
        titles_df, SimilarityConfig(bucket_bytes=1 << 30)
    )
    assert classes_df.filter("NOT kept").count() == 0


def test_drops_duplicates_without_shuffle_when_ids_are_unique(spark, capsys):
    deduplicated_df = drop_near_duplicates(
        make_corpus(spark, [(i, generate_text(i % 4, 30)) for i in range(6)])
    )
    assert "Exchange hashpartitioning" not in get_query_plan(deduplicated_df, capsys)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 2, 3]


def test_handles_empty_and_single_row_tables(spark):
    assert assign_duplicate_classes(make_corpus(spark, [])).count() == 0
    assert collect_rows(
        assign_duplicate_classes(make_corpus(spark, [(3, generate_text(1, 9))]))
    ) == [(3, 3, True)]


def test_sample_corpus_classes_match_brute_force(spark, data_dir):
    expected = brute_force_classes(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()
    )
    assert (
        collect_classes(queries.near_duplicate_classes(spark, f"{data_dir}/sf0.001"))
        == expected
    )
    assert len(set(expected.values())) < len(expected)
