from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rosterlake.llm import queries
from rosterlake.llm.repeats import remove_repeats
from rosterlake.llm.suffix_buckets import compute_bucket_pointers
from tests.helpers import collect_multiset
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    replace_words,
    with_conflicting_columns,
)


def brute_force_remove_repeats(rows, width: int) -> Counter:
    """Return a multiset of (id, size, removed ranges, kept bytes) by counting every byte window."""
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    results = Counter()
    for row, text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                duplicate_mask[i : i + width] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results[
            row[0], len(text), tuple(zip(boundaries[::2], boundaries[1::2])), kept_bytes
        ] += 1
    return results


def removed(docs, *args) -> Counter:
    rows = remove_repeats(docs, *args).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    )


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=120), st.integers(1, 40))
@example([1] * 6, 15)
def test_bucket_pointers_rank_suffixes_by_prefix(byte_values, depth):
    data = bytes(byte_values)
    prefixes = [data[i : i + depth] for i in range(len(data))]
    expected = [sum(other < prefix for other in prefixes) for prefix in prefixes]
    assert (
        compute_bucket_pointers(np.frombuffer(data, np.uint8), depth).tolist()
        == expected
    )


@pytest.mark.parametrize("width, crowded", [(1, 4096), (7, 4096), (16, 4096), (16, 2)])
def test_two_letter_alphabet_matches_brute_force(spark, as_if_large, width, crowded):
    rng = random.Random(width)
    rows = [(i, "".join(rng.choices("aé", k=rng.randrange(40)))) for i in range(60)]
    assert removed(
        make_corpus(spark, rows), width, crowded
    ) == brute_force_remove_repeats(rows, width)


@pytest.mark.parametrize("crowded", [4096, 3])
def test_duplicates_shared_passages_and_overlaps_match_brute_force(
    spark, as_if_large, crowded
):
    base = generate_text(1, 300)
    passage = generate_text(2, 80)
    texts = [
        *[base] * 40,
        *(replace_words(base, 4, seed) for seed in range(15)),
        *(
            f"{generate_text(seed, 50)} {passage[:150]} {generate_text(seed + 50, 50)}"
            for seed in range(10, 40)
        ),
        *(
            f"<{seed}{generate_text(3, 90)[:size]}{seed}>"
            for seed, size in enumerate([199, 200, 201])
        ),
        generate_text(4, 90)[:100],
        generate_text(4, 90)[100:200],
        generate_text(4, 90)[:200],
        "z" * 200,
        "y" * 201,
        "abc" * 2000,
        f"{generate_text(5, 60)}|{generate_text(5, 60)}",
    ]
    rows = list(enumerate(texts))
    assert removed(
        make_corpus(spark, rows), 200, crowded
    ) == brute_force_remove_repeats(rows, 200)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows(60_000)
    rows.append((None, rows[-1][1][-500:]))
    docs = with_conflicting_columns(
        make_corpus(spark, rows), "data", "digest", "kept", "anchor"
    )
    assert removed(docs) == brute_force_remove_repeats(rows, 200)
    assert removed(make_corpus(spark, [])) == Counter()


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()
    expected = Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_remove_repeats(rows, 200)
    )
    assert (
        collect_multiset(queries.repeated_strings(spark, f"{data_dir}/sf0.001"))
        == expected
    )
