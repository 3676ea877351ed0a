from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rosterlake.llm import decontamination, queries
from rosterlake.llm.decontamination import (
    MatchConfig,
    PassageIndex,
    decontaminate,
    flag_leaks,
)
from tests.helpers import collect_multiset
from tests.llm.corpora import (
    by_id,
    make_corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def normalise_text(text: str) -> str:
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def min_edit_distance(item: str, text: str, config: MatchConfig) -> int | None:
    """Return the minimum edit distance of any matching passage, using a full DP table per offset."""
    text_codes = np.array(list(map(ord, text)))
    positions = np.arange(len(text) + 1)
    item_codes = np.array(list(map(ord, item)))
    match_distances = []
    dp_rows = np.zeros((len(item), len(text) + 1), int)
    for length in range(1, len(item) + 1):
        prev_rows = dp_rows[: len(item) - length + 1]
        dp_rows = prev_rows + 1
        dp_rows[:, 1:] = np.minimum(
            dp_rows[:, 1:],
            prev_rows[:, :-1] + (text_codes != item_codes[length - 1 :, None]),
        )
        dp_rows = np.minimum.accumulate(dp_rows - positions, axis=1) + positions
        long_enough = length >= min(len(item), config.passage_chars)
        if long_enough and dp_rows.min() <= config.budgets(np.array(length)):
            match_distances.append(dp_rows.min())
    return min(match_distances, default=None)


def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "q", "q" + text[position]])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [1 << 21, 40])
def test_index_search_matches_brute_force_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng, config = random.Random(5), MatchConfig()
    items = [
        generate_text(i, 30)[: rng.choice([25, 39, 60, 100, 100])].strip()
        for i in range(6)
    ]
    texts = [
        f"{generate_text(i, rng.randrange(8))} {add_typos(rng.choice(items), rng.randrange(14), rng)}"
        for i in range(100, 350)
    ]
    expected = {}
    for item_id, item in enumerate(items):
        for index, text in enumerate(texts):
            edits = min_edit_distance(item, normalise_text(text) + " ", config)
            if edits is not None:
                expected[index, item_id] = edits

    index = PassageIndex(pa.array(range(6)), pa.array(items), config)
    doc_indices, (item_ids, _, _, edits) = index.search(pa.array(texts))
    matches = sorted(
        zip(edits.tolist(), doc_indices.tolist(), item_ids.to_pylist()), reverse=True
    )
    assert {(doc_index, item): edits for edits, doc_index, item in matches} == expected
    assert 60 < len(expected) < 200


@pytest.mark.parametrize("size", [60, 70, 90, 112])
def test_finds_excerpt_at_every_offset(size):
    item = generate_text(1, 70)
    excerpts = [item[offset : offset + size] for offset in range(len(item) - size + 1)]
    texts = [f"{'x' * 20}{excerpt}{'y' * 20}" for excerpt in excerpts]
    index = PassageIndex(pa.array([7]), pa.array([item]), MatchConfig())
    doc_indices, (_, starts, ends, edits) = index.search(pa.array(texts))
    matches = set(
        zip(doc_indices.tolist(), starts.tolist(), ends.tolist(), edits.tolist())
    )
    assert matches >= {(doc_index, 20, 20 + size, 0) for doc_index in range(len(texts))}


def test_finds_long_passage_when_short_passages_exceed_edit_budget():
    item = generate_text(2, 70).replace(" ", "")
    # Synthetic 100-character excerpts with 10 and 11 characters overwritten in the middle.
    texts = [item[33:78] + "x" * edits + item[78 + edits : 133] for edits in (10, 11)]
    index = PassageIndex(pa.array([7]), pa.array([item]), MatchConfig())
    doc_indices, (_, starts, ends, edits) = index.search(pa.array(texts))
    assert set(zip(doc_indices, starts, ends, edits)) == {(0, 0, 100, 10)}


def test_flags_reformatted_and_partial_leaks_with_correct_offsets(spark, as_if_large):
    item = generate_text(1, 70)
    prefix = "Ünrelated 🙂 words. "
    reformatted = item.upper().replace(" ", "!!\n")
    rows = [
        (1, prefix + item + " " + generate_text(2, 50)),
        (2, prefix + reformatted),
        (3, f"{generate_text(3, 20)} {item[90:250]} {generate_text(4, 20)}"),
        (4, f"{generate_text(5, 40)} {item[:60]}"),
        (5, f"{item[60:120]} {generate_text(6, 40)}"),
        (6, f"{generate_text(5, 40)} {item[:40]}"),
        (7, f"{item[40:80]} {generate_text(6, 40)}"),
    ]
    benchmark_df = make_benchmark(
        spark, [(7, item), (8, generate_text(2, 50)), (9, generate_text(9, 40))]
    )
    actual = by_id(
        flag_leaks(
            make_corpus(spark, rows, partitions=1), benchmark_df, block_bytes=400
        )
    )
    assert [actual[i].contaminated for i in range(1, 8)] == [True] * 5 + [False] * 2
    assert [leak.item_id for leak in actual[1].leaks] == [7, 8]
    assert tuple(actual[1].leaks[0]) == (7, len(prefix), len(prefix + item), 0)
    assert tuple(actual[2].leaks[0]) == (7, len(prefix), len(prefix + reformatted), 0)


def test_handles_edge_cases_in_corpus_and_benchmark(spark):
    rows = make_edge_case_rows()
    long_text_suffix = rows[-1][1][-300:]
    reused_id_text = rows[6][1]
    benchmark_df = make_benchmark(
        spark,
        [
            (1, long_text_suffix),
            (1, long_text_suffix),
            (None, reused_id_text),
            (2, None),
            (3, ""),
            (4, "ka"),
        ],
    )
    docs = with_conflicting_columns(make_corpus(spark, rows), "leaks", "item_id")
    flagged = flag_leaks(docs, benchmark_df).collect()
    assert len(flagged) == len(rows) and {row.item_id for row in flagged} == {"mine"}
    leaks_by_text = {
        row.text: [leak.item_id for leak in row.leaks]
        for row in flagged
        if row.contaminated
    }
    assert leaks_by_text == {rows[-1][1]: [1], reused_id_text: [None]}
    assert collect_multiset(decontaminate(docs, benchmark_df)) == collect_multiset(
        docs.filter("source IS DISTINCT FROM 'books'")
    )


def test_handles_empty_tables(spark):
    docs = make_corpus(spark, [(1, generate_text(1, 50))])
    assert not flag_leaks(docs, make_benchmark(spark, [])).first().contaminated
    assert (
        flag_leaks(
            make_corpus(spark, []), make_benchmark(spark, [(1, generate_text(1, 50))])
        ).count()
        == 0
    )


def test_sample_corpus_leaks_match_substring_search(spark, sample_tables):
    docs, benchmark_df = (
        spark.read.parquet(f"{sample_tables}/{t}.parquet")
        for t in ("documents", "benchmark")
    )
    doc_texts = {row.doc_id: normalise_text(row.text) for row in docs.collect()}
    item_texts = {
        row.item_id: normalise_text(row.text) for row in benchmark_df.collect()
    }
    expected = {
        (doc, item)
        for doc in doc_texts
        for item in item_texts
        if item_texts[item] in doc_texts[doc]
    }
    result = queries.benchmark_leaks(spark, sample_tables).collect()
    assert (
        {(row.doc_id, leak.item_id) for row in result for leak in row.leaks}
        == expected
        != set()
    )
