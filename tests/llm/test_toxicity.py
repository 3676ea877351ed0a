from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm import queries
from rosterlake.llm.segments import ExtremeValueModel, find_maximal_segments
from rosterlake.llm.toxicity import THRESHOLD, fit_toxicity
from tests.helpers import collect_multiset
from tests.llm.corpora import (
    by_id,
    make_corpus,
    make_edge_case_rows,
    generate_text,
    replace_words,
    with_conflicting_columns,
)

# Made-up insults.
INSULTS = ["grumbox", "snarfle", "blorkish"]


def generate_toxic_text(seed: int, word_count: int = 80) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, word_count).split()
    for _ in range(3):
        words.insert(rng.randrange(word_count), rng.choice(INSULTS))
    return " ".join(words)


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_toxic_text(i) if i % 6 == 0 else generate_text(i, 80))
        for i in range(600)
    ]
    benign_prefix = "ka lo harmless mi ne "
    rows += [
        (6 * i, benign_prefix + replace_words(generate_toxic_text(0), 1, i))
        for i in range(200, 260)
    ]
    labels = [(i, int(i % 6 == 0)) for i, _ in rows] + [
        (6, 0),
        (7, None),
        (None, 1),
        (9999, 1),
    ]
    return fit_toxicity(make_corpus(spark, rows), make_labels(spark, labels))


def brute_force_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    candidates = [
        (sum(scores[i:j]), i - j, i) for j in range(len(scores) + 1) for i in range(j)
    ]
    score, negated_length, start = max(candidates, default=(0, 0, 0))
    if score <= 0:
        return []
    end = start - negated_length
    best_segment = (offset + start, offset + end, score)
    return [
        *brute_force_maximal_segments(scores[:start], offset),
        best_segment,
        *brute_force_maximal_segments(scores[end:], offset + end),
    ]


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores)) == brute_force_maximal_segments(
        scores
    )


def test_extreme_value_model_predicts_tail_frequency_of_random_scores():
    noise = np.random.default_rng(1).normal(-1, 1, 400_000)
    scores = np.array([segment.score for segment in find_maximal_segments(noise)])
    null_model = ExtremeValueModel.fit(scores, len(noise))
    assert null_model.rate * len(noise) * np.exp(
        -null_model.decay * 2
    ) == pytest.approx((scores > 2).sum(), rel=0.4)
    assert (
        null_model.surprises([0.2, 6.0], 100)[0]
        == 0
        < null_model.surprises([0.2, 6.0], 100)[1]
    )
    assert null_model.surprises([6.0], 10**7) == [0]


def test_classifies_unseen_documents(spark, model):
    rows = [
        (i, generate_toxic_text(i) if i % 2 else generate_text(i, 80))
        for i in range(5000, 5200)
    ]
    scored_rows = model.score(make_corpus(spark, rows)).collect()
    assert all((row.score >= THRESHOLD) == bool(row.doc_id % 2) for row in scored_rows)


def test_finds_all_toxic_passages_in_long_document(spark, model):
    passages = ["GRUMBOX, snarfle", "blorkish snarfle ka grumbox grumbox"]
    text = f"🙂 {generate_text(1, 100_000)} {passages[0]} {generate_text(2, 100_000)} {passages[1]}"
    rows = by_id(
        model.score(
            make_corpus(
                spark, [(0, "ka"), (1, text), (2, generate_text(3, 200_000))], 1
            )
        )
    )
    assert [
        text[passage.start : passage.end] for passage in rows[1].passages
    ] == passages
    assert rows[1].score >= THRESHOLD > rows[2].score


def test_benign_words_in_toxic_near_duplicates_are_not_learned_as_toxic(spark, model):
    assert (
        model.score(make_corpus(spark, [(1, f"{generate_text(7000, 80)} harmless")]))
        .first()
        .score
        < 0.3
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = with_conflicting_columns(
        make_corpus(spark, [*make_edge_case_rows(), (None, generate_toxic_text(1))]),
        "score",
        "original",
    )
    assert all(0 <= row.score <= 1 for row in model.score(docs).collect())
    assert collect_multiset(model.keep_clean(docs)) == collect_multiset(
        docs.filter(~docs.text.eqNullSafe(generate_toxic_text(1)))
    )
    assert model.score(make_corpus(spark, [])).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0), (4, 0), (5, 0)]])
def test_model_without_positive_labels_retains_all_documents(spark, labels):
    docs = with_conflicting_columns(
        make_corpus(spark, make_edge_case_rows(100)), "toxic", "fold"
    )
    assert (
        fit_toxicity(docs, make_labels(spark, labels)).keep_clean(docs).count()
        == docs.count()
    )


def test_held_out_predictions_match_sample_labels(spark, data_dir):
    result = queries.toxicity_scores(spark, f"{data_dir}/sf0.1").filter("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    # Exclude low-quality documents derived from toxic text: they stay labeled toxic even if no insult remains.
    labeled_df = result.join(labels, "doc_id").filter("quality = 1 OR toxic = 0")
    confusion_matrix = collect_multiset(labeled_df.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] > 20 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )
