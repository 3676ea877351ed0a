from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from rosterlake.llm import queries
from rosterlake.llm.language_id import (
    DistributedLanguageIdentifier,
    hash_suffixes,
    fit_languages,
)
from rosterlake.operators.skew import BROADCAST_BYTES_CONF
from rosterlake.session import overridden
from tests.llm.corpora import (
    by_id,
    make_corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {"aa": "ka lo mi ne su ta".split(), "bb": "ak ol mi én üs at".split()}


def make_labelled_rows(seeds: range) -> list[tuple]:
    langs = list(SYLLABLES)
    return [
        (i, generate_text(i, 20 + i % 60, SYLLABLES[langs[i % 2]]), langs[i % 2])
        for i in seeds
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_languages(
        make_corpus(spark, make_labelled_rows(range(1200))), order=3, reject_rate=0.02
    )


def trigrams(text: str) -> list[str]:
    padded = f"\1\1{text} "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def kneser_ney(counts: Counter):
    """Build a reference n-gram probability function using recursive Kneser-Ney smoothing."""
    if not next(iter(counts)):
        return lambda ngram: 2**-16
    lower_order_prob = kneser_ney(Counter(ngram[1:] for ngram in counts))
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )

    def probability(ngram: str) -> float:
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return lower_order_prob(ngram[1:])
        return (
            max(counts[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob(ngram[1:])
        ) / sum(context_counts)

    return probability


def test_cross_entropy_matches_reference_kneser_ney(spark, identifier):
    training_texts = [
        text for _, text, lang in make_labelled_rows(range(1200)) if lang == "bb"
    ]
    probability = kneser_ney(
        Counter(ngram for text in training_texts for ngram in trigrams(text))
    )
    expected = np.mean(
        [-math.log2(probability(ngram)) for ngram in trigrams("akén üsat q olol mika")]
    )
    row = identifier.identify(
        make_corpus(spark, [(1, "AKÉN, üsat 12 q -- olol mika")])
    ).first()
    assert (row.lang_pred, row.cross_entropy) == ("bb", pytest.approx(expected))


def test_model_keeps_all_ngrams_regardless_of_language_count(spark):
    text = "".join(chr(0x4E00 + i) for i in range(5000))
    rows = [(0, text, "wide"), *((i, "ka", f"l{i}") for i in range(1, 200))]
    model = fit_languages(make_corpus(spark, rows), order=3).models["wide"]
    expected = [
        len({ngram[-order:] for ngram in trigrams(text)}) for order in (1, 2, 3)
    ]
    assert [len(ngram_table.hashes) for ngram_table, _ in model.levels] == expected


def test_distributed_identifier_matches_broadcast_identifier(spark, identifier):
    unknown_lang_rows = [
        (7, generate_text(7, 40, "wy qu xe ka zj".split())),
        (8, "\u0301"),
    ]
    rows = (
        make_labelled_rows(range(2000, 2100))
        + unknown_lang_rows
        + make_edge_case_rows()
    )
    docs = with_conflicting_columns(make_corpus(spark, rows), "score", "fields", "gram")
    tied_docs = make_corpus(spark, [(1, "same words", "zz"), (2, "same words", "mm")])
    with overridden(spark, {BROADCAST_BYTES_CONF: 0}):
        distributed = fit_languages(
            make_corpus(spark, make_labelled_rows(range(1200))),
            order=3,
            reject_rate=0.02,
        )
        actual = distributed.identify(docs).orderBy("doc_id", "text").collect()
        tie_predictions = {
            (row.lang_pred, row.score)
            for row in fit_languages(tied_docs).identify(tied_docs).collect()
        }
        assert distributed.identify(make_corpus(spark, [])).count() == 0
    expected = identifier.identify(docs).orderBy("doc_id", "text").collect()
    assert (
        isinstance(distributed, DistributedLanguageIdentifier)
        and distributed.limits == identifier.limits != {}
    )
    assert [row.asDict() for row in actual] == [
        pytest.approx(row.asDict()) for row in expected
    ]
    assert tie_predictions == {("mm", 0.5)}


def test_model_probabilities_sum_to_one(spark):
    models = fit_languages(
        make_corpus(spark, make_labelled_rows(range(50))), order=3
    ).models
    for context in ("ka", " l", "zz"):
        ngrams = np.array(
            [[*map(ord, context), code] for code in range(1 << 16)], np.uint32
        )
        assert models["aa"].probabilities(hash_suffixes(ngrams)).sum() == pytest.approx(
            1
        )


def test_rejects_unknown_languages_with_low_false_rejection_rate(spark, identifier):
    unknown_lang_rows = [
        (i, generate_text(i, 40, "wy qu xe ka zj".split())) for i in range(50)
    ]
    rows = identifier.identify(
        make_corpus(spark, make_labelled_rows(range(2000, 2600)) + unknown_lang_rows)
    ).collect()
    known_lang_rows = [row for row in rows if row.lang]
    assert all(row.lang_pred == row.lang and row.score > 0.9 for row in known_lang_rows)
    assert sum(row.rejected for row in known_lang_rows) < 0.08 * len(known_lang_rows)
    assert all(
        row.rejected and row.lang_pred in SYLLABLES for row in rows if not row.lang
    )


def test_handles_edge_cases_and_empty_tables(spark):
    docs = with_conflicting_columns(
        make_corpus(spark, make_edge_case_rows()), "score", "spare", "gram"
    )
    rows = fit_languages(docs).identify(docs).collect()
    prediction_counts = Counter((row.lang_pred, row.score, row.gram) for row in rows)
    assert prediction_counts == {("und", 0, "mine"): 4, ("aa", 1, "mine"): 7}
    untrained = fit_languages(make_corpus(spark, []))
    assert {row.lang_pred for row in untrained.identify(docs).collect()} == {"und"}
    assert untrained.identify(make_corpus(spark, [])).count() == 0


def test_breaks_ties_alphabetically(spark):
    docs = make_corpus(spark, [(1, "same words", "zz"), (2, "same words", "mm")])
    assert {
        (r.lang_pred, r.score) for r in fit_languages(docs).identify(docs).collect()
    } == {("mm", 0.5)}


def test_accuracy_on_held_out_sample_documents(spark, sample_tables):
    ground_truth = by_id(spark.read.parquet(f"{sample_tables}/documents.parquet"))
    rows = (
        queries.predicted_languages(spark, sample_tables).filter("held_out").collect()
    )
    assert len(rows) > 150
    assert (
        np.mean([row.lang_pred == ground_truth[row.doc_id].lang for row in rows]) > 0.96
    )
