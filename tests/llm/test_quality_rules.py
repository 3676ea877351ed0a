from __future__ import annotations

import random
import re
from collections import Counter

from rosterlake.llm import queries
from rosterlake.llm.quality_rules import BASE_COUNTS, QualityRule, apply_rules
from tests.helpers import collect_multiset, get_query_plan
from tests.llm.corpora import (
    by_id,
    make_corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_quality_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def generate_sentences(count: int) -> list[str]:
    return [
        f"The {generate_text(i, 6)} and {generate_text(i + 100, 6)}."
        for i in range(count)
    ]


def test_counts_match_brute_force_on_random_and_edge_case_rows(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a ",
        "a\n",
        "b ",
        "\n",
        "\r\n",
        "\t",
        "\v",
        " ",
        " ",
        "🙂#",
        "<>",
    ]
    rows = [
        (i, "".join(rng.choices(fragments[: 4 + i % 11], k=rng.randrange(90))))
        for i in range(400)
    ]
    rows += [
        *make_edge_case_rows(),
        (9, "spam " * 100_000),
        (9, "a " * 8),
        (9, "a " * 9),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, rows), "n_words", "n_lines", "kept"
    )
    result = apply_rules(docs).select("doc_id", "n_lines", *BASE_COUNTS, "base_failed")
    assert collect_multiset(result) == Counter(
        (row[0], "mine", *brute_force_quality_metrics(row[1])) for row in rows
    )
    assert apply_rules(make_corpus(spark, [])).count() == 0


def test_each_rule_flags_only_its_own_violation(spark):
    valid_text = "\n".join(generate_sentences(8))
    invalid_text_by_rule = {
        "mean_word_length": valid_text.replace("a", "a" * 40) + " the of to a in.",
        "symbols_per_word": valid_text.replace("The", "## The"),
        "capital_ratio": valid_text.upper(),
        "stop_word_ratio": generate_text(1, 90, ["kra", "vo", "tiz", "mu"]) + ".",
        "duplicate_line_ratio": "\n".join(
            f"{line}\nThe end." for line in generate_sentences(8)
        ),
        "sentence_line_ratio": valid_text.replace(".", ""),
        "words_per_line": "\n".join(f"The {i}th." for i in range(40)),
    }
    rows = by_id(
        apply_rules(
            make_corpus(spark, enumerate([*invalid_text_by_rule.values(), valid_text]))
        )
    )
    assert [rows[i].broken_rules for i in range(8)] == [
        [name] for name in invalid_text_by_rule
    ] + [[]]
    assert [rows[i].kept for i in range(8)] == [False] * 7 + [True]


def test_custom_rules_have_inclusive_bounds_and_cannot_override_base_rules(spark):
    docs = make_corpus(spark, [(n, generate_text(n, n)) for n in (19, 20, 30, 31)])
    for rules, expected_ids in ([QualityRule("n_words", most=30)], {20, 30}), (
        [],
        {20, 30, 31},
    ):
        assert set(by_id(apply_rules(docs, rules).filter("kept"))) == expected_ids


def test_sample_verdicts_match_labels_without_shuffle_or_python_udfs(
    spark, sample_tables, capsys
):
    result = queries.quality_verdicts(spark, sample_tables)
    assert not re.search("Exchange|Python|Arrow", get_query_plan(result, capsys))
    labeled_df = result.join(
        spark.read.parquet(f"{sample_tables}/labels.parquet"), "doc_id"
    )
    confusion_matrix = collect_multiset(
        labeled_df.filter("NOT base_failed").select("quality", "kept")
    )
    assert (
        confusion_matrix[1, False] + confusion_matrix[0, True]
        < 0.02 * confusion_matrix.total()
    )
