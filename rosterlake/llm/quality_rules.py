"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection.

Only built-in SQL functions are used. There is no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from rosterlake.llm.corpus import unwrap_rows, wrap_rows

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOLS = r"[#*$%&|<>]"
_SENTENCE_ENDS = '.!?"”»。'
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for on was with as be by at this are from have not or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que pour est dans qui au par sur pas avec
    el y los las se del por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds that a text must satisfy on the metric named by `measure`."""

    measure: str
    least: float | None = None
    most: float | None = None

    def broken_by(self, value: Column) -> Column:
        too_low = lit(False) if self.least is None else value < self.least
        too_high = lit(False) if self.most is None else value > self.most
        return too_low | too_high


DEFAULT_RULES = (
    QualityRule("mean_word_length", least=3, most=12),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("capital_ratio", most=0.4),
    QualityRule("stop_word_ratio", least=0.04),
    QualityRule("duplicate_line_ratio", most=0.4),
    QualityRule("sentence_line_ratio", least=0.12),
    QualityRule("words_per_line", least=3),
)

# Maps each metric to its (numerator, denominator) count columns.
METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "sentence_line_ratio": ("n_sentence_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return transform(array(value), lambda x: body(x))[0]


def _repeated_window_starts(sorted_pairs: Column) -> Column:
    """Return the ascending start positions of repeated windows in sorted (window, start) pairs."""

    def is_duplicate(pair: Column, index: Column) -> Column:
        prev_pair = get(sorted_pairs, index - 1)
        next_pair = get(sorted_pairs, index + 1)
        return (pair["window"] == prev_pair["window"]) | (
            pair["window"] == next_pair["window"]
        )

    return sort_array(F.filter(sorted_pairs, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows beginning at `starts`, counting overlaps once."""
    word_counts = transform(
        starts,
        lambda start, index: F.least(get(starts, index + 1) - start, lit(WINDOW_WORDS)),
    )
    return aggregate(word_counts, lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, skipping the sort for texts without repeats."""

    def count_from_windows(windows: Column) -> Column:
        pairs = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        n_repeats = _let(
            _let(sort_array(pairs), _repeated_window_starts), _count_covered_words
        )
        return when(size(array_distinct(windows)) < size(windows), n_repeats).otherwise(
            0
        )

    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    windows = transform(
        starts, lambda start: array_join(F.slice(words, start, WINDOW_WORDS), " ")
    )
    return when(
        size(words) > WINDOW_WORDS, _let(windows, count_from_windows)
    ).otherwise(0)


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    """Return all counts for a text as one struct, splitting it into words and lines only once."""

    def is_stop_word(word: Column) -> Column:
        return lower(rtrim(word, lit(".,;:!?"))).isin(sorted(stop_words))

    def ends_sentence(line: Column) -> Column:
        return right(rtrim(line, lit(" \t\r")), lit(1)).isin(*_SENTENCE_ENDS)

    def build_counts_struct(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOLS)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(F.filter(words, is_stop_word)),
            "n_lines": size(lines),
            "n_sentence_lines": size(F.filter(lines, ends_sentence)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = regexp_extract_all(text, lit(f"[^{_WHITESPACE}]+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]"))
    return _let(struct(words.alias("words"), lines.alias("lines")), build_counts_struct)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `BASE_COUNTS`, `base_failed`, `kept`, `broken_rules` and `METRICS` columns to `docs`.

    Words are delimited by ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts lines
    that duplicate an earlier line. `n_repeat_words` counts the words covered by eight-word windows
    that occur more than once in the text. `base_failed` is true if a text has fewer than 20 words
    or more than 30% repeated words. `kept` is true if it passes that check and all `rules`, which
    may apply to any metric or count. `stop_words` must cover the corpus's languages.

    A null or empty text has zero counts and metrics, and fails. Rows are evaluated independently,
    regardless of id, in O(n log n) time for a text of length n. Added columns overwrite existing
    columns of the same name, and empty input gives empty output.
    """
    counts = _compute_text_counts(coalesce(col("text"), lit("")), stop_words)
    # Unpack the struct with a generator so that downstream columns and filters don't recompute it.
    with_counts = wrap_rows(docs, inline(array(counts)))
    with_metrics = with_counts.withColumns(
        {
            name: coalesce(try_divide(*operands), lit(0.0))
            for name, operands in METRICS.items()
        }
    )
    violations = [
        when(rule.broken_by(col(rule.measure)), rule.measure) for rule in rules
    ]
    broken_rules = array_compact(array(*violations).cast("array<string>"))
    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeats > MAX_REPEAT_PERCENT * n_words
    )
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & (size(broken_rules) == 0),
        "broken_rules": broken_rules,
    }
    return unwrap_rows(
        with_metrics.withColumns(result_cols), *BASE_COUNTS, *result_cols, *METRICS
    )
