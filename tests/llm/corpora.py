"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string"
_SYLLABLES = "ka lo mi ne su ta ri vo pe du ga hi zo be fu".split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate random pseudo-words. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly chosen words in `text` with unique tokens."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_replacements):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a corpus from (doc_id, text) tuples, optionally extended with language and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(padded_rows, SCHEMA).coalesce(partitions)


def make_edge_case_rows(long_text_words: int = 150_000) -> list[tuple]:
    """Build rows covering nulls in every column, empty and very long texts, duplicates and a reused id."""
    return [
        (1, None, "aa", "web"),
        (2, "", None, None),
        (3, " \t\n ?! 12", "aa", "web"),
        (4, generate_text(904, 60), "aa", None),
        (4, generate_text(904, 60), "aa", None),
        (5, generate_text(905, 60), "aa", "web"),
        (5, generate_text(906, 60), None, "books"),
        (None, generate_text(907, 60), "aa", "web"),
        (None, None, None, None),
        (-(1 << 63), "żółć 漢字 🙂\x00 İß", "aa", "web"),
        ((1 << 63) - 1, generate_text(908, long_text_words), "aa", "books"),
    ]


def with_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add columns to `docs` whose names collide with those an operator creates."""
    return docs.select(
        "*", *(lit("mine").alias(name) for name in ("row", "key", "a.b", *column_names))
    )


def by_id(df: DataFrame) -> dict[int | None, Row]:
    return {row.doc_id: row for row in df.collect()}
