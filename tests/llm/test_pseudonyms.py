from __future__ import annotations

import re
from collections import Counter
from datetime import date, datetime

import pytest

from rosterlake.llm import queries
from rosterlake.llm.feistel import Permuter
from rosterlake.llm.pseudonyms import pseudonymise, restore
from rosterlake.session import overridden
from tests.helpers import collect_multiset
from tests.llm.corpora import (
    by_id,
    make_corpus,
    make_edge_case_rows,
    with_conflicting_columns,
)

# The key and all PII in this file are synthetic test data.
KEY = b"test key"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "9792000000000003": "card",
    "8100 0000 0000 0002": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "BE68 5390 0754 7034": "iban",
    "123-45-6789": "ssn",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.44": "ip_address",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
    "Jo.Müller_77@mail.example.com": "email",
}


def get_pseudonyms(spark, values, key=KEY) -> dict[str, str]:
    rows = by_id(pseudonymise(make_corpus(spark, enumerate(values)), key))
    return {value: rows[i].text for i, value in enumerate(values)}


def passes_luhn(card: str) -> bool:
    return (
        sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(card)) % 10 == 0
    )


def shape(value: str) -> str:
    return re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "9", value))


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_cipher_is_invertible_permutation_without_fixed_points(size):
    permuted = [Permuter(KEY).number("kind", value, size) for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert all(encrypted != original for original, encrypted in enumerate(permuted))
    assert [
        Permuter(KEY, step=-1).number("kind", value, size) for value in permuted
    ] == list(range(size))


def test_pseudonymisation_preserves_format_and_round_trips(spark):
    text = "🙂 " + " ".join(PII_SAMPLES) + "."
    pseudonymised_df = pseudonymise(make_corpus(spark, [(1, text)]), KEY)
    row = pseudonymised_df.first()
    assert [(text[span.start : span.end], span.kind) for span in row.replaced] == list(
        PII_SAMPLES.items()
    )
    assert shape(row.text) == shape(text) and not any(
        value in row.text for value in PII_SAMPLES
    )
    assert restore(pseudonymised_df, KEY).first().text == text


def test_pseudonyms_have_valid_check_digits(spark):
    card, iban = get_pseudonyms(
        spark, ["4111111111111111", "DE89370400440532013000"]
    ).values()
    assert passes_luhn(card)
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


def test_pseudonyms_are_consistent_across_formats(spark):
    pseudonyms = get_pseudonyms(
        spark, [*PII_SAMPLES, "February 29, 1984", "JO@EXAMPLE.ORG", "jo@example.org"]
    )
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.findall(r"\d", pseudonyms["+1 (202) 555-0143"])[1:] == re.findall(
        r"\d", pseudonyms["202-555-0143"]
    )
    assert pseudonyms["JO@EXAMPLE.ORG"] == pseudonyms["jo@example.org"].upper()
    for value, date_format in ("29.02.1984", "%d.%m.%Y"), (
        "February 29, 1984",
        "%B %d, %Y",
    ):
        assert datetime.strptime(
            pseudonyms[value], date_format
        ).date() == date.fromisoformat(pseudonyms["1984-02-29"])
    other_key_pseudonyms = get_pseudonyms(spark, PII_SAMPLES, b"another key")
    assert all(
        other_key_pseudonyms[value] != pseudonyms[value] for value in PII_SAMPLES
    )


def test_values_failing_validation_are_unchanged(spark):
    non_pii_values = [
        "4111111111111112",
        "GB83 WEST 1234 5698 7654 32",
        "666-45-6789",
        "300.1.2.3",
        "1.2.3.4.5",
        "2023-02-29",
        "version 4.0.",
        "+12 345",
        "a4111111111111111",
        "@home",
        "7" * 100_000,
    ]
    assert list(get_pseudonyms(spark, non_pii_values).values()) == non_pii_values


def test_handles_edge_cases_and_empty_table(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(
        make_corpus(spark, [*rows, (8, rows[-1][1] + " 123-45-6789")]),
        "rewritten",
        "replaced",
    )
    result = pseudonymise(docs, KEY)
    assert Counter(len(row.replaced) for row in result.collect()) == {
        0: len(rows),
        1: 1,
    }
    restored_df = restore(result, KEY).select("doc_id", "text", "rewritten")
    assert collect_multiset(restored_df) == collect_multiset(
        docs.select("doc_id", "text", "rewritten")
    )
    assert pseudonymise(make_corpus(spark, []), KEY).count() == 0


def test_replaces_all_pii_in_sample_corpus(spark, sample_tables):
    pii_pattern = re.compile(
        r"\b\d{16}\b|[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b(?:\d+\.){3}\d+"
    )
    original_docs = by_id(spark.read.parquet(f"{sample_tables}/documents.parquet"))
    with overridden(spark, {queries.PSEUDONYM_SECRET_CONF: KEY.decode()}):
        result = queries.pseudonymised_texts(spark, sample_tables)
    for row in result.collect():
        matches = pii_pattern.findall(original_docs[row.doc_id].text)
        pii_values = [
            value for value in matches if not value.isdigit() or passes_luhn(value)
        ]
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
    assert all(
        row.text == original_docs[row.doc_id].text
        for row in restore(result, KEY).collect()
    )
