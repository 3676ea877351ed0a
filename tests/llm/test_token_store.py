from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterlake.llm import queries
from rosterlake.llm.elias_fano import EliasFano
from rosterlake.llm.token_ids import Encoder, can_encode_by_word
from rosterlake.llm.token_store import (
    TokenShard,
    read_manifest,
    read_tokens,
    write_tokens,
)
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=40))
def test_elias_fano_round_trips_any_sorted_values(values):
    values.sort()
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert (
        encoded.decode().tolist()
        == [encoded.select(i) for i in range(len(values))]
        == values
    )


def test_elias_fano_uses_about_log_mean_gap_plus_two_bits_per_value():
    values = np.random.default_rng(1).integers(0, 2048, 20_000).cumsum()
    encoded = EliasFano.encode(values)
    assert 8 * len(encoded.to_bytes()) / len(values) < 10 + 2.2
    assert encoded.decode().tolist() == values.tolist()
    assert [encoded.select(i) for i in (0, 255, 256, 19_999)] == values[
        [0, 255, 256, -1]
    ].tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_ids_match_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    fragments = [
        *"  \n\t\r.,!?'sé漢🙂 \u0085 　\x1c\x001-|",
        "ab",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(3)
    encoder = Encoder(tokenizer.to_str(), can_encode_by_word(tokenizer.to_str()))
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, as_if_large, tmp_path, end_id
):
    rows = make_edge_case_rows(30_000) + [
        (100 - i, generate_text(i, 30)) for i in range(80)
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows), "tie", "start", "ids")
    write_tokens(docs, str(tmp_path), tokenizer_file(), end_id, shard_tokens=1)
    stored_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_file())
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    decoded = [
        (row.doc_id, tokenizer.decode(doc_tokens[:-1]))
        for row, doc_tokens in zip(stored_rows, token_ids)
    ]
    assert sorted(decoded, key=repr) == sorted(
        ((row[0], row[1] or "") for row in rows), key=repr
    )
    assert {doc_tokens[-1] for doc_tokens in token_ids} == {end_id}
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *map(len, token_ids[:-1])]
    ).tolist()
    assert [row.doc_id for row in stored_rows[2:]] == sorted(
        r[0] for r in rows if r[0] is not None
    )


def test_supports_point_lookup_by_doc_id(spark, tmp_path):
    texts = {7 * i: generate_text(i, 1 + i % 9) for i in range(700)}
    write_tokens(
        make_corpus(spark, texts.items()), str(tmp_path), tokenizer_file(), end_id=0
    )
    # Simulate an orphan file from a failed write attempt.
    (tmp_path / "shards" / "000000-0000-lost.tokens").write_bytes(b"half a file")
    assert read_tokens(spark, str(tmp_path)).count() == 700

    [entry] = (
        read_manifest(spark, str(tmp_path))
        .filter("3500 BETWEEN first_doc_id AND last_doc_id")
        .collect()
    )
    with pa.OSFile(str(tmp_path / entry.file)) as file:
        shard = TokenShard(file)
        assert (
            Tokenizer.from_file(tokenizer_file()).decode(shard.find(3500)[:-1])
            == texts[3500]
        )
        with pytest.raises(KeyError):
            shard.find(3501)


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    write_tokens(make_corpus(spark, []), str(tmp_path), tokenizer_file(), end_id=0)
    assert read_tokens(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_tokens(make_corpus(spark, []), str(tmp_path), tokenizer_file(), end_id=0)


def test_sample_corpus_checksums_match_reference_tokenizer(spark, data_dir):
    sample_dir = Path(data_dir, "sf0.001")
    tokenizer = Tokenizer.from_file(tokenizer_file())
    offset = 0
    expected = []
    for row in (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ):
        token_ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append(
            (row.doc_id, offset, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        offset += len(token_ids)
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, str(sample_dir)).collect()))
        == expected
    )
