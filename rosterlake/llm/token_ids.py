"""Convert text to token ids with a `tokenizers` model, encoding each distinct word once per task."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rosterlake.llm.arrays import sizes_to_offsets, get_byte_buffer, concat_ranges

# An encoder clears its cache once it holds more distinct words than this.
WORD_CACHE_SIZE = 1 << 20
_WORDS_PER_CALL = 1 << 14
_PUNCTUATION = b".,;:!?\n"


def can_encode_by_word(tokenizer_json: str) -> bool:
    """Check whether encoding word by word gives the same ids as encoding the whole text.

    This holds for plain byte-level BPE, whose pre-tokenizer always splits between a non-whitespace
    character and a following space, and between a letter and following punctuation.
    """
    spec = json.loads(tokenizer_json)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"].encode()) & set(b" " + _PUNCTUATION)
            for token in spec["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the safe split offsets (see `can_encode_by_word`), including text boundaries."""
    is_non_space = data > ord(" ")
    # Every non-ASCII whitespace character starts with byte C2, E1, E2 or E3.
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= (data[:-2] - np.uint8(0xE1)) > 2
    is_letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    is_punct = np.logical_or.reduce([data == byte for byte in _PUNCTUATION])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_non_space[:-1] & (data[1:] == ord(" "))) | (
        is_letter[:-1] & is_punct[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Batch encoder whose ids exactly match `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        token_sizes = {
            id_: len(token) for token, id_ in self._tokenizer.get_vocab().items()
        }
        for id_, token in self._tokenizer.get_added_tokens_decoder().items():
            token_sizes[id_] = len(token.content.encode())
        self._token_bytes = np.zeros(max(token_sizes) + 1, np.int64)
        self._token_bytes[list(token_sizes)] = list(token_sizes.values())
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets delimiting each text."""
        if not self._by_word:
            return self._run(texts.to_pylist())
        if len(self._words) > WORD_CACHE_SIZE:
            self._forget()
        data, text_offsets = get_byte_buffer(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        cache_idx = self._learn(words)
        starts = self._bounds[cache_idx]
        token_counts = self._bounds[1:][cache_idx] - starts
        first_word_idx = np.searchsorted(word_offsets, text_offsets)
        return (
            self._ids[concat_ranges(starts, token_counts)],
            sizes_to_offsets(token_counts)[first_word_idx],
        )

    def _run(
        self, inputs: Sequence, split: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, split, add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(
            list(map(len, ids))
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return the cache index of every input word."""
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        ids, offsets = [self._ids], [self._bounds]
        for start in range(n_cached, len(self._words), _WORDS_PER_CALL):
            new_words = self._words.slice(start, _WORDS_PER_CALL)
            ids.append(
                self._run(
                    [new_words.to_numpy(zero_copy_only=False).tolist()], split=True
                )[0]
            )
            ends = np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids[-1]]),
                get_byte_buffer(new_words)[1][1:],
            )
            offsets.append(offsets[-1][-1] + ends)
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(offsets)
        return dict_encoded.indices.to_numpy()[n_cached:]
