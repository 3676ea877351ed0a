"""Vectorised NumPy helpers for tasks that process a batch of texts as a flat array with offsets.

For n groups, `offsets` always has n + 1 entries; group i is `offsets[i]:offsets[i + 1]`.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per chunk. Intermediate arrays are tens of times this size.
CHUNK_BYTES = 1 << 19

# Major Unicode categories treated as word characters.
LETTERS = "LM"
LETTERS_AND_DIGITS = "LMN"

PAD_CODE = 1
_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15


def iter_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start index, chunk) pairs of about `chunk_bytes` each, without splitting a text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 32
    chunk_offsets = find_run_offsets(
        sizes_to_offsets(sizes)[:-1] // chunk_bytes
    ).tolist()
    for start, end in zip(chunk_offsets, chunk_offsets[1:]):
        yield start, texts.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all `keys` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `start:start + size` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def get_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and offsets for a string or binary array without nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offset_buffer, data = values.buffers()
    raw_offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = raw_offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(
        str(get_byte_buffer(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return codes, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram by repeatedly doubling the hashed window."""
    hashes, window_size = values.astype(np.uint64), 1
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        combined_hashes = hashes[:-step] * np.uint64(
            pow(_HASH_BASE, window_size, 1 << 64)
        )
        combined_hashes += hashes[step:]
        hashes = combined_hashes
        window_size = window_size + step
    return mix64(hashes)


def _normalise_code_points(
    texts: pa.Array, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the code points, zero those outside `categories`, and append a 0 to each text."""
    codes, offsets = to_code_points(texts)
    lookup = np.zeros(int(codes.max(initial=127)) + 1, np.uint32)
    for code in [*range(128), *np.unique(codes[codes > 127]).tolist()]:
        if unicodedata.category(chr(code))[0] in categories:
            lookup[code] = ord(chr(code).lower()[0])
    return np.insert(lookup.take(codes), offsets[1:], 0), offsets + np.arange(
        len(offsets)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into lowercase alphanumeric tokens."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    _sums: np.ndarray
    _scales: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        codes, text_offsets = _normalise_code_points(texts, LETTERS_AND_DIGITS)
        token_boundaries = np.flatnonzero(np.diff(codes > 0, prepend=False))
        starts = token_boundaries[::2]
        ends = token_boundaries[1::2]
        powers = np.full(len(codes), _HASH_BASE, np.uint64).cumprod()
        prefix_sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(powers * codes, out=prefix_sums[1:])
        # Divide by the power at each token's start to make its hash position-independent.
        scales = powers[len(codes) - 1 - starts] * np.uint64(
            pow(_HASH_BASE, -len(codes), 1 << 64)
        )
        return cls(
            np.searchsorted(starts, text_offsets),
            starts,
            ends,
            text_offsets,
            prefix_sums,
            scales,
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, or of its first `prefix_length` characters."""
        ends = (
            np.minimum(self.ends, self.starts + prefix_length)
            if prefix_length
            else self.ends
        )
        return mix64((self._sums[ends] - self._sums[self.starts]) * self._scales)

    def span(
        self, text_index: int, start_token: int, end_token: int
    ) -> tuple[int, int]:
        """Return the code point span of tokens `start_token:end_token` within their text."""
        text_start = self.text_starts[text_index]
        return int(self.starts[start_token] - text_start), int(
            self.ends[end_token - 1] - text_start
        )


@dataclass(frozen=True)
class NormalisedTexts:
    """Texts as lowercase words, each followed by one space. Each text is left-padded with `PAD_CODE`."""

    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    _sources: np.ndarray
    _source_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, categories: str, gap: int) -> NormalisedTexts:
        codes, source_offsets = _normalise_code_points(texts, categories)
        keep_mask = codes > 0
        keep_mask[1:] |= codes[:-1] > 0
        source_indices = np.flatnonzero(keep_mask)
        offsets = np.searchsorted(source_indices, source_offsets)
        collapsed_codes = np.maximum(codes.take(source_indices), _SPACE)
        padded_codes = np.insert(
            collapsed_codes, np.repeat(offsets[:-1], gap), PAD_CODE
        )
        starts = offsets[:-1] + gap * np.arange(1, len(offsets))
        return cls(
            padded_codes, starts, np.diff(offsets), source_indices, source_offsets
        )

    def source_of(self, text_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map normalised `positions` to the nearest code point offsets in the original texts."""
        relative_positions = np.clip(
            positions - self.starts[text_indices], 0, self.sizes[text_indices] - 2
        )
        return (
            self._sources[
                sizes_to_offsets(self.sizes)[text_indices] + relative_positions
            ]
            - self._source_bounds[text_indices]
        )
