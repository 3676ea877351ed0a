"""Elias-Fano encoding of a sorted sequence, with a sampled select index.

For n values below u, the low log2(u / n) bits of each are stored verbatim. The high part of value
i sets bit `high + i` in a bitmap of at most 3n bits. This takes about 2 + log2(u / n) bits per value.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# The position of every 256th set bit is stored in 32 bits, an overhead of 1/8 bit per value.
SAMPLE_INTERVAL = 256
_HEADER_FORMAT = "<IIB"


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(data: np.ndarray) -> np.ndarray:
    return np.unpackbits(data, bitorder="little")


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of unsigned 64-bit integers."""
        values = np.asarray(values, "<u8")
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must be sorted")
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        lows = _unpack_bits(values.view(np.uint8)).reshape(count, 64)[:, :low_bits]
        positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        highs = np.zeros(positions.max(initial=-1) + 1, np.uint8)
        highs[positions] = 1
        samples = positions[::SAMPLE_INTERVAL].astype("<u4")
        return cls(
            count, low_bits, _pack_bits(lows.ravel()), _pack_bits(highs), samples
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, high_bytes, low_bits = struct.unpack_from(_HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        low_bytes = -(-count * low_bits // 8)
        lows, highs, samples = np.split(body, [low_bytes, low_bytes + high_bytes])
        return cls(count, low_bits, lows, highs, samples.view("<u4"))

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, len(self.highs), self.low_bits)
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    def _block(self, block: int) -> np.ndarray:
        """Decode the values from one sample up to the next, reading only that block's bits."""
        first_index = block * SAMPLE_INTERVAL
        size = min(SAMPLE_INTERVAL, self.count - first_index)
        start_bit = int(self.samples[block])
        end_byte = (
            int(self.samples[block + 1]) // 8 + 1
            if block + 1 < len(self.samples)
            else None
        )
        positions = (
            start_bit
            + np.flatnonzero(
                _unpack_bits(self.highs[start_bit // 8 : end_byte])[start_bit % 8 :]
            )[:size]
        )
        highs = (positions - np.arange(first_index, first_index + size)).astype(
            np.uint64
        )

        packed_lows = self.lows[first_index * self.low_bits // 8 :][
            : SAMPLE_INTERVAL * self.low_bits // 8
        ]
        bits = np.zeros((size, 64), np.uint8)
        bits[:, : self.low_bits] = _unpack_bits(packed_lows)[
            : size * self.low_bits
        ].reshape(size, -1)
        return highs << np.uint64(self.low_bits) | _pack_bits(bits.ravel()).view("<u8")

    def select(self, index: int) -> int:
        """Return the value at `index` without decoding the whole sequence."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        block, offset = divmod(index, SAMPLE_INTERVAL)
        return int(self._block(block)[offset])

    def decode(self) -> np.ndarray:
        return np.concatenate(
            [np.zeros(0, np.uint64), *map(self._block, range(len(self.samples)))]
        )
