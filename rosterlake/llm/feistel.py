"""Keyed permutation of an arbitrary integer range, using a Feistel network with cycle walking."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

T = TypeVar("T")

ROUNDS = 10


@dataclass(frozen=True)
class Permuter:
    """Keyed cyclic permutation that advances values by `step`; a step of -1 inverts a step of 1.

    Each value is encrypted, incremented and decrypted. Unlike the cipher alone, this has no fixed
    points, so no value is its own pseudonym. Each `kind` and domain size uses a separate cycle.
    """

    key: bytes
    step: int = 1

    def number(self, kind: str, value: int, size: int) -> int:
        """Permute `value` within `range(size)`."""
        keyed_hash = hashlib.blake2b(
            f"{kind}/{size:x}/".encode(), key=hashlib.blake2b(self.key).digest()
        )
        modulus = math.isqrt(size - 1) + 1

        def round_function(round_idx: int, half: int) -> int:
            hasher = keyed_hash.copy()
            hasher.update(b"%d/%x" % (round_idx, half))
            return int.from_bytes(hasher.digest(), "big")

        def encrypt(plaintext: int) -> int:
            left, right = divmod(plaintext, modulus)
            for round_idx in range(ROUNDS):
                left, right = right, (left + round_function(round_idx, right)) % modulus
            return left * modulus + right

        def decrypt(ciphertext: int) -> int:
            left, right = divmod(ciphertext, modulus)
            for round_idx in reversed(range(ROUNDS)):
                left, right = (right - round_function(round_idx, left)) % modulus, left
            return left * modulus + right

        in_range = range(size).__contains__
        return cycle_walk(
            decrypt, (cycle_walk(encrypt, value, in_range) + self.step) % size, in_range
        )

    def symbols(
        self, kind: str, values: Sequence[T], alphabets: Sequence[Sequence[T]]
    ) -> list[T]:
        """Permute `values` as a mixed-radix number, with one alphabet per position."""
        rank = 0
        for value, alphabet in zip(values, alphabets):
            rank = rank * len(alphabet) + alphabet.index(value)
        rank = self.number(kind, rank, math.prod(map(len, alphabets)))
        permuted = []
        for alphabet in reversed(alphabets):
            rank, index = divmod(rank, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]

    def digits(self, kind: str, digits: str) -> str:
        return str(self.number(kind, int(digits), 10 ** len(digits))).zfill(len(digits))


def cycle_walk(permute: Callable[[T], T], value: T, is_valid: Callable[[T], bool]) -> T:
    """Apply `permute` until the result is valid, giving a permutation of the valid values."""
    value = permute(value)
    while not is_valid(value):
        value = permute(value)
    return value
