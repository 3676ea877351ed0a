"""Fixed-depth suffix sorting by bucket-pointer refinement (Schürmann and Stoye).

Suffixes are first bucketed by their leading q bytes, and each points to its bucket's position in
the suffix array. A bucket with a common prefix of d bytes is refined by sorting on the pointers of
the suffixes d bytes later. Pointers are updated in place, so each step reuses all earlier results
and doubles the depth. Suffixes in singleton buckets are skipped in later steps.
"""

from __future__ import annotations

import numpy as np

from rosterlake.llm.arrays import find_run_offsets


def _sort_with_indices(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    If a key and its index fit in one int64, sorting the packed values is much faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix of `data`, count the suffixes that are smaller in their first `depth` bytes.

    Suffixes with the same prefix share a pointer. The end of the data sorts before any byte.
    """
    size, q = len(data), min(5, depth)
    padded = np.concatenate([data.astype(np.int64) + 1, np.zeros(q, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(q):
        keys *= 257
        keys += padded[offset : offset + size]

    pointer_bits = size.bit_length()
    pointers = np.full(size + depth, -1)
    suffixes = np.arange(size)
    key_bits = 8 * q + 1
    prefix_len = q
    # `suffixes` holds the unresolved suffixes, and `positions` their slots in the suffix array.
    positions = suffixes
    while len(suffixes):
        keys, order = _sort_with_indices(keys, key_bits)
        suffixes = suffixes[order]
        bucket_offsets = find_run_offsets(keys)
        sizes = np.diff(bucket_offsets)
        pointers[suffixes] = np.repeat(positions[bucket_offsets[:-1]], sizes)
        if prefix_len == depth:
            break
        is_tied = np.repeat(sizes > 1, sizes)
        suffixes = suffixes[is_tied]
        positions = positions[is_tied]
        offset = min(prefix_len, depth - prefix_len)
        keys = pointers[suffixes] << pointer_bits | (pointers[suffixes + offset] + 1)
        key_bits = 2 * pointer_bits
        prefix_len = prefix_len + offset
    return pointers[:size]
