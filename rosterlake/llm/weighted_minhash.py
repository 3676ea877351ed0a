"""Task-local weighted MinHash (Ioffe's improved consistent weighted sampling) and exact Jaccard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rosterlake.llm import arrays

_ELEMENTS_PER_BATCH = 256
# Weights are 32-bit floats, so a similarity exactly at the threshold may come out this much lower.
_ROUNDING_TOLERANCE = 1e-6


def _hash_to_uniform(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Map each pair of odd 32-bit seed and 64-bit hash to a float in the open interval (0, 1)."""
    bits = seeds[..., None] * (hashes.astype(np.uint32) | 1)
    bits ^= (hashes >> np.uint64(32)).astype(np.uint32)
    bits *= np.uint32(0x85EBCA6B)
    # The top bits become the mantissa of a float between 1 and 2.
    bits >>= 9
    bits |= np.uint32(0x3F800001)
    uniforms = bits.view(np.float32)
    uniforms -= 1
    return uniforms


def consistent_samples(
    elements: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return `n_samples` hashes whose collision probability is the weighted Jaccard similarity.

    For each sample, an element's hash seeds r and c from Gamma(2, 1) and b from Uniform(0, 1).
    Its level is t = floor(ln(weight) / r + b). The sample is the (element, level) pair that
    minimizes c / exp(r (t - b + 1)).
    """
    seeds = (
        arrays.mix64(np.arange(1, 5 * n_samples + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    hashes = arrays.mix64(elements.view(np.uint64))
    sample_indices = np.arange(n_samples)
    min_values = np.full(n_samples, np.inf, np.float32)
    samples = np.zeros(n_samples, np.uint64)
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        *u, b = _hash_to_uniform(hashes[batch], seeds.reshape(5, n_samples))
        r, c = -np.log(u[0] * u[1]), -np.log(u[2] * u[3])
        levels = np.floor(np.log(weights[batch]) / r + b)
        values = np.log(c) - r * (levels - b + 1)
        best = sample_indices, values.argmin(axis=1)
        candidates = (
            hashes[batch][best[1]]
            + seeds[:n_samples]
            + levels[best].astype(np.int64).view(np.uint64)
        )
        samples = np.where(values[best] < min_values, candidates, samples)
        min_values = np.minimum(values[best], min_values)
    return samples


@dataclass(frozen=True)
class WeightedSets:
    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, shingles: pa.Array, weights: pa.Array) -> WeightedSets:
        elements, offsets = arrays.get_byte_buffer(shingles)
        return cls(
            elements.view(np.int64),
            arrays.get_byte_buffer(weights)[0].view(np.float32),
            offsets // 8,
        )

    def band_keys(self, bands: int, rows: int) -> np.ndarray:
        """Return each set's LSH keys, one per band of `rows` samples."""
        signatures = np.zeros((len(self.bounds) - 1, bands * rows), np.uint64)
        for signature, start, end in zip(signatures, self.bounds, self.bounds[1:]):
            signature[:] = consistent_samples(
                self.elements[start:end], self.weights[start:end], len(signature)
            )
        return (
            arrays.hash_ngrams(signatures.ravel(), rows)[::rows]
            .view(np.int64)
            .reshape(-1, bands)
        )

    def linked(
        self, labels: np.ndarray, probes: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return `labels` with the clusters similar to each probe merged under their minimum label.

        Each probe is compared against all sets in one vectorized pass. When every set is a probe,
        those already in the first probe's cluster are skipped, since the others check those pairs.
        """
        distinct, columns = np.unique(self.elements, return_inverse=True)
        dense = np.zeros(len(distinct), np.float32)
        totals = np.add.reduceat(self.weights, self.bounds[:-1], dtype=np.float64)
        labels, all_pairs = labels.copy(), len(probes) == len(labels)
        for probe in probes:
            if all_pairs and probe != probes[0] and labels[probe] == labels[probes[0]]:
                continue
            probe_slice = slice(self.bounds[probe], self.bounds[probe + 1])
            dense[columns[probe_slice]] = self.weights[probe_slice]
            min_weights = np.minimum(dense.take(columns), self.weights)
            dense[columns[probe_slice]] = 0
            intersection = np.add.reduceat(min_weights, self.bounds[:-1])
            is_similar = intersection >= (threshold - _ROUNDING_TOLERANCE) * (
                totals + totals[probe] - intersection
            )
            matched_labels = np.unique(labels[is_similar])
            if len(matched_labels) > 1:
                labels[np.isin(labels, matched_labels)] = matched_labels[0]
        return labels
