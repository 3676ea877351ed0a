"""Find all maximal scoring segments of a sequence in linear time (Ruzzo-Tompa) and estimate
their significance with Karlin-Altschul extreme-value statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    first: int
    end: int
    score: float


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those on either side, in position order."""
    positive_idx = np.flatnonzero(scores > 0)
    if not len(positive_idx):
        return []
    prefix_sums = np.concatenate([[0], np.cumsum(scores, dtype=np.float64)])
    # Entries are (start, end, start_sum, end_sum, index of nearest entry with a lower start_sum).
    stack: list[tuple] = []
    candidates = zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    )
    for start, start_sum, end_sum in candidates:
        end, lower_idx = start + 1, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= start_sum:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= end_sum:
                break
            start, _, start_sum, _, next_lower_idx = stack[lower_idx]
            del stack[lower_idx:]
            lower_idx = next_lower_idx
        stack.append((start, end, start_sum, end_sum, lower_idx))
    return [
        Segment(start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in stack
    ]


@dataclass(frozen=True)
class ExtremeValueModel:
    """Null model that expects `rate * n * exp(-decay * s)` segments scoring over s in n tokens."""

    decay: float
    rate: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_tokens: int) -> ExtremeValueModel:
        """Fit the exponential tail to all segment scores from `n_tokens` background tokens."""
        return cls(
            (len(scores) + 2) / (float(np.sum(scores)) + 1),
            (len(scores) + 1) / (n_tokens + 1),
        )

    def surprises(self, scores: Sequence[float], n_tokens: int) -> list[float]:
        """Return the negative log E-value of each significant segment, and 0 for the others.

        The segment at rank r is tested against the chance of r segments scoring that high. Segments
        are significant up to the rank that maximises the sum of these terms (the sum statistic).
        """
        ranked = sorted(range(len(scores)), key=lambda index: -scores[index])
        log_expected = math.log(self.rate * max(n_tokens, 1))
        terms = [
            self.decay * scores[i] - log_expected + math.log(r)
            for r, i in enumerate(ranked, start=1)
        ]
        n_significant = int(np.argmax(np.cumsum([0.0, *terms])))
        neg_log_evalues = [0.0] * len(scores)
        for index, term in zip(ranked[:n_significant], terms):
            neg_log_evalues[index] = term
        return neg_log_evalues
