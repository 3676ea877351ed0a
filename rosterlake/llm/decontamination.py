"""Detect benchmark contamination in training text with a q-gram filter and banded alignment.

If a passage of m characters occurs with at most k edits, then at least m + 1 - (k + 1)q of its
q-grams occur unchanged (the q-gram lemma), all within k + 1 neighbouring diagonals. Shared q-grams
are therefore counted in a sliding window over overlapping diagonal bands, and the hits in windows
that reach this threshold become seeds to extend in both directions. The filter has no false
negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from rosterlake.llm import arrays
from rosterlake.llm.arrays import NormalisedTexts
from rosterlake.llm.corpus import (
    sanitised_text,
    row_key,
    text_bytes,
    unwrap_rows,
    wrap_rows,
)
from rosterlake.operators.skew import lookup_join
from rosterlake.session import checkpointed

# Bytes of benchmark text to index and send to the executors at a time.
BLOCK_BYTES = 2 << 20
# Batch sizes within a task; larger inputs are processed in several batches.
_HITS_AT_ONCE = 1 << 21
_RUNS_PER_BATCH = 1 << 13
_ROWS_PER_BATCH = 8
# Edit penalty: a reported span extends past an edit only to gain more than this many characters.
_CHARS_PER_EDIT = 3.5
_LEAK_TYPE = "struct<item_id:long,start:long,end:long,edits:long>"


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds that define a benchmark leak.

    Matching is case-insensitive and collapses runs of punctuation and whitespace to one space.
    Every substring of an item with at least `passage_chars` characters is a passage; a shorter item
    is a single passage. A document leaks an item if it contains a passage with at most `error_rate`
    edits per character (fewer if the passage is so short that the edits could alter all its
    q-grams). Items shorter than `min_chars` are not evidence of a leak and never match.
    """

    passage_chars: int = 60
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 20

    def __post_init__(self):
        if not (
            0 < self.q <= self.min_chars <= self.passage_chars
            and 0 <= self.error_rate < 1
        ):
            raise ValueError(
                "need 0 < q <= min_chars <= passage_chars and 0 <= error_rate < 1"
            )

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            (lengths * self.error_rate + 1e-9).astype(np.int64), lengths // self.q - 1
        )


class PassageIndex:
    """Inverted index from q-grams to their positions in a block of benchmark items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, matching: MatchConfig):
        items = NormalisedTexts.of(texts, arrays.LETTERS_AND_DIGITS, gap=0)
        self._item_ids = item_ids
        self._codes = items.codes
        self._matching = matching
        sizes, q = items.sizes - 1, matching.q
        self._starts = items.starts
        self._ends = items.starts + sizes
        self._shortest = np.minimum(sizes, matching.passage_chars)
        # Maximum window width: any longer match has a half that also matches.
        self._reach = 2 * matching.passage_chars - 1
        self._slack = int(matching.budgets(np.array(self._reach)))
        # Bands overlap by half their width, which exceeds the maximum edit budget.
        self._band_bits = self._slack.bit_length() + 1

        def min_shared_qgrams(lengths: np.ndarray) -> np.ndarray:
            return lengths + 1 - (matching.budgets(lengths) + 1) * q

        min_hits = min_shared_qgrams(
            np.arange(matching.passage_chars, self._reach + 1)
        ).min()
        self._needed = np.where(
            sizes > matching.passage_chars, min_hits, min_shared_qgrams(sizes)
        )

        positions = arrays.concat_ranges(
            self._starts, (sizes - q + 1) * (sizes >= matching.min_chars)
        )
        self._slot_bits = min(23, max(16, (16 * len(positions)).bit_length()))
        slots = self._slots(arrays.hash_ngrams(self._codes, q)[positions])
        order = np.argsort(slots, kind="stable")
        self._posting_slots = slots[order].astype(np.int32)
        self._posting_places = positions[order].astype(np.int32)
        self._slot_bounds = None

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the item positions and diagonals of q-grams that share a slot with `hashes`."""
        if self._slot_bounds is None:
            # Built lazily on the executor, since these tables are far larger than the postings.
            slot_sizes = np.bincount(
                self._posting_slots, minlength=1 << self._slot_bits
            )
            self._used, self._slot_bounds = slot_sizes > 0, arrays.sizes_to_offsets(
                slot_sizes
            ).astype(np.int32)
            self._hashes = arrays.hash_ngrams(self._codes, self._matching.q)
            self._owners = arrays.offsets_to_group_ids(
                np.append(self._starts, len(self._codes))
            )
            self._needed_at = self._needed.astype(np.int32)[self._owners]
        slots = self._slots(hashes)
        text_pos = np.flatnonzero(self._used[slots])
        posting_starts = self._slot_bounds[slots[text_pos]]
        counts = self._slot_bounds[slots[text_pos] + 1] - posting_starts
        batch_offsets = arrays.find_run_offsets(
            arrays.sizes_to_offsets(counts)[:-1] // _HITS_AT_ONCE
        )
        overlap = self._reach + self._slack
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            batch = slice(start, np.searchsorted(text_pos, text_pos[end - 1] + overlap))
            item_pos = self._posting_places[
                arrays.concat_ranges(posting_starts[batch], counts[batch])
            ].astype(np.int64)
            yield item_pos, np.repeat(text_pos[batch], counts[batch]) - item_pos

    def _runs(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield exact-match runs that pass the filter, as (item position, text position, length)."""
        hashes = arrays.hash_ngrams(codes, self._matching.q)
        band_bits = self._band_bits
        pos_bits = (len(self._codes) + self._reach).bit_length()
        diag_mask = (1 << band_bits) - 1
        pos_mask = (1 << pos_bits) - 1

        def filter_hits(
            item_pos: np.ndarray, diagonals: np.ndarray, shift: int
        ) -> np.ndarray:
            # Sort by band, then by item position, so that each window's hits are contiguous.
            shifted_diags = diagonals + shift
            keys = np.sort(
                (shifted_diags >> band_bits << pos_bits | item_pos) << band_bits
                | shifted_diags & diag_mask
            )
            band_pos = keys >> band_bits
            min_hits = self._needed_at[band_pos & pos_mask]
            window_ends = np.arange(-1, len(keys) - 1) + min_hits
            in_window = band_pos.take(window_ends, mode="clip") - band_pos < self._reach
            window_starts = np.flatnonzero(in_window & (window_ends < len(keys)))
            is_candidate = np.zeros(len(keys), bool)
            is_candidate[
                arrays.concat_ranges(window_starts, min_hits[window_starts])
            ] = True
            keys = keys[is_candidate]
            shifted_diags = (
                keys >> (pos_bits + band_bits) << band_bits | keys & diag_mask
            )
            return (shifted_diags - shift) << pos_bits | keys >> band_bits & pos_mask

        for hits in self._hits(hashes):
            keys = np.sort(
                np.append(
                    filter_hits(*hits, 0), filter_hits(*hits, 1 << (band_bits - 1))
                )
            )
            item_pos = keys & pos_mask
            keys = keys[self._hashes[item_pos] == hashes[item_pos + (keys >> pos_bits)]]
            keys = keys[arrays.find_run_offsets(keys)[:-1]]
            run_offsets = arrays.find_run_offsets(keys - np.arange(len(keys)))
            diagonals, item_pos = np.divmod(keys[run_offsets[:-1]], 1 << pos_bits)
            runs = np.stack(
                [
                    item_pos,
                    item_pos + diagonals,
                    np.diff(run_offsets) + self._matching.q - 1,
                ]
            )
            for start in range(0, len(item_pos), _RUNS_PER_BATCH):
                yield runs[:, start : start + _RUNS_PER_BATCH]

    def _grown(
        self, codes: np.ndarray, runs: np.ndarray, step: int, locate: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each run left (`step` -1) or right (1) by banded alignment around its diagonal.

        For each edit count and run, return the maximum number of item characters aligned and, if
        `locate` is set, the number of text characters they span.
        """
        item_pos, text_pos, run_lengths = runs
        item_idx = self._owners[item_pos]
        max_edits = self._slack
        remaining = (
            self._ends[item_idx] - item_pos - run_lengths
            if step > 0
            else item_pos - self._starts[item_idx]
        )
        item_pos, text_pos = runs[:2] + (run_lengths if step > 0 else -1)
        item_extents, text_extents = np.zeros(
            (2, max_edits + 2, len(item_pos)), np.int32
        )

        band = np.arange(-max_edits, max_edits + 1)[:, None]
        active = np.arange(len(item_pos))
        cost_dtype = np.min_scalar_type(self._reach + 2 * max_edits + 2)
        costs = np.repeat(
            np.where(band < 0, max_edits + 1, band).astype(cost_dtype),
            len(active),
            axis=1,
        )
        for start in range(0, self._reach, _ROWS_PER_BATCH):
            extendable = np.flatnonzero(
                (costs.min(axis=0) <= max_edits) & (remaining[active] > start)
            )
            if not len(extendable):
                break
            active = active[extendable]
            costs = costs.take(extendable, axis=1)
            rows = np.arange(start, min(start + _ROWS_PER_BATCH, self._reach))
            columns = np.arange(start - max_edits, rows[-1] + max_edits + 1)
            item_codes = self._codes.take(
                item_pos[active] + step * rows[:, None], mode="clip"
            )
            text_codes = codes.take(
                text_pos[active] + step * columns[:, None], mode="clip"
            )
            for row, in_bounds in enumerate(rows[:, None] < remaining[active]):
                deletion_costs = costs[1:] + 1
                costs += (text_codes[row : row + len(band)] != item_codes[row]).view(
                    np.uint8
                )
                np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
                for stride in (1 << bit for bit in range(max_edits.bit_length())):
                    np.minimum(
                        costs[stride:], costs[:-stride] + stride, out=costs[stride:]
                    )
                edits = np.where(
                    in_bounds,
                    np.minimum(costs.min(axis=0), max_edits + 1),
                    max_edits + 1,
                )
                item_extents[edits, active] = start + row + 1
                if locate:
                    text_extents[edits, active] = (
                        start + row + 1 + costs.argmin(axis=0) - max_edits
                    )
        return item_extents[:-1], text_extents[:-1]

    def _aligned(self, codes: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Return (item index, text position, start, end, edits) for each run inside a match."""
        item_left, item_right = (
            self._grown(codes, runs, step, locate=False)[0] for step in (-1, 1)
        )
        edit_counts = np.arange(self._slack + 1)
        # Each split of the edits between the two sides corresponds to a different passage offset.
        max_lengths = runs[2] + np.stack(
            [(item_left[: n + 1] + item_right[n::-1]).max(axis=0) for n in edit_counts]
        )
        item_idx = self._owners[runs[0]]
        min_lengths = np.searchsorted(
            self._matching.budgets(np.arange(self._reach + 1)), edit_counts
        )
        is_match = max_lengths >= np.maximum(
            self._shortest[item_idx], min_lengths[:, None]
        )
        matched = np.flatnonzero(is_match.any(axis=0))
        item_idx, runs, edits = (
            item_idx[matched],
            runs[:, matched],
            is_match[:, matched].argmax(axis=0),
        )

        (item_left, text_left), (item_right, text_right) = (
            self._grown(codes, runs, s, locate=True) for s in (-1, 1)
        )
        left_edits, right_edits = np.nonzero(
            edit_counts[:, None] + edit_counts <= self._slack
        )
        lengths = item_left[left_edits] + runs[2] + item_right[right_edits]
        costs = (left_edits + right_edits)[:, None]
        valid = lengths >= np.maximum(self._shortest[item_idx], min_lengths[costs])
        best = np.where(valid, lengths - _CHARS_PER_EDIT * costs, -np.inf).argmax(
            axis=0
        )
        (_, text_pos, run_lengths), run_idx = runs, np.arange(len(matched))
        starts = text_pos - text_left[left_edits[best], run_idx]
        ends = text_pos + run_lengths + text_right[right_edits[best], run_idx]
        return np.stack([item_idx, text_pos, starts, ends, edits], 1)

    def search(self, texts: pa.Array) -> tuple[np.ndarray, list]:
        """Return each match's text index, and the item id, start, end and edits columns."""
        # The padding exceeds the maximum edit budget, so a match cannot span two texts.
        normalised = NormalisedTexts.of(
            texts, arrays.LETTERS_AND_DIGITS, gap=2 * self._slack + 2
        )
        codes = np.append(normalised.codes, np.uint32(arrays.PAD_CODE))
        matches = [self._aligned(codes, runs) for runs in self._runs(codes)]
        item_idx, text_pos, starts, ends, edits = np.concatenate(
            [np.zeros((0, 5), np.int64), *matches]
        ).T
        text_idx = np.searchsorted(normalised.starts, text_pos, side="right") - 1
        spans = (
            normalised.source_of(text_idx, starts),
            normalised.source_of(text_idx, ends - 1) + 1,
        )
        return text_idx, [self._item_ids.take(item_idx), *spans, edits]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield deduplicated items in blocks of about `block_bytes`, collecting one block at a time."""
    items = benchmark.select(col("item_id").cast("long"), sanitised_text()).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(text_bytes() + 8)).first()[0] or 1) / block_bytes
    )
    for block in range(num_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block
        ).toArrow()


def _find_matches(docs: DataFrame, items: pa.Table, matching: MatchConfig) -> DataFrame:
    index = PassageIndex(
        *(column.combine_chunks() for column in items.columns), matching
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in arrays.iter_chunks(
                batch["text"], 2 * arrays.CHUNK_BYTES
            ):
                text_idx, columns = index.search(texts)
                leaks = pa.StructArray.from_arrays(
                    columns, ["item_id", "start", "end", "edits"]
                )
                yield pa.record_batch(
                    {"key": batch["key"].take(offset + text_idx), "leak": leaks}
                )

    keyed_docs = docs.select(row_key(), sanitised_text())
    schema = (
        f"key {keyed_docs.schema['key'].dataType.simpleString()}, leak {_LEAK_TYPE}"
    )
    return keyed_docs.mapInArrow(search_batches, schema).select("key", "leak.*")


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig, block_bytes: int
) -> DataFrame:
    """Return one row per contaminated document, with its `key` and `leaks`."""
    span_aggs = (
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    )
    block_matches = [
        checkpointed(
            _find_matches(docs, items, matching)
            .groupBy("key", "item_id")
            .agg(*span_aggs)
        )
        for items in _blocks(benchmark, block_bytes)
    ]
    leaks = sort_array(collect_list(struct("item_id", "start", "end", "edits")))
    return checkpointed(
        reduce(DataFrame.union, block_matches).groupBy("key").agg(leaks.alias("leaks"))
    )


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array with one entry per matched benchmark item.

    Each entry has the `item_id`, the `start` of the first and the `end` of the last matching
    passage as code point offsets into the text, and the minimum `edits` over those passages.
    `benchmark` must have `item_id` and `text` columns; if it exceeds `block_bytes`, the corpus is
    scanned once per block of that size.

    Null and empty texts on either side never match, and an empty benchmark flags nothing.
    Benchmark items are deduplicated. Every row of `docs` is returned, regardless of its id or text
    length; empty input gives empty output. The added columns overwrite any with the same names.
    """
    leaks = _find_leaks(docs, benchmark, matching, block_bytes)
    joined = lookup_join(wrap_rows(docs, row_key()), leaks, "key", "left")
    leaks_or_empty = coalesce("leaks", array().cast(f"array<{_LEAK_TYPE}>"))
    flagged = joined.withColumns(
        {"contaminated": col("leaks").isNotNull(), "leaks": leaks_or_empty}
    )
    return unwrap_rows(flagged, "contaminated", "leaks")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of `docs` that `flag_leaks` would flag, leaving the rest unchanged."""
    contaminated_keys = _find_leaks(docs, benchmark, matching, BLOCK_BYTES).select(
        "key"
    )
    return unwrap_rows(
        lookup_join(wrap_rows(docs, row_key()), contaminated_keys, "key", "left_anti")
    )
