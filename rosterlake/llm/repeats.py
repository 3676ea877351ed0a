"""Exact substring deduplication using bucketed suffix sorting on Spark.

A *window* is the first `min_bytes` bytes of a suffix. Its *anchor* (minimizer) is the minimum hash
of its q-grams, so equal windows have equal anchors regardless of position. Adjacent windows usually
share an anchor and are shuffled together as one *piece* of text.

1. Shuffle only the anchors. A piece whose anchor occurs once cannot contain a repeat.
2. Extract the remaining pieces and shuffle them by anchor. Each task sorts their suffixes by
   bucket-pointer refinement; windows that end up in the same bucket are repeats.
3. Join the repeats back to their documents and remove them.

Hashes are only used for routing. Window equality is always checked on the actual bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    lit,
    pmod,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from rosterlake.llm import arrays
from rosterlake.llm.corpus import document_id, to_spark_schema
from rosterlake.llm.suffix_buckets import compute_bucket_pointers

# An anchor with more distinct pieces than this is skewed: its windows are partitioned individually.
SKEW_THRESHOLD_PIECES = 4096
# Sample one in this many texts to detect skew. This only affects partitioning, not the result.
_SAMPLE_INTERVAL = 32
_MAX_SKEWED_ANCHORS = 1 << 18
_PIECE_WINDOWS = 256
_SORT_BYTES = 1 << 16
_PIECE_CACHE_SIZE = 1 << 16
_BATCH_ROWS = 1 << 13

_KEY_COLUMNS = ("doc_id", "digest")
_LOCATION_FIELDS = {
    "doc_id": pa.int64(),
    "digest": pa.int64(),
    "start": pa.int32(),
    "windows": pa.int32(),
}
_ANCHORS_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | {
        "anchor": pa.int64(),
        "content": pa.int64(),
        "recurs": pa.bool_(),
        "twin": pa.int32(),
    }
)
_PIECES_SCHEMA = pa.schema(
    _LOCATION_FIELDS | {"anchor": pa.int64(), "piece": pa.binary()}
)
_RUNS_SCHEMA = pa.schema(_LOCATION_FIELDS)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting a few thousand at a time."""
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS // 4):
            columns = batch.slice(offset, _BATCH_ROWS // 4).columns
            yield from zip(
                *(
                    c.to_pylist() if c.null_count else c.to_numpy(False).tolist()
                    for c in columns
                )
            )


def _iter_batches(
    rows: Iterator[tuple], schema: pa.Schema, size: int = _BATCH_ROWS
) -> Iterator:
    while chunk := list(islice(rows, size)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema)


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge adjacent or overlapping (start, end) ranges. The input must be sorted."""
    merged = []
    for start, end in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _unpack_runs(runs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Decode the runs packed by `_with_runs` into (start, windows) pairs."""
    return (divmod(int(run), 1 << 32) for run in runs)


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side steps, each mapping record batches to record batches."""

    min_bytes: int
    crowded: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    def _pieces(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each piece's text index, start, window count, anchor, content hash, and whether
        its anchor recurs in `texts`, which is required for the piece to repeat within itself.
        """
        data, text_offsets = arrays.get_byte_buffer(texts)
        q = 1 << max(0, (self.min_bytes // 3).bit_length() - 1)
        anchors = gram_hashes = arrays.hash_ngrams(data, q)
        covered = 1
        grams_per_window = self.min_bytes - q + 1
        while covered < grams_per_window:
            step = min(covered, grams_per_window - covered)
            anchors = np.minimum(anchors[:-step], anchors[step:])
            covered = covered + step

        def hash_windows(positions: np.ndarray) -> np.ndarray:
            hashes = gram_hashes[positions + self.min_bytes - q]
            for offset in range(0, self.min_bytes - q, q):
                hashes = arrays.mix64(hashes) ^ gram_hashes[positions + offset]
            return hashes

        ends = np.maximum(text_offsets[1:] - self.min_bytes + 1, text_offsets[:-1])
        boundaries = np.unique(
            np.concatenate([arrays.find_run_offsets(anchors), text_offsets, ends])
        )
        text_idx = np.searchsorted(text_offsets, boundaries[:-1], side="right") - 1
        in_bounds = boundaries[:-1] < ends[text_idx]
        text_idx = text_idx[in_bounds]
        starts = boundaries[:-1][in_bounds]
        stops = boundaries[1:][in_bounds]

        is_skewed = np.isin(anchors[starts], self.crowded)
        max_windows = np.where(is_skewed, 1, _PIECE_WINDOWS)
        n_pieces = -(-(stops - starts) // max_windows)
        run_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
        starts = starts[run_idx] + max_windows[run_idx] * arrays.concat_ranges(
            np.zeros_like(n_pieces), n_pieces
        )
        n_windows = np.minimum(max_windows[run_idx], stops[run_idx] - starts)
        first_hash = hash_windows(starts)
        last_hash = hash_windows(starts + n_windows - 1)
        keys = np.where(is_skewed[run_idx], first_hash, anchors[starts])
        content_hashes = arrays.mix64(first_hash) ^ last_hash
        low_hashes, counts = np.unique(
            gram_hashes[gram_hashes <= anchors.max(initial=0)], return_counts=True
        )
        recurs = np.isin(anchors[starts], low_hashes[counts > 1]) & (n_windows > 1)
        locations = [
            text_idx[run_idx],
            starts - text_offsets[text_idx[run_idx]],
            n_windows,
        ]
        return [*locations, keys.view(np.int64), content_hashes.view(np.int64), recurs]

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per piece. `twin` counts earlier pieces in the block with the same anchor.

        When an anchor `recurs` in a block, only its first piece needs to be matched against other
        blocks. This prevents a frequent anchor from overloading a single task.
        """
        for batch in batches:
            for block_offset, block in arrays.iter_chunks(
                batch["data"], 16 * arrays.CHUNK_BYTES
            ):
                chunk_results = []
                for chunk_offset, texts in arrays.iter_chunks(
                    block, arrays.CHUNK_BYTES // 4
                ):
                    text_idx, *other_cols = self._pieces(texts)
                    chunk_results.append(
                        [block_offset + chunk_offset + text_idx, *other_cols]
                    )
                text_idx, starts, n_windows, keys, content_hashes, recurs = map(
                    np.concatenate, zip(*chunk_results)
                )
                order = np.argsort(keys, kind="stable")
                sizes = np.diff(arrays.find_run_offsets(keys[order]))
                ranks = np.empty(len(keys), np.int32)
                ranks[order] = arrays.concat_ranges(np.zeros_like(sizes), sizes)
                recurs[order] |= np.repeat(sizes > 1, sizes)
                key_cols = [batch[name].take(text_idx) for name in _KEY_COLUMNS]
                location_cols = [starts.astype(np.int32), n_windows.astype(np.int32)]
                yield pa.record_batch(
                    [*key_cols, *location_cols, keys, content_hashes, recurs, ranks],
                    _ANCHORS_SCHEMA,
                )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the bytes of candidate pieces. Third and later copies within a task are known
        repeats that don't affect the sort, so they go to an arbitrary partition without bytes.
        """

        def iter_pieces() -> Iterator[tuple]:
            piece_counts: dict[bytes, int] = {}
            for doc_id, digest, data, runs, anchors in _iter_rows(batches):
                known_repeats = []
                for (start, n_windows), anchor in zip(
                    _unpack_runs(runs), anchors.tolist()
                ):
                    piece = data[start : start + n_windows + self.min_bytes - 1]
                    piece_counts[piece] = count = piece_counts.get(piece, 0) + 1
                    if count > 2:
                        known_repeats.append((start, start + n_windows))
                    else:
                        yield doc_id, digest, start, n_windows, anchor, piece
                for start, end in _merge_ranges(known_repeats):
                    partition_key = zlib.crc32(repr((doc_id, digest, start)).encode())
                    yield doc_id, digest, start, end - start, partition_key, None
                if len(piece_counts) > _PIECE_CACHE_SIZE:
                    piece_counts.clear()

        return _iter_batches(iter_pieces(), _PIECES_SCHEMA)

    def _refined(
        self, pieces: list[bytes], locations: list[tuple | None]
    ) -> Iterator[tuple]:
        """Yield runs of repeated windows for the `pieces` whose location is not None."""
        piece_offsets = arrays.sizes_to_offsets(list(map(len, pieces)))
        n_windows = np.diff(piece_offsets) - self.min_bytes + 1
        starts = arrays.concat_ranges(piece_offsets[:-1], n_windows)
        buckets = compute_bucket_pointers(
            np.frombuffer(b"".join(pieces), np.uint8), self.min_bytes
        )[starts]
        is_repeat = np.bincount(buckets)[buckets] > 1
        piece_idx = np.repeat(np.arange(len(pieces)), n_windows)
        runs = arrays.find_run_offsets(is_repeat, piece_idx)
        run_starts = runs[:-1][is_repeat[runs[:-1]]]
        sizes = np.diff(runs)[is_repeat[runs[:-1]]]
        offsets = starts[run_starts] - piece_offsets[piece_idx[run_starts]]
        for idx, offset, size in zip(
            piece_idx[run_starts].tolist(), offsets.tolist(), sizes.tolist()
        ):
            if locations[idx]:
                doc_id, digest, start, _ = locations[idx]
                yield doc_id, digest, start + offset, size

    def repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find runs of repeated windows. Input pieces must be sorted by anchor and bytes."""

        def iter_runs() -> Iterator[tuple]:
            pieces, locations, buffered_bytes = [], [], 0
            for _, bucket in groupby(_iter_rows(batches), itemgetter(4)):
                for piece, copies in groupby(bucket, itemgetter(5)):
                    # Every window of a duplicated piece is a repeat, so sort only one copy.
                    head = list(islice(copies, 2))
                    is_unique = piece is not None and len(head) == 1
                    if not is_unique:
                        yield from (row[:4] for row in chain(head, copies))
                    if piece is not None:
                        pieces.append(piece)
                        locations.append(head[0][:4] if is_unique else None)
                        buffered_bytes += len(piece)
                if buffered_bytes >= _SORT_BYTES:
                    yield from self._refined(pieces, locations)
                    pieces, locations, buffered_bytes = [], [], 0
            if pieces:
                yield from self._refined(pieces, locations)

        return _iter_batches(iter_runs(), _RUNS_SCHEMA)

    def remove(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_results() -> Iterator[tuple]:
            for doc_id, _, data, runs in _iter_rows(batches):
                byte_ranges = (
                    (start, start + n + self.min_bytes - 1)
                    for start, n in _unpack_runs(runs)
                )
                spans = _merge_ranges(byte_ranges)
                boundaries = [0, *chain.from_iterable(spans), len(data)]
                kept_bytes = b"".join(
                    data[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
                yield doc_id, len(data), list(map(tuple, spans)), kept_bytes

        return _iter_batches(iter_results(), _RESULT_SCHEMA, size=256)


def _find_skewed_anchors(
    texts_df: DataFrame, finder: _RepeatFinder, threshold: int
) -> np.ndarray:
    """Return anchors estimated to have over `threshold` distinct pieces, capped to the largest."""
    sample_interval = max(1, min(_SAMPLE_INTERVAL, threshold // 64))
    sample_df = texts_df.filter(pmod("digest", sample_interval) == 0)
    anchors_df = sample_df.mapInArrow(finder.anchors, to_spark_schema(_ANCHORS_SCHEMA))
    counts_df = anchors_df.groupBy("anchor").agg(
        count_distinct("content").alias("pieces")
    )
    skewed_df = counts_df.filter(col("pieces") * sample_interval > threshold).orderBy(
        desc("pieces"), "anchor"
    )
    return (
        skewed_df.limit(_MAX_SKEWED_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
        .view(np.uint64)
    )


def _with_runs(texts_df: DataFrame, runs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Left-join each text to its sorted runs, each packed into a long, and their `extra_cols`."""
    packed_run = (shiftleft(col("start").cast("long"), 32) + col("windows")).alias(
        "runs"
    )
    join_key = struct(*_KEY_COLUMNS).alias("key")
    sorted_runs = sort_array(collect_set(struct(packed_run, *extra_cols))).alias(
        "listed"
    )
    grouped_df = (
        runs_df.withColumn("key", join_key)
        .repartition("key")
        .groupBy("key")
        .agg(sorted_runs)
    )
    joined_df = texts_df.select(join_key, "data").join(
        grouped_df.hint("merge"), "key", "left"
    )
    array_cols = (
        coalesce(f"listed.{name}", array()).alias(name)
        for name in ("runs", *extra_cols)
    )
    return joined_df.select("key.*", "data", *array_cols)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, skew_threshold: int = SKEW_THRESHOLD_PIECES
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs elsewhere.

    Returns, for each row, `doc_id`, `n_bytes`, the maximal `removed` byte ranges (start, end) and
    the `kept` bytes, which may begin or end mid-character. Texts are compared as UTF-8. Matches
    never cross document boundaries, but may be within one document or overlap. All occurrences
    are removed. Repeats are detected in the original input, not in the remaining text.

    Null texts are treated as empty, texts shorter than `min_bytes` are unchanged, and long texts
    are searched in full. Duplicate rows count as repeats of each other. Null and duplicate ids are
    allowed, other columns are ignored, and empty input produces empty output. `skew_threshold`
    only affects partitioning, never the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    data = coalesce(col("text").cast("binary"), lit(b""))
    texts_df = docs.select(
        document_id(), xxhash64(data).alias("digest"), data.alias("data")
    )
    finder = _RepeatFinder(min_bytes)
    finder = replace(
        finder, crowded=_find_skewed_anchors(texts_df, finder, skew_threshold)
    )

    anchors_df = texts_df.mapInArrow(
        finder.anchors, to_spark_schema(_ANCHORS_SCHEMA)
    ).drop("content")
    block_count = F.count("*").over(Window.partitionBy("anchor", "twin"))
    candidates_df = anchors_df.withColumn("blocks", block_count).filter(
        "recurs OR blocks > 1"
    )

    pieces_df = _with_runs(texts_df, candidates_df, "anchor").mapInArrow(
        finder.cut, to_spark_schema(_PIECES_SCHEMA)
    )
    sorted_df = pieces_df.repartition("anchor").sortWithinPartitions("anchor", "piece")
    runs_df = sorted_df.mapInArrow(finder.repeats, to_spark_schema(_RUNS_SCHEMA))
    return _with_runs(texts_df, runs_df).mapInArrow(
        finder.remove, to_spark_schema(_RESULT_SCHEMA)
    )
