"""TF-IDF vectors over word shingles, with document frequencies counted over the whole corpus.

There are about as many distinct shingles as words in the corpus, so they are shuffled in packed
form: once to count them, once to join the counts and, if shared, once to regroup by document. A
shingle id consists of its bucket and a *residue* of 32 more hash bits. Buckets grow in number with
the corpus rather than in size, so at any scale about one shingle in 4,000 has an id collision. One
collision could falsely match two single-shingle texts, so those get a second, independent id.

A shingle unique to one document cannot match anything. A document's unique shingles are therefore
collapsed into one placeholder element with their total weight, which preserves all similarities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    xxhash64,
)

from rosterlake.llm import arrays
from rosterlake.llm.corpus import (
    document_id,
    sanitised_text,
    checkpoint_and_free_shuffles,
    to_spark_schema,
    text_bytes,
)
from rosterlake.llm.parcels import PackedShuffle, pack_blobs

# Bytes of text per bucket: about a million shingles.
BUCKET_BYTES = 6 << 20
_MIN_BUCKETS = 32
_MAX_SPLIT_BUCKETS = 100_000
_BLOCK_BYTES = 4 << 20
_MERGE_ENTRIES = 1 << 22
# Maximum similarity of a text with one full shingle to a different text, given weights in [1, 2].
_MAX_SINGLE_SHINGLE_SHARE = 2 / 3

_COUNT_DTYPES = {"residue": np.uint32, "df": np.int64}
VECTORS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "rarity": pa.float64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
    }
)


def inverse_document_frequency(df: np.ndarray | int, documents: int) -> np.ndarray:
    """Compute the smoothed IDF, 1 + log_N(N / df), which is in [1, 2] for any corpus size.

    Without this bound, the shingles of a heavily duplicated text would have such low weights that
    a few edits could hide a duplicate.
    """
    return 1 + np.log((documents + 1) / df) / math.log(documents + 1)


@dataclass(frozen=True)
class _ShingleWeighter:
    """Executor-side TF-IDF steps. `splits` maps each skewed bucket to its number of salted parts."""

    width: int
    documents: int
    buckets: int
    min_shared: float
    counts: PackedShuffle
    uses: PackedShuffle
    weights: PackedShuffle
    splits: Mapping[int, int] = field(default_factory=dict)

    def _shingles(self, texts: pa.Array, digests: np.ndarray) -> list[np.ndarray]:
        """Return the text index, hash and term frequency of each distinct (text, shingle) pair."""
        words = arrays.TokenizedTexts.of(texts)
        word_counts = np.diff(words.bounds)
        # Pad short texts to one shingle. Texts with no words are identified by their digest.
        pad_sizes = np.maximum(self.width - word_counts, 0)
        padding = np.repeat(
            np.where(word_counts > 0, 0, digests).view(np.uint64), pad_sizes
        )
        padded = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], pad_sizes), padding
        )
        shingle_counts = word_counts + pad_sizes - self.width + 1
        starts = arrays.concat_ranges(
            arrays.sizes_to_offsets(word_counts + pad_sizes)[:-1], shingle_counts
        )
        hashes = arrays.hash_ngrams(padded, self.width)[starts]
        text_idx = np.repeat(np.arange(len(texts)), shingle_counts)
        needs_second_id = (
            word_counts < self.width + (self.min_shared > _MAX_SINGLE_SHINGLE_SHARE)
        )[text_idx]
        hashes = np.append(hashes, arrays.mix64(~hashes[needs_second_id]))
        text_idx = np.append(text_idx, text_idx[needs_second_id])
        pair_ids = (
            pa.array(hashes + text_idx.view(np.uint64))
            .dictionary_encode()
            .indices.to_numpy()
        )
        tf = np.bincount(pair_ids)
        distinct_idx = np.empty(len(tf), np.intp)
        distinct_idx[pair_ids] = np.arange(len(pair_ids))
        return [text_idx[distinct_idx], hashes[distinct_idx], tf]

    def _blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each block of rows with its shingles' row indices, buckets, residues and counts."""
        for batch in batches:
            for block_offset, block in arrays.iter_chunks(batch["text"], _BLOCK_BYTES):
                rows = batch.slice(block_offset, len(block))
                chunk_results = []
                for chunk_offset, texts in arrays.iter_chunks(
                    block, arrays.CHUNK_BYTES // 2
                ):
                    digests = rows["digest"].slice(chunk_offset, len(texts)).to_numpy()
                    text_idx, hashes, tf = self._shingles(texts, digests)
                    chunk_results.append([chunk_offset + text_idx, hashes, tf])
                text_idx, hashes, tf = map(np.concatenate, zip(*chunk_results))
                buckets = (hashes >> np.uint64(32)).view(np.int64) * self.buckets >> 32
                yield rows, text_idx, buckets, hashes.astype(np.uint32), tf

    def local_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, _, buckets, residues, _ in self._blocks(batches):
            shingle_ids, doc_freq = np.unique(
                buckets << 32 | residues, return_counts=True
            )
            yield self.counts.pack(shingle_ids >> 32, shingle_ids, doc_freq)

    def shared_counts(
        self, key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit a bucket's shared shingles, their document frequencies and total postings (`uses`)."""

        def merge_counts(partials: list) -> list[np.ndarray]:
            residues, doc_freq = map(np.concatenate, zip(*partials))
            order = np.sort(
                residues.astype(np.int64) << 31 | np.arange(len(doc_freq))
            ) & ((1 << 31) - 1)
            run_starts = arrays.find_run_offsets(residues[order])[:-1]
            return [
                residues[order[run_starts]],
                np.add.reduceat(doc_freq[order], run_starts),
            ]

        partials = []
        for batch in batches:
            partials.append(self.counts.unpack(batch))
            if sum(len(doc_freq) for _, doc_freq in partials[1:]) > _MERGE_ENTRIES:
                partials = [merge_counts(partials)]
        residues, doc_freq = merge_counts(partials)
        shared_cols = {
            "residue": [residues[doc_freq > 1].tobytes()],
            "df": [doc_freq[doc_freq > 1].tobytes()],
        }
        yield pa.record_batch(
            {"bucket": [key[0].as_py()], **shared_cols, "uses": [int(doc_freq.sum())]}
        )

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = np.ones(self.buckets, np.int64)
        splits[list(self.splits)] = list(self.splits.values())
        for rows, text_idx, buckets, residues, tf in self._blocks(batches):
            doc_ids = rows["doc_id"].to_numpy()
            salt = int(arrays.mix64(doc_ids[:1].view(np.uint64))[0] >> np.uint64(1))
            salted_buckets = buckets + (salt % splits * self.buckets)[buckets]
            yield self.uses.pack(salted_buckets, residues, doc_ids[text_idx], tf)
            # Send each text's total shingle count in the same shuffle, under a negative bucket id.
            sentinel_buckets = np.full(len(doc_ids), -1 - salt % self.buckets)
            yield self.uses.pack(
                sentinel_buckets,
                rows["digest"].to_numpy(),
                doc_ids,
                np.bincount(text_idx, tf),
            )

    def weigh(self, key: tuple, postings: pa.Table, counts: pa.Table) -> pa.Table:
        """Attach IDFs to shared shingles and re-key them, with the shingle totals, by document."""
        salted_bucket = key[0].as_py()
        bucket = salted_bucket % self.buckets if salted_bucket >= 0 else -1
        shared_residues, doc_freq = self.counts.unpack(counts)
        residues, doc_ids, tf = self.uses.unpack(postings)
        match_idx = (
            pc.index_in(residues, pa.array(shared_residues)).fill_null(-1).to_numpy()
        )
        keep_idx = np.flatnonzero((match_idx >= 0) | (bucket < 0))
        idf = np.append(inverse_document_frequency(doc_freq, self.documents), 0)[
            match_idx[keep_idx]
        ]
        shingle_ids = bucket << 32 | residues[keep_idx].astype(np.int64)
        doc_buckets = arrays.mix64(doc_ids[keep_idx].view(np.uint64)) % np.uint64(
            self.buckets
        )
        return pa.table(
            self.weights.pack(
                doc_buckets.view(np.int64),
                doc_ids[keep_idx],
                shingle_ids,
                tf[keep_idx],
                idf,
            )
        )

    def vectors(self, entries: pa.Table) -> pa.Table:
        """Build vectors for the bucket's documents that have enough shared weight to match."""
        doc_ids, shingle_ids, tf, idf = self.weights.unpack(entries)
        order = np.lexsort((shingle_ids, doc_ids))
        run_starts = arrays.find_run_offsets(doc_ids[order], shingle_ids[order])[:-1]
        doc_ids, shingle_ids, idf = (
            column[order[run_starts]] for column in (doc_ids, shingle_ids, idf)
        )
        tf = np.maximum.reduceat(tf[order], run_starts).astype(np.float64)

        # A document's totals sort first. Reuse the first as its placeholder and drop any others.
        offsets = arrays.find_run_offsets(doc_ids)
        doc_starts, weights = offsets[:-1], tf * idf
        total_tf = np.add.reduceat(tf * (shingle_ids < 0), doc_starts)
        shared_weight = np.add.reduceat(weights, doc_starts)
        unshared_tf = (
            total_tf - np.add.reduceat(tf * (shingle_ids >= 0), doc_starts)
        ).clip(min=0)
        weights[doc_starts] = unshared_tf * inverse_document_frequency(
            1, self.documents
        )
        shingle_ids[doc_starts] = arrays.mix64(
            doc_ids[doc_starts].view(np.uint64)
        ).view(np.int64) | np.int64(-1 << 63)
        total_weight = shared_weight + weights[doc_starts]
        is_candidate = shared_weight >= (self.min_shared - 1e-6) * total_weight
        keep_mask = np.repeat(is_candidate, np.diff(offsets)) & (weights > 0)
        offsets = arrays.find_run_offsets(doc_ids[keep_mask])
        blobs = pack_blobs(shingle_ids[keep_mask], offsets), pack_blobs(
            weights[keep_mask].astype(np.float32), offsets
        )
        return pa.table(
            [
                doc_ids[doc_starts[is_candidate]],
                (total_weight / total_tf)[is_candidate],
                *blobs,
            ],
            schema=VECTORS_SCHEMA,
        )


def build_shared_vectors(
    docs: DataFrame, width: int, min_shared: float, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Build vectors for documents with at least `min_shared` of their weight in shared shingles.

    Other documents cannot reach that similarity with any document. The result follows
    `VECTORS_SCHEMA`: `shingles` holds sorted 64-bit ids and `weights` holds 32-bit floats.
    `rarity` is the mean IDF, which is lowest for the most central documents in a cluster.
    """
    valid_df = docs.filter("doc_id IS NOT NULL")
    n_docs, total_bytes = valid_df.agg(count("*"), F.sum(text_bytes() + 8)).first()
    n_buckets = max(_MIN_BUCKETS, math.ceil((total_bytes or 0) / bucket_bytes))
    weighter = _ShingleWeighter(
        width,
        max(n_docs, 1),
        n_buckets,
        min_shared,
        counts=PackedShuffle.among(n_buckets, **_COUNT_DTYPES),
        uses=PackedShuffle.among(
            n_buckets, residue=np.uint32, doc=np.int64, tf=np.uint32
        ),
        weights=PackedShuffle.among(
            n_buckets, doc=np.int64, name=np.int64, tf=np.uint32, idf=np.float32
        ),
    )
    texts_df = valid_df.select(document_id(), sanitised_text()).withColumn(
        "digest", xxhash64("text")
    )

    def count_shared_shingles(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return weighter.shared_counts(key, batches)

    partial_counts = weighter.counts.delivered(
        texts_df.mapInArrow(weighter.local_counts, weighter.counts.schema)
    )
    counts_df = checkpoint_and_free_shuffles(
        partial_counts.applyInArrow(
            count_shared_shingles, f"{PackedShuffle(_COUNT_DTYPES).schema}, uses long"
        )
    )

    # Salt buckets skewed by a very frequent shingle, replicating their counts to each part.
    sized_df = counts_df.withColumn(
        "parts", ceil(col("uses") / max(1, bucket_bytes // 3))
    )
    skewed_df = (
        sized_df.filter("parts > 1")
        .orderBy(desc("parts"), "bucket")
        .limit(_MAX_SPLIT_BUCKETS)
    )
    weighter = replace(
        weighter, splits=dict(skewed_df.select("bucket", "parts").collect())
    )
    salted_buckets = sequence("bucket", col("parts") * n_buckets - 1, lit(n_buckets))
    replicated_df = sized_df.select(
        explode(salted_buckets).alias("bucket"), "residue", "df"
    )

    postings = weighter.uses.delivered(
        texts_df.mapInArrow(weighter.postings, weighter.uses.schema)
    )
    weighted_df = postings.cogroup(replicated_df.groupBy("bucket")).applyInArrow(
        lambda key, bucket_postings, counts: weighter.weigh(
            key, bucket_postings, counts
        ),
        weighter.weights.schema,
    )
    by_document = weighter.weights.delivered(weighted_df)
    return by_document.applyInArrow(
        lambda entries: weighter.vectors(entries), to_spark_schema(VECTORS_SCHEMA)
    )
