"""Binary storage for a tokenised corpus: one concatenated token id array with Elias-Fano offsets.

    <folder>/shards/*.tokens    token ids | document boundaries | document ids | footer
    <folder>/manifest/          Parquet: the shards in order, each with its global token offset

Token ids are little-endian and start at byte 0, so a trainer can memory-map them directly. They use
two bytes if the vocabulary allows, and otherwise four. Boundaries and document ids are both
Elias-Fano encoded, which avoids an index of 64-bit entries.

Each task attempt writes uniquely named files. The manifest is written last and lists only files
from successful attempts, so a lost executor leaves at most some orphaned files.
"""

from __future__ import annotations

import bisect
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from rosterlake.llm.arrays import sizes_to_offsets, iter_chunks, find_run_offsets
from rosterlake.llm.corpus import document_id, sanitised_text, to_spark_schema
from rosterlake.llm.elias_fano import EliasFano
from rosterlake.llm.token_ids import Encoder, can_encode_by_word
from rosterlake.sources.files import Folder

SHARD_TOKENS = 1 << 28
_ENCODE_BYTES = 2 << 20
_READ_TOKENS = 1 << 20

# Footer: boundary index size, doc id index size, minimum doc id, bytes per token id, magic bytes.
_FOOTER, _MARK = "<IIqB4s", b"EFT1"

_SHARDS_SCHEMA = pa.schema(
    {"task": pa.int32(), "part": pa.int32(), "file": pa.string()}
    | dict.fromkeys(["n_docs", "n_tokens", "first_doc_id", "last_doc_id"], pa.int64())
)
_DOCUMENTS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens"], pa.int64()) | {"ids": pa.binary()}
)


class _EncodedBatch(NamedTuple):
    doc_ids: pa.Array
    sizes: np.ndarray
    ids: np.ndarray


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_shard(
    uri: str, batches: Iterator[_EncodedBatch], id_bytes: int, max_tokens: int
) -> dict:
    """Write `batches` until the shard is full, leaving the rest unconsumed. Return shard stats."""
    filesystem, path = _storage(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    doc_ids, sizes, n_tokens = [], [], 0
    with filesystem.open_output_stream(path) as file:
        for batch in batches:
            file.write(batch.ids.astype(f"<u{id_bytes}").tobytes())
            doc_ids.append(batch.doc_ids.drop_null().to_numpy().copy())
            sizes.append(batch.sizes)
            n_tokens += len(batch.ids)
            if n_tokens >= max_tokens:
                break
        valid_ids = np.concatenate(doc_ids)
        first, last = (
            (int(valid_ids[0]), int(valid_ids[-1])) if len(valid_ids) else (None, None)
        )
        boundaries = EliasFano.encode(
            sizes_to_offsets(np.concatenate(sizes))
        ).to_bytes()
        doc_index = EliasFano.encode(
            (valid_ids - valid_ids[:1]).view(np.uint64)
        ).to_bytes()
        footer = struct.pack(
            _FOOTER, len(boundaries), len(doc_index), first or 0, id_bytes, _MARK
        )
        file.write(boundaries + doc_index + footer)
    n_docs = sum(map(len, sizes))
    return {
        "n_docs": n_docs,
        "n_tokens": n_tokens,
        "first_doc_id": first,
        "last_doc_id": last,
    }


class TokenShard:
    """Random-access reader for an open shard file. Documents with a null id come first."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        end = file.size() - struct.calcsize(_FOOTER)
        footer = file.read_at(struct.calcsize(_FOOTER), max(0, end))
        if end < 0 or not footer.endswith(_MARK):
            raise ValueError("this is not a complete token shard")
        boundary_bytes, doc_index_bytes, self._lowest, self._id_bytes, _ = (
            struct.unpack(_FOOTER, footer)
        )
        index = file.read_at(
            boundary_bytes + doc_index_bytes, end - boundary_bytes - doc_index_bytes
        )
        self.boundaries = EliasFano.from_bytes(index[:boundary_bytes])
        self._names = EliasFano.from_bytes(index[boundary_bytes:])
        self._unnamed = len(self) - self._names.count

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def doc_ids(self) -> pa.Array:
        valid_ids = pa.array(self._names.decode().view(np.int64) + self._lowest)
        return pa.concat_arrays([pa.nulls(self._unnamed, pa.int64()), valid_ids])

    def read(self, first: int, end: int) -> np.ndarray:
        """Return the token ids of documents `first:end`, using two index selects and one read."""
        start, stop = (
            self.boundaries.select(index) * self._id_bytes for index in (first, end)
        )
        return np.frombuffer(
            self._file.read_at(stop - start, start), f"<u{self._id_bytes}"
        )

    def find(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with `doc_id`."""
        delta = doc_id - self._lowest
        rank = bisect.bisect_left(
            range(self._names.count), delta, key=self._names.select
        )
        if rank == self._names.count or self._names.select(rank) != delta:
            raise KeyError(doc_id)
        return self.read(self._unnamed + rank, self._unnamed + rank + 1)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenise each text, append `end_id`, and write the token ids to `folder` in `doc_id` order.

    A null or empty text encodes to just `end_id`. Null doc ids sort first; rows with duplicate ids
    are all kept, ordered by text hash. Other columns are ignored, and empty input produces an
    empty manifest. Documents are never split, so a shard may slightly exceed `shard_tokens`.
    `tokenizer_file` is read on the driver. Executors write through PyArrow to `folder`, which must
    not already contain a manifest.
    """
    target = Folder(docs.sparkSession, folder)
    if target.names("manifest"):
        raise FileExistsError(f"{target.path} already holds tokens")
    root = target.path
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer_json = tokenizer.to_str()
    by_word = can_encode_by_word(tokenizer_json)
    id_bytes = 2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_EncodedBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json, by_word)
            for first_row, texts in iter_chunks(batch["text"], _ENCODE_BYTES):
                ids, offsets = encoder.encode(texts)
                doc_ids = batch["doc_id"].slice(first_row, len(texts))
                yield _EncodedBatch(
                    doc_ids, np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id)
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded = encode_batches(batches)
        for part, first_batch in enumerate(encoded):
            file = (
                f"shards/{partition_id:06d}-{part:04d}-{uuid.uuid4().hex[:12]}.tokens"
            )
            stats = _write_shard(
                f"{root}/{file}", chain([first_batch], encoded), id_bytes, shard_tokens
            )
            shard = {"task": partition_id, "part": part, "file": file, **stats}
            yield pa.RecordBatch.from_pylist([shard], _SHARDS_SCHEMA)

    df = docs.select(document_id(), sanitised_text()).withColumn(
        "tie", xxhash64("text")
    )
    shards = (
        df.orderBy("doc_id", "tie")
        .drop("tie")
        .mapInArrow(write_partition, to_spark_schema(_SHARDS_SCHEMA))
    )
    # An unpartitioned window is safe here: there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("task", "part")) - col("n_tokens")
    shards.withColumn("start", start).drop("task", "part").write.parquet(
        f"{root}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's `file`, `n_docs`, `n_tokens`, `first_doc_id`, `last_doc_id` and `start`."""
    return spark.read.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens` and `ids` (32-bit, LE)."""
    root = Folder(spark, folder).path

    def read_shard(shard: TokenShard, start: int) -> Iterator[pa.RecordBatch]:
        doc_ids = shard.doc_ids()
        offsets = shard.boundaries.decode().astype(np.int64)
        splits = find_run_offsets(offsets[:-1] // _READ_TOKENS).tolist()
        for first, end in zip(splits, splits[1:]):
            batch_offsets = offsets[first : end + 1]
            buffers = ((batch_offsets - batch_offsets[0]) * 4).astype(
                np.int32
            ), shard.read(first, end).astype("<u4")
            ids = pa.Array.from_buffers(
                pa.binary(), end - first, [None, *map(pa.py_buffer, buffers)]
            )
            yield pa.record_batch(
                [
                    doc_ids[first:end],
                    start + batch_offsets[:-1],
                    np.diff(batch_offsets),
                    ids,
                ],
                _DOCUMENTS_SCHEMA,
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = _storage(f"{root}/{entry['file']}")
            with filesystem.open_input_file(path) as file:
                yield from read_shard(TokenShard(file), entry["start"])

    manifest = read_manifest(spark, folder).select("file", "start")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, to_spark_schema(_DOCUMENTS_SCHEMA)
    )
