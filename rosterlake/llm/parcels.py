"""Shuffle large numbers of small entries as packed binary arrays instead of one Spark row each.

Each task sends one packed row to each bucket. With millions of buckets those rows would be nearly
empty, so the shuffle then runs in two stages: first to a group of `FAN_OUT` buckets, and then to
the destination bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, xxhash64

from rosterlake.llm import arrays

FAN_OUT = 4096


def pack_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the raw bytes of each slice of `values` delimited by `bounds`."""
    buffers = (bounds * values.itemsize).astype(np.int32), np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
    )


@dataclass(frozen=True)
class PackedShuffle:
    """Shuffles entries as rows with a `bucket` id and one binary blob per column in `types`.

    `spread` is the number of buckets in each first-stage group.
    """

    types: Mapping[str, type]
    spread: int = 1

    @classmethod
    def among(cls, num_buckets: int, **types: type) -> PackedShuffle:
        return cls(types, FAN_OUT if num_buckets > FAN_OUT else 1)

    @property
    def _first_hop(self) -> PackedShuffle:
        return (
            PackedShuffle({"onward": np.uint16, **self.types})
            if self.spread > 1
            else self
        )

    @property
    def schema(self) -> str:
        return ", ".join(
            ["bucket long", *(f"{name} binary" for name in self._first_hop.types)]
        )

    def pack(self, bucket_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        if self.spread > 1:
            return self._first_hop.pack(*np.divmod(bucket_ids, self.spread), *columns)
        # NumPy sorts narrow integers in linear time.
        keys = bucket_ids - bucket_ids.min(initial=0)
        order = np.argsort(
            keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
        )
        bounds = arrays.find_run_offsets(bucket_ids[order])
        packed = {
            name: pack_blobs(column.astype(dtype, copy=False)[order], bounds)
            for (name, dtype), column in zip(self.types.items(), columns)
        }
        return pa.record_batch({"bucket": bucket_ids[order[bounds[:-1]]], **packed})

    def unpack(self, packed_rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
        """Unpack shuffled rows into one NumPy array per column."""
        return [
            arrays.get_byte_buffer(pa.table(packed_rows)[name].combine_chunks())[
                0
            ].view(dtype)
            for name, dtype in self.types.items()
        ]

    def delivered(self, packed_df: DataFrame) -> GroupedData:
        """Group the rows produced by `pack` by destination bucket."""

        def repack_by_destination(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bucket_offsets, *columns = self._first_hop.unpack(batch)
                entry_counts = (
                    np.diff(arrays.get_byte_buffer(batch["onward"])[1])
                    // bucket_offsets.itemsize
                )
                group_ids = np.repeat(batch["bucket"].to_numpy(), entry_counts)
                yield second_stage.pack(
                    group_ids * self.spread + bucket_offsets, *columns
                )

        if self.spread > 1:
            second_stage = PackedShuffle(self.types)
            salt = pmod(xxhash64(*self.types), max(1, self.spread // 4))
            partitioned_df = packed_df.repartition("bucket", salt).sortWithinPartitions(
                "bucket"
            )
            packed_df = partitioned_df.mapInArrow(
                repack_by_destination, second_stage.schema
            )
        return packed_df.groupBy("bucket")
