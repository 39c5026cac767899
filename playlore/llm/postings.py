"""Shuffle utilities for grouping equal hashes across a corpus.

A corpus has about one posting (a hash and its owner) per word. One Spark row per posting would be
many times the size of the text, so postings are shuffled as packed arrays, one row per bucket and
text batch. Owners and counts take up more of that data as the number of buckets grows. They are
byte-stream-split encoded (all first bytes, then all second bytes, etc.) to improve compression.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.llm.batches import (
    flatten_string_bytes,
    iter_groups,
    positions_within_groups,
    find_run_starts,
)
from playlore.llm.words import HASH_MULTIPLIER
from playlore.session import shuffle_partitions

PACKED_POSTINGS_SCHEMA = "bucket int, hashes binary, owners binary, counts binary"
PACKED_RECORDS_SCHEMA = "bucket int, records binary"
# A document key plus a caller-defined integer.
OWNER_DTYPE = np.dtype([("doc_key", "<i8"), ("version", "<i8"), ("detail", "<i4")])
# Bytes of source text per bucket. A task holds one bucket's postings in memory.
BUCKET_TEXT_BYTES = 16 << 20
# If the bucket count exceeds both this and the shuffle partition count, a task processes several
# buckets sequentially.
BUCKET_TASKS = 20_000


class Postings(NamedTuple):
    """Columnar postings, where ``hashes[i]`` occurs in ``owners[holders[i]]``."""

    hashes: np.ndarray
    holders: np.ndarray
    owners: np.ndarray


def estimate_bucket_count(texts: DataFrame) -> int:
    """Estimate the buckets needed for each to fit in memory, at least one per shuffle partition."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        shuffle_partitions(texts.sparkSession), -(-text_bytes // BUCKET_TEXT_BYTES)
    )


def build_owners(
    batch: pa.RecordBatch, row_indices: np.ndarray, details: np.ndarray
) -> np.ndarray:
    """Build owner records from the selected rows' document keys and the given details."""
    keys = (batch[name].to_numpy()[row_indices] for name in ("doc_key", "version"))
    return np.rec.fromarrays([*keys, details], dtype=OWNER_DTYPE).view(np.ndarray)


def pack_postings(postings: Postings, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack postings into one ``PACKED_POSTINGS_SCHEMA`` row per non-empty bucket."""
    order = np.argsort(buckets.astype(np.int64) << 32 | postings.holders)
    buckets = buckets[order]
    owner_indices = postings.holders[order]
    bucket_starts = find_run_starts(buckets)
    run_starts = find_run_starts(buckets, owner_indices)
    first_runs = np.searchsorted(run_starts, bucket_starts)
    return pa.record_batch(
        {
            "bucket": buckets[bucket_starts].astype(np.int32),
            "hashes": _to_binary_array(postings.hashes[order], bucket_starts),
            "owners": _to_bytewise_binary_array(
                postings.owners[owner_indices[run_starts]], first_runs
            ),
            "counts": _to_bytewise_binary_array(
                np.diff(run_starts, append=len(order)).astype("<i4"), first_runs
            ),
        }
    )


def unpack_postings(table: pa.Table, hash_type: type[np.integer]) -> Postings:
    """Unpack rows into postings, with the owners sorted in corpus order."""
    owners = unpack_bytewise(table, "owners", OWNER_DTYPE)
    order = np.lexsort([owners[name] for name in reversed(OWNER_DTYPE.names)])
    owner_indices = np.repeat(
        np.argsort(order).astype(np.int32), unpack_bytewise(table, "counts", "<i4")
    )
    return Postings(
        unpack_column(table, "hashes", hash_type), owner_indices, owners[order]
    )


def pack_records_by_owner(
    records: np.ndarray, owners: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack records into ``PACKED_RECORDS_SCHEMA`` rows, hash-partitioned by owner."""
    target_buckets = (owners["doc_key"] ^ owners["version"] ^ owners["detail"]).astype(
        np.uint64
    )
    target_buckets = (target_buckets * HASH_MULTIPLIER >> 32) % buckets
    order = np.argsort(target_buckets)
    bucket_starts = find_run_starts(target_buckets[order])
    bucket_ids = target_buckets[order[bucket_starts]].astype(np.int32)
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "records": _to_bytewise_binary_array(records[order], bucket_starts),
        }
    )


def unpack_column(table: pa.Table, column: str, dtype: DTypeLike) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].drop_null().to_pylist()), dtype)


def unpack_bytewise(table: pa.Table, column: str, dtype: DTypeLike) -> np.ndarray:
    """Decode a byte-stream-split column: ``owners``, ``counts`` or ``records``."""
    data, offsets = flatten_string_bytes(table[column].combine_chunks())
    width = np.dtype(dtype).itemsize
    byte_planes = [
        data[positions]
        for positions in _iter_byte_offsets(np.diff(offsets) // width, width)
    ]
    return np.column_stack(byte_planes).ravel().view(dtype)


def map_buckets(
    packed: DataFrame,
    buckets: int,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply a function to all rows of each bucket. A task loads one bucket at a time."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, bucket_batches in iter_groups(batches, "bucket"):
            yield func(pa.Table.from_batches(list(bucket_batches)))

    num_tasks = min(buckets, max(BUCKET_TASKS, shuffle_partitions(packed.sparkSession)))
    partitioned = packed.repartitionById(num_tasks, "bucket")
    clustered = (
        partitioned.sortWithinPartitions("bucket")
        if num_tasks < buckets
        else partitioned
    )
    return clustered.mapInArrow(process_partition, schema)


def _to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _to_bytewise_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    width = values.itemsize
    byte_planes = values.view(np.uint8).reshape(-1, width).T
    data = np.empty(values.nbytes, np.uint8)
    for plane, positions in zip(
        byte_planes, _iter_byte_offsets(np.diff(starts, append=len(values)), width)
    ):
        data[positions] = plane
    return _to_binary_array(data, starts * width)


def _iter_byte_offsets(row_sizes: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield the buffer offsets of each byte plane, given the number of values per row."""
    base_offsets = np.repeat(
        (np.cumsum(row_sizes) - row_sizes) * width, row_sizes
    ) + positions_within_groups(row_sizes)
    strides = np.repeat(row_sizes, row_sizes)
    return (base_offsets + byte_index * strides for byte_index in range(width))
