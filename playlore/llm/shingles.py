"""Text shingling, and a prefilter for documents that share too few shingles to be near duplicates."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from playlore.llm.batches import (
    map_text_arrays,
    positions_within_groups,
    find_run_starts,
    split_text_batches,
)
from playlore.llm.documents import DOCUMENT_KEY
from playlore.llm.postings import (
    OWNER_DTYPE,
    PACKED_POSTINGS_SCHEMA,
    PACKED_RECORDS_SCHEMA,
    Postings,
    estimate_bucket_count,
    map_buckets,
    build_owners,
    pack_postings,
    pack_records_by_owner,
    unpack_postings,
    unpack_bytewise,
)
from playlore.llm.words import window_hashes, word_hashes

# Fraction of the hash range sampled by the prefilter. Documents that the sample cannot prove unique
# fall through to the full search, so this value affects only performance.
_UNIQUENESS_PROOF_FRACTION = 0.4
# An owner, whose detail is its shingle set size, and its count of unshared shingles in one bucket.
_UNSHARED_COUNT_DTYPE = np.dtype([("owner", OWNER_DTYPE), ("private", "<i4")])


def shingle_set(text: Column, width: int) -> Column:
    """Return a text's ``n_shingles``, shingle hashes and ``fingerprint`` (null for an empty set)."""
    schema = "n_shingles long, fingerprint binary, shingles array<long>"
    return map_text_arrays(text, partial(_build_shingle_sets, width=width), schema)


def find_provably_unique_docs(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Find documents with too many unshared shingles to reach the similarity threshold.

    Hashes are truncated here. A collision only makes a shingle look shared, so it cannot cause a
    document to be wrongly reported as unique.
    """
    buckets = estimate_bucket_count(texts)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _partition_shingles(batch, width, buckets)
            for batch in split_text_batches(batches)
        )

    packed = texts.mapInArrow(partition_batches, PACKED_POSTINGS_SCHEMA)
    counts = map_buckets(
        packed,
        buckets,
        partial(_count_unshared_shingles, buckets=buckets),
        PACKED_RECORDS_SCHEMA,
    )
    select_unique = partial(_select_unique_docs, threshold=threshold)
    return map_buckets(
        counts, buckets, select_unique, "doc_key long, version long, n_shingles long"
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and their row indices."""
    words, word_counts = word_hashes(pc.ascii_lower(texts))
    rows = np.arange(len(texts))
    # Zero-pad each text so that one shorter than the shingle width still produces one shingle.
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    padded[np.arange(len(words)) + width * np.repeat(rows, word_counts)] = words
    text_starts = np.cumsum(word_counts) - word_counts + width * rows
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = window_hashes(padded, width)[
        np.repeat(text_starts, sizes) + positions_within_groups(sizes)
    ]
    for text_hashes in np.split(hashes, np.cumsum(sizes)[:-1]):
        text_hashes.sort()
    row_indices = np.repeat(rows, sizes)
    distinct_indices = find_run_starts(row_indices, hashes)
    return hashes[distinct_indices], row_indices[distinct_indices]


def _build_shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    hashes, row_indices = _hash_shingles(texts, width)
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    sets = np.split(hashes, offsets[1:])[:-1]
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(offsets)),
            pa.array(
                [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                pa.binary(),
            ),
            pa.ListArray.from_arrays(offsets, hashes.view(np.int64)),
        ],
        ["n_shingles", "fingerprint", "shingles"],
    )


def _partition_shingles(
    batch: pa.RecordBatch, width: int, buckets: int
) -> pa.RecordBatch:
    hashes, owner_indices = _hash_shingles(batch["text"], width)
    rows = np.arange(batch.num_rows)
    owners = build_owners(batch, rows, np.bincount(owner_indices, minlength=len(rows)))
    sampled = np.flatnonzero(hashes < int(_UNIQUENESS_PROOF_FRACTION * 2**64))
    sampled = sampled[np.argsort(hashes[sampled])]
    # Two postings are enough to show that a shingle is shared, so emit at most two per batch.
    keep_mask = np.ones(len(sampled), bool)
    keep_mask[2:] = hashes[sampled[2:]] != hashes[sampled[:-2]]
    hashes = hashes[sampled[keep_mask]]
    owner_indices = owner_indices[sampled[keep_mask]]
    postings = Postings(hashes.astype(np.uint32), owner_indices, owners)
    return pack_postings(postings, (hashes >> 32) % buckets)


def _count_unshared_shingles(bucket: pa.Table, buckets: int) -> pa.RecordBatch:
    hashes, owner_indices, owners = unpack_postings(bucket, np.uint32)
    order = np.argsort(hashes)
    starts = find_run_starts(hashes[order])
    unshared_indices = order[starts[np.diff(starts, append=len(order)) == 1]]
    rows, unshared_counts = np.unique(
        owner_indices[unshared_indices], return_counts=True
    )
    records = np.empty(len(rows), _UNSHARED_COUNT_DTYPE)
    records["owner"], records["private"] = owners[rows], unshared_counts
    return pack_records_by_owner(records, records["owner"], buckets)


def _select_unique_docs(bucket: pa.Table, threshold: Fraction) -> pa.RecordBatch:
    records = unpack_bytewise(bucket, "records", _UNSHARED_COUNT_DTYPE)
    records = records[np.lexsort([records["owner"][name] for name in DOCUMENT_KEY])]
    starts = find_run_starts(*(records["owner"][name] for name in DOCUMENT_KEY))
    owners = records["owner"][starts]
    sizes = owners["detail"].astype(np.int64)
    max_overlaps = sizes - np.add.reduceat(records["private"], starts)
    is_unique = max_overlaps * threshold.denominator < sizes * threshold.numerator
    return pa.record_batch(
        {name: owners[name][is_unique] for name in DOCUMENT_KEY}
        | {"n_shingles": sizes[is_unique]}
    )
