"""Tests for serializing postings (hashes and their owners) for a shuffle and deserializing them."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playlore.llm.postings import (
    OWNER_DTYPE,
    Postings,
    pack_postings,
    pack_records_by_owner,
    unpack_postings,
    unpack_bytewise,
)

LONGS = st.integers(-(2**63), 2**63 - 1)
OWNERS = st.tuples(LONGS, LONGS, st.integers(0, 2**31 - 1))


def count_hash_owner_pairs(postings):
    return Counter(
        zip(postings.hashes.tolist(), postings.owners[postings.holders].tolist())
    )


@settings(deadline=None, database=None)
@given(st.lists(OWNERS, min_size=1), st.lists(st.tuples(LONGS, st.integers(0, 99))))
def test_postings_round_trip(owners, entries):
    hashes, owner_indices = np.array(entries, np.int64).reshape(-1, 2).T
    postings = Postings(
        hashes, owner_indices % len(owners), np.array(owners, OWNER_DTYPE)
    )
    assert count_hash_owner_pairs(
        unpack_postings(pa.table(pack_postings(postings, hashes % 5)), np.int64)
    ) == count_hash_owner_pairs(postings)


@settings(deadline=None, database=None)
@given(st.lists(OWNERS))
def test_records_round_trip(owners):
    records = np.array(owners, OWNER_DTYPE)
    packed = pa.table(pack_records_by_owner(records, records, 3))
    assert sorted(unpack_bytewise(packed, "records", OWNER_DTYPE).tolist()) == sorted(
        owners
    )


def test_owners_compress_to_under_three_bytes_per_hash_with_many_buckets():
    rng = np.random.default_rng(0)
    owners = np.array([(10**9 + i, 0, 0) for i in range(1_000)], OWNER_DTYPE)
    hashes = rng.integers(2**63, size=300_000)
    owner_indices = rng.integers(len(owners), size=len(hashes))
    packed = pack_postings(Postings(hashes, owner_indices, owners), hashes % 2_000)
    rows = packed.select(["owners", "counts"]).to_pylist()
    compressed_size = sum(
        len(pa.compress(row["owners"] + row["counts"], "lz4_raw")) for row in rows
    )
    assert compressed_size < 3 * len(hashes)
