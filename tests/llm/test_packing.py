"""Tests for sequence packing: each token is placed once, in valid sequences with little padding."""

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from playlore.llm.best_fit import pack_items
from playlore.llm.packing import fill_sequences, pack_sequences, compute_training_costs
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_dataframe, collect_row_counts

LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def assert_valid_packing(placements, sizes):
    """Check (bin, capacity, start, length) placements for gaps, overlaps and oversized bins."""
    loads, capacities = defaultdict(int), {}
    for bin_id, capacity, start, length in sorted(placements):
        assert start == loads[bin_id]
        assert capacities.setdefault(bin_id, capacity) == capacity
        loads[bin_id] += length
    assert capacities == {
        b: min(s for s in sizes if s >= load) for b, load in loads.items()
    }
    return sum(capacities.values())


def test_assigns_item_to_best_fit_bin():
    assert pack_items([7, 5, 4, 1], {10: 1}) == ([0, 1, 1, 1], [0, 0, 5, 9], [10, 10])


def test_selects_bin_size_with_lowest_cost_per_token():
    costs = {8: 8, 16: 17}
    assert pack_items([5, 5, 5], costs).capacities == [16]
    assert pack_items([5, 5, 3, 3], costs).capacities == [8, 8]


def test_shrinks_bin_when_planned_items_go_to_other_bins():
    assert pack_items([10, 7, 6], {8: 8, 16: 12}) == ([0, 1, 0], [0, 0, 10], [16, 8])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32)))
def test_bins_are_valid(lengths):
    bins, offsets, capacities = pack_items(
        lengths, compute_training_costs([8, 20, 32], overhead=2)
    )
    assert_valid_packing(
        zip(bins, (capacities[b] for b in bins), offsets, lengths), [8, 20, 32]
    )


def test_packs_all_tokens_efficiently_regardless_of_partitioning(spark):
    lengths = np.random.default_rng(0).lognormal(6.5, 1.1, 5000).astype(int) + 1
    rows = list(enumerate([*lengths.tolist(), 8192, 8193, 1_000_000]))
    docs_df = create_dataframe(spark, LENGTHS_SCHEMA, rows)
    packed_df = pack_sequences(docs_df, shard_chunks=1000).cache()

    chunks = [
        (doc_id, start, min(size - start, 8192))
        for doc_id, size in rows
        for start in range(0, size, 8192)
    ]
    assert collect_row_counts(
        packed_df, "doc_id", "token_start", "n_tokens"
    ) == Counter(chunks)
    placements = collect_row_counts(
        packed_df, "sequence_id", "capacity", "sequence_start", "n_tokens"
    )
    total_capacity = assert_valid_packing(
        placements.elements(), compute_training_costs()
    )
    assert sum(size for _, size in rows) / total_capacity > 0.99
    assert collect_row_counts(
        pack_sequences(docs_df.repartition(7), shard_chunks=1000)
    ) == collect_row_counts(packed_df)


def test_sequences_are_filled_with_their_chunks_and_padded(spark):
    rows = [(1, [10, 11, 12, 13, 14]), (None, [20, 21]), (3, []), (4, None)]
    encoded_df = create_dataframe(spark, "doc_id long, token_ids array<int>", rows)
    placements_df = pack_sequences(
        encoded_df.selectExpr("doc_id", "size(token_ids) n_tokens"), {4: 1}
    )
    sequences_df = fill_sequences(placements_df, encoded_df, pad_id=0).select(
        "token_ids", "starts"
    )
    assert sorted(sequences_df.collect()) == [
        ([10, 11, 12, 13], [0]),
        ([20, 21, 14, 0], [0, 2]),
    ]


def test_packing_handles_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (3, -4), *[(4, 5)] * 300, *[(None, 3)] * 300]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, LENGTHS_SCHEMA, rows), "capacity", "sequence_id"
    )
    packed_df = pack_sequences(docs_df, {8: 1}, shard_chunks=100).cache()
    expected_unplaced = Counter(
        (doc_id, 0, 0, None, None, None) for doc_id in (1, 2, 3)
    )
    assert collect_row_counts(packed_df.where("n_tokens = 0")) == expected_unplaced
    placed_df = packed_df.where("n_tokens > 0")
    assert collect_row_counts(placed_df, "doc_id", "n_tokens") == Counter(rows[3:])
    placements = collect_row_counts(
        placed_df, "sequence_id", "capacity", "sequence_start", "n_tokens"
    )
    # Rows with the same doc_id must spread across all shards so 5- and 3-token chunks can pair up.
    assert assert_valid_packing(placements.elements(), [8]) < 8 * 350
    assert pack_sequences(docs_df.limit(0)).collect() == []
