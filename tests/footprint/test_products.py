"""Tests for matrix and vector products and how often they shuffle each vector."""

import numpy as np

from playlore.operators import inner_products, sparse
from tests.support import create_dataframe, collect_row_counts


def test_tiled_product_matches_dense_product(spark, monkeypatch):
    monkeypatch.setattr(sparse, "BAND_VALUES", 40)
    monkeypatch.setattr(sparse, "_BUNDLE_ENTRIES", 3)
    rng = np.random.default_rng(5)
    entries = rng.integers(30, size=(400, 3))
    vectors = rng.random((30, 4))
    dense = np.zeros((30, 30))
    np.add.at(dense, (entries[:, 0], entries[:, 1]), entries[:, 2])
    entries_df = create_dataframe(
        spark, "a int, b int, weight int", list(map(tuple, entries.tolist()))
    )
    vectors_df = create_dataframe(
        spark, "id long, vector array<double>", list(enumerate(vectors.tolist()))
    )
    product = sorted(
        sparse.SparseMatrix.of(entries_df, 30, 4).times(vectors_df).collect()
    )
    np.testing.assert_allclose(
        [row.vector for row in product], dense @ vectors, rtol=1e-6
    )


def test_query_is_shuffled_once_for_multiple_blocks(spark, monkeypatch):
    probe_counts = []
    original_score_blocks = inner_products._score_blocks

    def spy_score_blocks(probes, *args):
        probe_counts.append(probes.count())
        return original_score_blocks(probes, *args)

    monkeypatch.setattr(inner_products, "_score_blocks", spy_score_blocks)
    # The highest-scoring items have the smallest norms, so the query must scan all 50 blocks.
    items = [(item_id, [item_id / 100, 200.0 - item_id]) for item_id in range(100)]
    top_items = inner_products.top_n_inner_products(
        create_dataframe(spark, "asker int, vector array<double>", [(0, [1.0, 0.0])]),
        create_dataframe(spark, "item int, vector array<double>", items),
        create_dataframe(spark, "asker int, item int", [(0, 98)]),
        n=2,
        block_size=2,
    )
    assert collect_row_counts(top_items, "position", "item") == {(1, 99): 1, (2, 97): 1}
    assert sum(probe_counts) == 3
