"""Tests for the k-means tree index, compared against brute-force nearest neighbour search."""

from collections import defaultdict

import numpy as np
import pytest

from playlore.llm.neighbours import TreeIndex, TreeSettings
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_dataframe

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def neighbours_by_query(result_df):
    neighbours = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def search_with_recall(spark, points, settings):
    points = points.astype(np.float32)
    vectors_df = create_dataframe(
        spark, VECTORS_SCHEMA, list(enumerate(points.tolist()))
    )
    index = TreeIndex.build(vectors_df, settings)
    results = neighbours_by_query(index.search(vectors_df.where("vec_id % 20 = 0")))
    assert sorted(results) == list(range(0, len(points), 20))
    assert index.filed.count() == len(points)

    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    hits = 0
    for query_id, neighbours in results.items():
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        similarities[query_id] = -np.inf
        ids, scores = map(list, zip(*neighbours))
        assert scores == pytest.approx(similarities[ids], abs=1e-14)
        assert neighbours == sorted(neighbours, key=lambda pair: (-pair[1], pair[0]))
        hits += len(set(ids) & set(np.argsort(-similarities, kind="stable")[:5]))
    return index, results, hits / (5 * len(results))


def test_high_recall_on_unclustered_vectors(spark):
    points = np.random.default_rng(1).normal(size=(4000, 48))
    assert search_with_recall(spark, points, TreeSettings(sample_rows=1000))[2] >= 0.9


def test_clustered_vectors_with_duplicates_need_few_leaf_visits(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=3000)]
    points += rng.normal(0, 0.1, points.shape)
    points[::3] = points[0]
    settings = TreeSettings(branching=4, leaf_rows=32, block_rows=100, party_rows=10)
    index, results, recall = search_with_recall(spark, points, settings)
    assert recall >= 0.9
    assert index.visits <= index.filed.select("leaf").distinct().count() / 4
    assert [vec_id for vec_id, _ in results[60]] == [0, 3, 6, 9, 12]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0])] * 2 + [
        (3, [0.0, 3e38]),
        (2, [0.0, 1e-40]),
        (4, [-2.0, 0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [1.0, 1.0])]
    vectors_df = with_conflicting_columns(
        create_dataframe(spark, VECTORS_SCHEMA, rows), "score", "rank", "query_id"
    )
    results = neighbours_by_query(TreeIndex.build(vectors_df).search(vectors_df))
    assert sorted(results) == [1, 2, 3, 4]
    assert results[1] == [(2, 0.0), (3, 0.0), (4, -1.0)]
    assert results[2] == [(3, 1.0), (1, 0.0), (4, 0.0)]


def test_empty_index_returns_no_neighbours(spark):
    index = TreeIndex.build(create_dataframe(spark, VECTORS_SCHEMA, []))
    assert (
        index.search(create_dataframe(spark, VECTORS_SCHEMA, [(1, [1.0])])).collect()
        == []
    )
