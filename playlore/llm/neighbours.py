"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted to a bounded sample, and every vector is then assigned to a leaf. Queries probe
leaves in best-bin-first order. The number of probes is calibrated against the exact neighbours of
a sample of the vectors, so that recall holds regardless of the data distribution: well-clustered
vectors need few probes, while uniformly distributed ones need most of the tree.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from playlore.llm.batches import positions_within_groups, find_run_starts
from playlore.llm.kmeans_tree import KMeansTree
from playlore.llm.steps import materialize
from playlore.operators.joins import skew_join, spread
from playlore.operators.ranking import top_n_per_group
from playlore.session import shuffle_partitions

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, leaf int, score double"
_MIN_LEAF_POINTS = 8
_WIDENING_FACTOR = 1.05
# Upper bound on the rounding error of a cosine computed by matrix multiplication.
_ROUNDING_TOLERANCE = 1e-12
# Scores are computed in chunks that hold about this many values in memory.
_VALUES_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class TreeSettings:
    k: int = 5
    target_recall: float = 0.96
    branching: int = 32
    leaf_rows: int = (
        128  # target leaf size; exceeded if the sample is too small to split further
    )
    sample_rows: int = 50_000  # max vectors used to fit the tree
    calibration_rows: int = 256  # max vectors whose exact neighbours are computed
    block_rows: int = 16_384  # approximate max vectors that a task searches at once
    party_rows: int = (
        2_048  # approximate max queries per batch searched against a block
    )


@dataclass(frozen=True)
class TreeIndex:
    """A vector index over the ``vec_id`` and ``embedding`` columns; other columns are ignored.

    A row is excluded, both as a query and as a candidate, if its id is null or its vector is null,
    is all zeros, has a null or non-finite component, or differs from the most common length. Rows
    are deduplicated by id, keeping the vector that sorts first. An empty index returns no results.
    """

    settings: TreeSettings
    tree: KMeansTree
    filed: DataFrame  # indexed vectors: vec_id, embedding and leaf
    visits: int  # leaves probed per query
    recall: float  # measured on the calibration sample with that many probes

    @classmethod
    def build(cls, vectors: DataFrame, settings: TreeSettings = TreeSettings()) -> Self:
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        dimensions, n_vectors = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        deduplicated = _deduplicate_vectors(vectors, dimensions)
        sample = _sample_vectors(deduplicated, n_vectors, settings.sample_rows, seed=1)
        leaf_points = max(
            settings.leaf_rows * len(sample) / max(n_vectors, 1), _MIN_LEAF_POINTS
        )
        points = _to_unit_vectors(sample["embedding"], dimensions)
        tree = KMeansTree.fit(points, leaf_points, settings.branching)

        @F.arrow_udf("int")
        def assign_leaf(embeddings: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(_to_unit_vectors(embeddings, dimensions)))

        indexed = materialize(deduplicated.withColumn("leaf", assign_leaf("embedding")))
        calibration_queries = _sample_vectors(
            indexed, n_vectors, settings.calibration_rows, seed=2
        )
        return cls(
            settings,
            tree,
            indexed,
            *_calibrate(tree, indexed, calibration_queries, settings),
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours.

        The result has the columns ``query_id``, ``rank``, ``vec_id`` and ``score``. A query never
        matches its own id, and ties go to the smaller id. Extra leaves are probed if the calibrated
        ones hold too few vectors, so a query gets fewer than ``k`` results only if no more exist.
        """
        k = self.settings.k
        dimensions = self.tree.dimensions
        spark = queries.sparkSession
        # Safe to collect: one row per leaf, which is bounded by the tree's sample size.
        leaf_sizes = dict(self.filed.groupBy("leaf").count().collect())
        rows_per_partition = max(
            sum(leaf_sizes.values()) // shuffle_partitions(spark),
            4 * self.settings.leaf_rows,
        )
        leaf_blocks = _assign_leaves_to_blocks(
            leaf_sizes, min(rows_per_partition, self.settings.block_rows)
        )

        route_queries = _build_query_router(
            self.tree, self.visits, k, leaf_sizes, leaf_blocks
        )
        routed = materialize(
            _deduplicate_vectors(queries, dimensions).withColumn(
                "stops", route_queries("embedding")
            )
        )
        block_queries = routed.select("vec_id", "embedding", F.inline("stops"))
        n_batches = F.ceil(F.count("*") / self.settings.party_rows).alias("parties")
        batch_counts = block_queries.groupBy("block").agg(n_batches)

        def group_by_block_and_batch(df: DataFrame, batch_id: Column) -> GroupedData:
            df = (
                skew_join(df, batch_counts, "block")
                .withColumn("party", batch_id)
                .drop("parties")
            )
            return spread(df, "block", "party").groupBy("block", "party")

        def search_batch(query_batch: pa.Table, block: pa.Table) -> pa.Table:
            return _search_block(query_batch, block, dimensions, k)

        query_batch_id = F.pmod(F.xxhash64("vec_id"), F.col("parties"))
        all_batch_ids = F.explode(F.sequence(F.lit(0), F.col("parties") - 1))
        blocks = group_by_block_and_batch(
            _with_block_id(self.filed, leaf_blocks), all_batch_ids
        )
        neighbours = (
            group_by_block_and_batch(block_queries, query_batch_id)
            .cogroup(blocks)
            .applyInArrow(search_batch, _NEIGHBOURS_SCHEMA)
        )
        return _top_k_per_query(neighbours, k).selectExpr(
            "query_id", "position AS rank", "vec_id", "score"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).where(
        F.size("embedding") == dimensions
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample_vectors(
    vectors: DataFrame, n_vectors: int, max_rows: int, seed: int
) -> pa.Table:
    """Sample up to ``max_rows`` of about ``n_vectors`` vectors, selected and ordered by id hash."""
    id_hash = F.xxhash64("vec_id", F.lit(seed))
    # Pre-filter so that each task does not send its own ``max_rows`` candidates to be merged.
    candidates = vectors.where(
        id_hash / 2.0**64 + 0.5 <= 2 * (max_rows + 10) / max(n_vectors, 1)
    )
    return candidates.orderBy(id_hash).limit(max_rows).toArrow()


def _calibrate(
    tree: KMeansTree, indexed: DataFrame, queries: pa.Table, settings: TreeSettings
) -> tuple[int, float]:
    """Increase the probe count until the queries reach the target recall.

    Return the probe count and the recall it achieves.
    """
    k, block_rows = settings.k, settings.block_rows

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, block_rows):
                block = pa.table(batch.slice(offset, block_rows))
                yield from _find_nearest_neighbours(
                    queries, block, tree.dimensions, k
                ).to_batches()

    neighbour_leaves = defaultdict(list)
    for neighbour in _top_k_per_query(
        indexed.mapInArrow(search_exact, _NEIGHBOURS_SCHEMA), k
    ).collect():
        neighbour_leaves[neighbour.query_id].append(neighbour.leaf)
    probe_ranks = []
    points = _to_unit_vectors(queries["embedding"], tree.dimensions)
    for query_id, point in zip(queries["vec_id"].to_pylist(), points):
        rank_by_leaf = {leaf: rank for rank, leaf in enumerate(tree.best_bins(point))}
        probe_ranks += [rank_by_leaf[leaf] for leaf in neighbour_leaves[query_id]]
    n_probes = 1
    while (recall := np.mean(np.array(probe_ranks or [0]) < n_probes)) < min(
        settings.target_recall, 1
    ):
        n_probes = ceil(n_probes * _WIDENING_FACTOR)
    return n_probes, float(recall)


def _assign_leaves_to_blocks(
    leaf_sizes: dict[int, int], capacity: int
) -> dict[int, range]:
    """Map each leaf to its blocks. Adjacent leaves share a block; oversized leaves span several."""
    leaf_blocks, block, block_size = {}, 0, 0
    for leaf, leaf_size in sorted(leaf_sizes.items()):
        if block_size and block_size + leaf_size > capacity:
            block, block_size = block + 1, 0
        leaf_blocks[leaf] = range(block, block + ceil(leaf_size / capacity))
        block = leaf_blocks[leaf][-1]
        block_size = block_size + leaf_size
    return leaf_blocks


def _with_block_id(indexed: DataFrame, leaf_blocks: dict[int, range]) -> DataFrame:
    rows = [(leaf, blocks.start, len(blocks)) for leaf, blocks in leaf_blocks.items()]
    block_ranges = indexed.sparkSession.createDataFrame(
        rows, "leaf int, first long, count long"
    )
    block_id = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("count"))
    return (
        indexed.join(F.broadcast(block_ranges), "leaf")
        .withColumn("block", block_id)
        .drop("first", "count")
    )


def _build_query_router(
    tree: KMeansTree,
    n_probes: int,
    k: int,
    leaf_sizes: dict[int, int],
    leaf_blocks: dict[int, range],
) -> Callable[[str], Column]:
    """Build a UDF that maps a query vector to its target blocks and the leaves to probe in each."""

    def plan_probes(point: np.ndarray) -> list[tuple[int, list[int]]]:
        leaves_by_block = defaultdict(list)
        n_candidates = 0
        for rank, leaf in enumerate(tree.best_bins(point), 1):
            for block in leaf_blocks.get(leaf, ()):
                leaves_by_block[block].append(leaf)
            n_candidates += leaf_sizes.get(leaf, 0)
            if rank >= n_probes and n_candidates > k:
                break
        return list(leaves_by_block.items())

    @F.arrow_udf("array<struct<block long, leaves array<int>>>")
    def route_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        route_type = pa.struct(
            [("block", pa.int64()), ("leaves", pa.list_(pa.int32()))]
        )
        for embeddings in batches:
            points = _to_unit_vectors(embeddings, tree.dimensions)
            for chunk in np.array_split(
                points, len(points) * n_probes // _VALUES_PER_CHUNK + 1
            ):
                yield pa.array(map(plan_probes, chunk), pa.list_(route_type))

    return route_queries


def _search_block(
    query_batch: pa.Table, block: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` neighbours among the leaves it probes in this block."""
    query_batch = query_batch.combine_chunks()
    block = block.sort_by("leaf")
    leaves = block["leaf"].to_numpy()
    probed_leaves = pc.list_flatten(query_batch["leaves"]).to_numpy()
    query_indices = pc.list_parent_indices(query_batch["leaves"]).to_numpy()
    queries = query_batch.select(["vec_id", "embedding"])
    results = [_find_nearest_neighbours(queries[:0], block[:0], dimensions, k)]
    for start, end in pairwise([*find_run_starts(leaves), len(leaves)]):
        leaf_queries = queries.take(query_indices[probed_leaves == leaves[start]])
        results.append(
            _find_nearest_neighbours(leaf_queries, block[start:end], dimensions, k)
        )
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    ranked = pa.concat_tables(results).sort_by(sort_keys)
    counts = np.diff(find_run_starts(ranked["query_id"].to_numpy()), append=len(ranked))
    return ranked.filter(positions_within_groups(counts) < k)


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Return a float64 matrix, scaling each row by a power of two so squaring cannot overflow."""
    values = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    vectors = _to_scaled_matrix(embeddings, dimensions)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's exact top ``k`` candidates, as rows matching ``_NEIGHBOURS_SCHEMA``."""
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_matrix, candidate_matrix = (
        _to_scaled_matrix(table["embedding"], dimensions)
        for table in (queries, candidates)
    )
    query_norms = np.linalg.norm(query_matrix, axis=1)
    candidate_norms = np.linalg.norm(candidate_matrix, axis=1)
    effective_k = min(k, len(candidate_ids))
    chunk_size = max(_VALUES_PER_CHUNK // max(candidate_matrix.size, 1), 1)
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for offset in range(0, len(query_matrix) if effective_k else 0, chunk_size):
        chunk = slice(offset, offset + chunk_size)
        approx_scores = (
            query_matrix[chunk]
            @ candidate_matrix.T
            / np.outer(query_norms[chunk], candidate_norms)
        )
        non_self_mask = query_ids[chunk, None] != candidate_ids
        cutoffs = np.partition(
            np.where(non_self_mask, approx_scores, -np.inf), -effective_k, axis=1
        )[:, [-effective_k]]
        rows, columns = np.nonzero(
            non_self_mask & (approx_scores >= cutoffs - _ROUNDING_TOLERANCE)
        )
        rows += offset
        # Rescore pair by pair: unlike matrix multiplication, this gives identical vectors
        # identical scores regardless of their position in the matrix.
        scores = (query_matrix[rows] * candidate_matrix[columns]).sum(axis=1) / (
            query_norms[rows] * candidate_norms[columns]
        )
        order = np.lexsort([columns, -scores, rows])
        top_k = order[positions_within_groups(np.bincount(rows - offset)) < effective_k]
        results.append((rows[top_k], columns[top_k], scores[top_k]))
    rows, columns, scores = map(np.concatenate, zip(*results))
    leaves = candidates["leaf"].take(columns)
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": candidate_ids[columns],
            "leaf": leaves,
            "score": scores,
        }
    )


def _top_k_per_query(neighbours: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(neighbours, ["query_id"], [F.desc("score"), "vec_id"], k)
