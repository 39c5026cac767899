"""Connected components of a graph with integer node ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.llm.steps import materialize_with_metric
from playlore.operators.joins import skew_join
from playlore.session import shuffle_partitions

EDGES_PER_GROUP = 1_000_000


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute, in memory, one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    roots = np.arange(len(nodes))
    while ((endpoint_roots := roots[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Input edges must point from a ``node`` to a smaller ``root``. Component roots get no output row.
    Iterations alternate the large-star and small-star steps of Kiveris et al. (2014), so their
    count is polylogarithmic even for chains. The centre of a large star is only used as a join key,
    where Spark can split skewed partitions, and never as a grouping key.
    """
    num_groups = max(
        shuffle_partitions(edges.sparkSession), edges.count() // EDGES_PER_GROUP
    )
    changed = True
    while changed:
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
        relinked = skew_join(edges, parents, "root", "left").select(
            F.pmod(F.xxhash64("node"), F.lit(num_groups)).alias("group"),
            "node",
            F.coalesce("above", "root").alias("root"),
            F.col("above").isNotNull().alias("moved"),
        )
        merged = relinked.groupBy("group").applyInArrow(
            _merge_components, "node long, root long, moved boolean"
        )
        edges, changed = materialize_with_metric(merged, F.bool_or("moved"))
        edges = edges.drop("moved")
    return edges


def _merge_components(edges: pa.Table) -> pa.Table:
    input_nodes = edges["node"].to_numpy()
    nodes, roots = compute_star_edges(input_nodes, edges["root"].to_numpy())
    changed = edges["moved"].to_numpy().any() or len(nodes) != len(
        np.unique(input_nodes)
    )
    return pa.table(
        {"node": nodes, "root": roots, "moved": np.full(len(nodes), changed)}
    )
