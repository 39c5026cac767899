"""Connected components and community detection on the friend graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.graph.edges import IndexedGraph, symmetrize_edges, build_undirected_edges
from playlore.operators.joins import skew_join
from playlore.storage.scratch import materialize, materialize_with_count


def connected_components(friends: DataFrame) -> DataFrame:
    """Return each user's ``component``, identified by its smallest username, and its ``size``.

    Each node merges into the first node, in random order, among itself and its neighbours
    (randomised contraction, Bögeholz et al., 2020). Each iteration shrinks the graph by a
    constant fraction regardless of topology, so even long chains take O(log n) iterations.
    """
    graph = IndexedGraph.of(friends)
    edges, edge_count = materialize_with_count(build_undirected_edges(graph.edges))
    contractions = []
    while edge_count:
        candidates = symmetrize_edges(edges).select(
            "src", F.explode(F.array("src", "dst")).alias("choice")
        )
        representative = F.min_by(
            "choice", F.xxhash64("choice", F.lit(len(contractions)))
        )
        contraction = candidates.groupBy(F.col("src").alias("id")).agg(
            representative.alias("label")
        )
        contractions.append(contraction)
        edges = skew_join(edges, contraction.toDF("user_a", "src"), "user_a")
        edges = skew_join(edges, contraction.toDF("user_b", "dst"), "user_b")
        edges, edge_count = materialize_with_count(build_undirected_edges(edges))

    # Resolve labels in reverse contraction order to keep all but the final joins small.
    labels = graph.users.select("id", F.col("id").alias("label")).limit(0)
    for contraction in reversed(contractions):
        resolved = skew_join(
            contraction, labels.toDF("label", "final"), "label", "left"
        )
        labels = resolved.select("id", F.coalesce("final", "label").alias("label"))
    return graph.name_groups(labels, "component")


def detect_communities(friends: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each user's ``community``, identified by its smallest username, and its ``size``.

    Users start in singleton communities and repeatedly move to the neighbouring community with the
    highest modularity gain, as in the first phase of the Louvain method (Blondel et al., 2008).
    Each iteration skips a random quarter of the users to prevent neighbours from oscillating.
    """
    graph = IndexedGraph.of(friends)
    symmetric_edges = symmetrize_edges(build_undirected_edges(graph.edges))
    degrees = symmetric_edges.groupBy("src").agg(F.count("*").alias("degree"))
    edges, total_degree = materialize_with_count(
        skew_join(symmetric_edges, degrees, "src")
    )
    members = edges.select("src", "degree", F.col("src").alias("label")).distinct()
    for seed in range(iterations if total_degree else 0):
        active_edges = edges.where(
            F.pmod(F.xxhash64("src", F.lit(seed)), F.lit(4)) != 0
        )
        members = materialize(
            _choose_best_communities(members, active_edges, total_degree)
        )
    return graph.name_groups(
        members.select(F.col("src").alias("id"), "label"), "community"
    )


def _choose_best_communities(
    members: DataFrame, edges: DataFrame, total_degree: int
) -> DataFrame:
    """Assign each member to the current or adjacent community with the highest modularity gain."""
    volumes = members.groupBy("label").agg(F.sum("degree").alias("volume"))
    members_with_volume = skew_join(members, volumes, "label")
    stay_candidates = members_with_volume.withColumns(
        {"links": F.lit(0), "own_volume": F.col("degree")}
    )
    neighbours = members_with_volume.select(
        F.col("src").alias("dst"), "label", "volume"
    )
    move_candidates = skew_join(edges, neighbours, "dst").drop("dst")
    move_candidates = move_candidates.withColumns(
        {"links": F.lit(1), "own_volume": F.lit(0)}
    )

    expected_links = (
        F.col("degree") / total_degree * (F.col("volume") - F.max("own_volume"))
    )
    tie_break = F.hash("label") / 2**32 / total_degree
    return (
        stay_candidates.unionByName(move_candidates)
        .groupBy("src", "degree", "label", "volume")
        .agg((F.sum("links") - expected_links + tie_break).alias("gain"))
        .groupBy("src", "degree")
        .agg(F.max_by("label", "gain").alias("label"))
    )
