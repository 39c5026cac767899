"""Centrality and clustering metrics for users in the friend graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.graph.edges import IndexedGraph, symmetrize_edges, build_undirected_edges
from playlore.operators.joins import skew_join
from playlore.operators.overlap import with_both_users
from playlore.storage.scratch import materialize, materialize_measured

_TARGETS_PER_ROW = 1_000


def pagerank(
    friends: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each user's PageRank ``score``, redistributing dangling nodes' scores uniformly.

    A score is a uniform base plus the damped sum of incoming contributions. Scores sum to 1, so
    the base is derived from the total contribution, measured while materializing each iteration.
    Adjacency lists are built once, and split across rows for high-degree users. Scores are never
    broadcast, as that would collect them all on the driver in every iteration.
    """
    graph = IndexedGraph.of(friends)
    degrees = graph.edges.groupBy("src").agg(F.count("*").alias("degree"))
    bucket = F.pmod(F.xxhash64("dst"), F.ceil(F.col("degree") / _TARGETS_PER_ROW))
    adjacency_lists = materialize(
        skew_join(graph.edges, degrees, "src")
        .groupBy(F.col("src").alias("id"), "degree", bucket.alias("portion"))
        .agg(F.collect_list("dst").alias("targets"))
    )

    user_count = max(graph.size, 1)
    received = graph.users.select("id", F.lit(0.0).alias("received")).limit(0)
    score = F.lit(1 / user_count)
    for _ in range(iterations):
        contributions = (
            skew_join(adjacency_lists, received, "id", "left")
            .select(
                F.explode("targets").alias("id"),
                (score / F.col("degree")).alias("share"),
            )
            .groupBy("id")
            .agg(F.sum("share").alias("received"))
        )
        received, total_received = materialize_measured(
            contributions, F.zeroifnull(F.sum("received"))
        )
        received = received.hint("shuffle_hash")
        score = (1 - damping * total_received) / user_count + damping * F.zeroifnull(
            "received"
        )
    return graph.users.join(received, "id", "left").select(
        "username", score.alias("score")
    )


def triangles(friends: DataFrame) -> DataFrame:
    """Compute each user's ``degree``, triangle count and ``clustering`` coefficient.

    Edges are oriented from lower to higher degree, which bounds every out-degree, even a hub's,
    by sqrt(2 * edge count). Each triangle is then found exactly once, by intersecting the short
    adjacency lists of an edge's two endpoints.
    """
    graph = IndexedGraph.of(friends)
    edges = build_undirected_edges(graph.edges)
    degrees = (
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("id"))
        .agg(F.count("*").alias("degree"))
    )
    a_is_src = F.col("degree_a") <= F.col("degree_b")
    adjacency_lists = materialize(
        with_both_users(edges, degrees.withColumnRenamed("id", "username"))
        .select(
            F.when(a_is_src, F.col("user_a")).otherwise(F.col("user_b")).alias("src"),
            F.when(a_is_src, F.col("user_b")).otherwise(F.col("user_a")).alias("dst"),
        )
        .groupBy("src")
        .agg(F.collect_list("dst").alias("targets"))
    )
    triangle_rows = skew_join(
        adjacency_lists.withColumn("dst", F.explode("targets")),
        adjacency_lists.toDF("dst", "onward"),
        "dst",
    ).select(
        "src", "dst", F.explode(F.array_intersect("targets", "onward")).alias("third")
    )
    triangle_nodes = triangle_rows.select(
        F.explode(F.array("src", "dst", "third")).alias("id")
    )

    possible_triangles = F.col("degree").cast("double") * (F.col("degree") - 1) / 2
    return (
        graph.users.join(degrees, "id", "left")
        .join(
            triangle_nodes.groupBy("id").agg(F.count("*").alias("triangles")),
            "id",
            "left",
        )
        .fillna(0)
        .withColumn(
            "clustering", F.zeroifnull(F.try_divide("triangles", possible_triangles))
        )
        .drop("id")
    )
