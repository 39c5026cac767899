"""Friend graph traversal, friend suggestions and reach estimation."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore import schemas
from playlore.graph.edges import get_all_users, build_directed_edges, first_pages
from playlore.operators.joins import skew_join, spread
from playlore.operators.ranking import top_n_per_group
from playlore.sources.friends import FRIENDS_PER_PAGE, FriendSource
from playlore.storage.parquet import create_empty_dataframe
from playlore.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

CRAWL_DEPTH = 2
MAX_USERS = 150

# Beyond this depth, assume the crawl is following long chains and switch to path doubling.
_CHAIN_DEPTH = 16
# Skip doubling if the shortcut edge count would exceed both limits; the crawl still continues.
_SHORTCUTS_PER_EDGE = 4
_MIN_SHORTCUT_BUDGET = 2_000_000
# 2^11 HyperLogLog registers: at most 2 KB per user and a standard error of about 2.3%.
_SKETCH_BITS = 11


def fetch_friend_lists(
    spark: SparkSession, source: FriendSource, start_user: str, depth: int = CRAWL_DEPTH
) -> DataFrame:
    """Fetch the friend lists needed to crawl to ``depth``, requesting each list only once."""
    friend_lists = create_empty_dataframe(spark, schemas.FRIENDS)
    visited = frontier = _select_username_as(
        _create_initial_frontier(spark, start_user), "src"
    )
    for _ in range(depth):
        responses, row_count = materialize_with_count(source(frontier))
        if not row_count:
            break
        friend_lists = friend_lists.unionByName(responses)
        neighbours = build_directed_edges(responses).select(F.col("dst").alias("src"))
        frontier = materialize(neighbours.distinct().join(visited, "src", "left_anti"))
        visited = visited.unionByName(frontier)
    return friend_lists


def crawl(
    friends: DataFrame,
    start_user: str,
    depth: int | None = None,
    list_limit: int | None = None,
) -> DataFrame:
    """Run a breadth-first search from ``start_user``, optionally limited to ``depth`` hops.

    Returns ``username``, ``hop`` and ``via``, the smallest predecessor username in the previous
    hop. ``list_limit`` caps the number of friends followed per list. Each hop cleans and sorts
    only the frontier's friend lists, so a shallow crawl costs just a few scans of the graph.
    """

    def build_crawl_edges(friend_lists: DataFrame) -> DataFrame:
        edges = build_directed_edges(friend_lists)
        return edges if list_limit is None else first_pages(edges, list_limit)

    visited = frontier = _create_initial_frontier(friends.sparkSession, start_user)
    max_hop = math.inf if depth is None else depth
    for hop in range(1, min(max_hop, _CHAIN_DEPTH) + 1):
        friend_lists = skew_join(
            friends, _select_username_as(frontier, "src"), "src", "left_semi"
        )
        frontier, frontier_size = materialize_with_count(
            build_crawl_edges(friend_lists)
            .groupBy(F.col("dst").alias("username"))
            .agg(F.lit(hop).alias("hop"), F.min("src").alias("via"))
            .join(visited, "username", "left_anti")
        )
        visited = visited.unionByName(frontier)
        if not frontier_size:
            return visited
    return _crawl_with_path_doubling(
        build_crawl_edges(friends), visited, max_hop
    ).where(F.col("hop") <= max_hop)


def select_crawl_population(
    friends: DataFrame,
    start_user: str,
    depth: int = CRAWL_DEPTH,
    list_limit: int = FRIENDS_PER_PAGE,
    max_users: int = MAX_USERS,
) -> DataFrame:
    """Select the nearest ``max_users`` users for a rate-limited load.

    The ``found`` column holds the total number of users reached before applying the limit.
    """
    reached_users = crawl(friends, start_user, depth, list_limit).drop("via")
    nearest_users = reached_users.orderBy("hop", "username").limit(max_users)
    return nearest_users.withColumn(
        "found", reached_users.select(F.count("*")).scalar()
    )


def suggest_friends(
    friends: DataFrame, top_n: int = 10, list_limit: int = FRIENDS_PER_PAGE
) -> DataFrame:
    """Return each user's top friends of friends, ranked by mutual friend count.

    Only the first page of each friend list is followed. Existing friends are excluded.
    """
    edges = materialize(build_directed_edges(friends))
    first_page_edges = first_pages(edges, list_limit)
    adjacency_lists = first_page_edges.groupBy(F.col("src").alias("dst")).agg(
        F.collect_list("dst").alias("page")
    )
    candidates = (
        spread(skew_join(first_page_edges, adjacency_lists, "dst"), "src")
        .select("src", F.explode("page").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .count()
        .join(edges, ["src", "dst"], "left_anti")
        .toDF("username", "candidate", "mutual")
    )
    ranked = top_n_per_group(
        candidates, ["username"], [F.desc("mutual"), "candidate"], top_n
    )
    return ranked.select("username", "position", "candidate", "mutual")


def estimate_reach(friends: DataFrame, depth: int = 3) -> DataFrame:
    """Estimate the number of users reachable from each user at each depth, including that user.

    Depth 1 is exact. At greater depths, a user's reachable set is the union of their friends' sets
    from the previous depth, stored as fixed-size sketches (HyperANF, Boldi et al., 2011).
    """
    self_loops = get_all_users(friends).select(
        F.col("username").alias("src"), F.col("username").alias("dst")
    )
    edges = materialize(build_directed_edges(friends).unionByName(self_loops))
    result = edges.groupBy("src").agg(F.count("*").alias("reach_1"))
    sketch = F.hll_sketch_agg(F.xxhash64("dst"), _SKETCH_BITS)
    sketches = edges.groupBy("src").agg(sketch.alias("sketch"))
    for hops in range(2, depth + 1):
        neighbour_sketches = skew_join(
            edges, sketches.withColumnRenamed("src", "dst"), "dst"
        )
        sketches = materialize(
            neighbour_sketches.groupBy("src").agg(
                F.hll_union_agg("sketch").alias("sketch")
            )
        )
        estimates = sketches.select(
            "src", F.hll_sketch_estimate("sketch").alias("estimate")
        )
        result = (
            result.join(estimates, "src")
            .withColumn(f"reach_{hops}", F.greatest("estimate", f"reach_{hops - 1}"))
            .drop("estimate")
        )
    return result.withColumnRenamed("src", "username")


def _crawl_with_path_doubling(
    edges: DataFrame, visited: DataFrame, max_hop: float
) -> DataFrame:
    """Continue a crawl with path doubling so that long chains take only a few iterations."""
    # Shortest paths of up to ``stride`` edges; ``via`` is the destination's predecessor.
    paths = edges.withColumns({"length": F.lit(1), "via": F.col("src")})
    stride = 1
    hop, budget = _CHAIN_DEPTH, _MIN_SHORTCUT_BUDGET
    while hop < max_hop:
        visited = materialize(visited)
        paths_to_unvisited = skew_join(
            paths, _select_username_as(visited, "dst"), "dst", "left_anti"
        )
        paths, path_count = materialize_with_count(paths_to_unvisited)
        if stride == 1:
            budget = max(budget, _SHORTCUTS_PER_EDGE * path_count)
        paths, stride = _try_double_paths(paths, stride, budget - path_count)

        frontier = _select_username_as(visited.where(F.col("hop") == hop), "src")
        reached = _keep_shortest_paths(
            skew_join(paths, frontier, "src", "left_semi"), "dst"
        ).select(
            F.col("dst").alias("username"), (F.col("length") + hop).alias("hop"), "via"
        )
        reached, farthest_hop = materialize_measured(reached, F.max("hop"))
        visited = visited.unionByName(reached)
        hop = hop + stride
        if farthest_hop != hop:
            break
    return visited


def _try_double_paths(
    paths: DataFrame, stride: int, remaining_budget: int
) -> tuple[DataFrame, int]:
    """Double the stride by self-joining paths, if the join's row count is within the budget."""
    prefixes = paths.where(F.col("length") == stride).select(
        "src", F.col("dst").alias("joint")
    )
    suffixes = paths.withColumnRenamed("src", "joint")
    join_size = skew_join(prefixes, suffixes.groupBy("joint").count(), "joint").select(
        F.sum("count")
    )
    if (join_size.first()[0] or 0) > remaining_budget:
        return paths, stride
    extended_paths = skew_join(prefixes, suffixes, "joint").withColumn(
        "length", F.col("length") + stride
    )
    merged = _keep_shortest_paths(
        paths.unionByName(extended_paths.drop("joint")), "src", "dst"
    )
    return materialize(merged), 2 * stride


def _keep_shortest_paths(paths: DataFrame, *endpoint_cols: str) -> DataFrame:
    shortest = F.min(F.struct("length", "via")).alias("best")
    return paths.groupBy(*endpoint_cols).agg(shortest).select(*endpoint_cols, "best.*")


def _create_initial_frontier(spark: SparkSession, username: str) -> DataFrame:
    return spark.sql(
        "VALUES (?, 0, string(NULL)) AS start(username, hop, via)", [username]
    )


def _select_username_as(users: DataFrame, alias: str) -> DataFrame:
    return users.select(F.col("username").alias(alias))
