"""Named friend-graph queries over a folder of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from playlore.graph import crawl, groups, standing
from playlore.sources.dataset import START_USER, Dataset


def crawl_population(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to 150 users for a rate-limited load (two hops, 200 friends per list)."""
    return crawl.select_crawl_population(Dataset(spark, folder).friends(), START_USER)


def friend_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Return every user reachable from the start user, with their hop count and predecessor."""
    return crawl.crawl(Dataset(spark, folder).friends(), START_USER)


def friend_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top ten friend suggestions, ranked by mutual friend count."""
    return crawl.suggest_friends(Dataset(spark, folder).friends())


def approx_crawl_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of users reachable from each user within one, two and three hops."""
    return crawl.estimate_reach(Dataset(spark, folder).friends())


def friend_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's connected component."""
    return groups.connected_components(Dataset(spark, folder).friends())


def friend_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's community of densely connected users."""
    return groups.detect_communities(Dataset(spark, folder).friends())


def friend_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's PageRank after 20 iterations."""
    return standing.pagerank(Dataset(spark, folder).friends())


def friend_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's degree, triangle count and clustering coefficient."""
    return standing.triangles(Dataset(spark, folder).friends())
