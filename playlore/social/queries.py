"""Named queries on friends and their plays, over a folder of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from playlore.functions.periods import WEEKLY
from playlore.social import taste
from playlore.sources.dataset import REPORT_DATE, Dataset


def friends_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 songs for each user, ranked by how many friends played them in the last week."""
    dataset = Dataset(spark, folder)
    return taste.build_friends_charts(
        dataset.friends(), dataset.listens(), WEEKLY.first_day(REPORT_DATE)
    )


def friend_taste_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the taste similarity of each pair of friends."""
    dataset = Dataset(spark, folder)
    return taste.compute_taste_similarity(dataset.friends(), dataset.listens())


def artist_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Count the listeners who first played each artist within a week after a friend first did."""
    dataset = Dataset(spark, folder)
    return taste.artist_spread(dataset.friends(), dataset.listens())
