"""Named audience queries over a folder of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from playlore.audience import activity, airtime, profiles, similarity
from playlore.sources.dataset import Dataset


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one profile row per listener."""
    return profiles.build_user_profiles(Dataset(spark, folder).listens())


def play_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days on which a user reported more than ten plays within a minute."""
    return profiles.play_bursts(Dataset(spark, folder).listens())


def active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily, weekly and monthly active listener counts and new users for each day."""
    return activity.count_active_listeners(Dataset(spark, folder).listens())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly retention for cohorts defined by the week of each user's first play."""
    return activity.compute_cohort_retention(Dataset(spark, folder).listens())


def user_listening_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return listening time per user and day, counting overlapping time once."""
    data = Dataset(spark, folder)
    return airtime.compute_listening_time(data.listens(), data.snapshot())


def concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent plays per hour."""
    data = Dataset(spark, folder)
    return airtime.compute_hourly_concurrency(data.listens(), data.snapshot())


def similar_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten artists by audience similarity for each artist."""
    return similarity.find_similar_artists(Dataset(spark, folder).listens())


def approx_similar_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Return nearly all user pairs whose artist sets have a Jaccard similarity of at least 0.5."""
    return similarity.find_similar_listeners(Dataset(spark, folder).listens())
