"""Named model queries over a folder of exported tables.

Queries hold out either the last two weeks or about a fifth of the songs, so their results can be
evaluated on unseen data.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore.models import embeddings, listeners, recommendations, song_details
from playlore.sources.dataset import REPORT_DATE, Dataset

TRAINING_END = REPORT_DATE - timedelta(14)


def artist_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten previously unplayed artists to each listener."""
    return recommendations.recommend_artists(
        Dataset(spark, folder).listens(until=TRAINING_END)
    )


def genre_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a genre for each untagged or held-out song."""
    dataset = Dataset(spark, folder)
    return song_details.predict_genres(
        dataset.snapshot(), dataset.listens(), _is_held_out()
    )


def duration_estimation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate song durations that are unknown or held out."""
    dataset = Dataset(spark, folder)
    return song_details.estimate_durations(
        dataset.snapshot(), dataset.listens(), _is_held_out()
    )


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recently active listener's two-week churn probability and observed outcome."""
    return listeners.predict_churn(Dataset(spark, folder).listens(), TRAINING_END)


def listener_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each listener to one of eight segments based on their mix of the top 16 genres."""
    dataset = Dataset(spark, folder)
    return listeners.segment_listeners(dataset.listens(), dataset.snapshot())


def song_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return a 32-dimensional embedding for each song with at least five plays."""
    return embeddings.embed_songs(Dataset(spark, folder).listens(until=TRAINING_END))


def _is_held_out() -> Column:
    return F.char_length("title_key") % 5 == 0
