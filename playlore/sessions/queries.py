"""Named session queries over a folder of exported tables.

Queries that write output use a new scratch folder and read back the results.
"""

from pyspark.sql import DataFrame, SparkSession

from playlore.sessions import publish, songs, statistics
from playlore.sources.dataset import REPORT_DATE, Dataset
from playlore.storage.scratch import create_scratch_folder


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published plays of all sessions with two or more back-to-back plays."""
    return _run_session_job(spark, folder, legacy=False)


def listening_sessions_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Run the session job in legacy mode, which numbers from 0 and drops each user's first play."""
    return _run_session_job(spark, folder, legacy=True)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's time span, play count, diversity and top genre."""
    dataset = Dataset(spark, folder)
    return statistics.summarise_sessions(dataset.listens(), dataset.snapshot())


def session_tolerance_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return session counts and sizes for gap tolerances from zero to two hours."""
    dataset = Dataset(spark, folder)
    return statistics.sweep_tolerances(dataset.listens(), dataset.snapshot())


def approx_session_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of session length per week."""
    dataset = Dataset(spark, folder)
    return statistics.weekly_length_quantiles(dataset.listens(), dataset.snapshot())


def idle_gap_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's sessions, split on more than 30 minutes of inactivity."""
    return statistics.sessionise_by_idle_gap(Dataset(spark, folder).listens())


def song_skip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the skip rate of each song."""
    dataset = Dataset(spark, folder)
    return songs.compute_skip_rates(dataset.listens(), dataset.snapshot())


def song_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five songs most often played immediately after each song."""
    dataset = Dataset(spark, folder)
    return songs.top_successors(dataset.listens(), dataset.snapshot())


def longest_sessions_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most played songs in the 50 longest sessions."""
    dataset = Dataset(spark, folder)
    return songs.top_songs_in_longest_sessions(dataset.listens(), dataset.snapshot())


def session_artist_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return confidence and lift for artist pairs that co-occur in at least five sessions."""
    dataset = Dataset(spark, folder)
    return songs.mine_artist_association_rules(dataset.listens(), dataset.snapshot())


def _run_session_job(spark: SparkSession, folder: str, *, legacy: bool) -> DataFrame:
    dataset = Dataset(spark, folder)
    output = create_scratch_folder(spark, "sessions")
    publish.publish_sessions(
        spark,
        dataset.path("listens"),
        dataset.path("tracks"),
        output,
        REPORT_DATE,
        legacy=legacy,
    )
    return publish.read_sessions(spark, output, REPORT_DATE)
