"""Named chart queries over a folder of exported tables.

Queries that publish files write to a new scratch folder, then read back and return the output.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from playlore.charts import estimates, rankings, songs
from playlore.functions.songs import SPELLING_COLUMNS
from playlore.sources.dataset import REPORT_DATE, Dataset
from playlore.storage.scratch import create_scratch_folder


def song_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the daily, weekly, monthly and all-time top 20 songs."""
    return _run_chart_job(spark, folder, legacy=False)


def song_charts_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Run the chart job in legacy mode: compare dates as strings and count failure markers."""
    return _run_chart_job(spark, folder, legacy=True)


def chart_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the four charts for every run date of the month."""
    output_path = create_scratch_folder(spark, "charts")
    history_path = Dataset(spark, folder).path("listens")
    songs.backfill_charts(
        spark, history_path, output_path, REPORT_DATE.replace(day=1), REPORT_DATE
    )
    ranked = songs.rank_songs(songs.read_charts(spark, output_path), ["data", "period"])
    return ranked.select("data", "period", "position", *SPELLING_COLUMNS, "count")


def artist_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most played artists per period."""
    return rankings.build_artist_charts(Dataset(spark, folder).listens(), REPORT_DATE)


def canonical_song_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 songs by distinct listeners per period, grouped by canonical name."""
    dataset = Dataset(spark, folder)
    return rankings.build_canonical_charts(
        dataset.listens(), dataset.track_info(), REPORT_DATE
    )


def user_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most played songs per user and period."""
    return rankings.build_user_charts(Dataset(spark, folder).listens(), REPORT_DATE)


def chart_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's top 20, with previous position, peak and weeks on the chart."""
    return rankings.compute_weekly_movers(Dataset(spark, folder).listens())


def trending_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 songs with the highest week-over-week listener growth."""
    listens = Dataset(spark, folder).listens(REPORT_DATE - timedelta(14), REPORT_DATE)
    return rankings.find_trending_songs(listens, REPORT_DATE)


def approx_song_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct listeners per song and period."""
    return estimates.estimate_song_listeners(
        Dataset(spark, folder).listens(), REPORT_DATE
    )


def approx_heavy_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the songs that account for roughly 0.1% or more of all plays."""
    return estimates.find_heavy_hitter_songs(Dataset(spark, folder).listens())


def _run_chart_job(spark: SparkSession, folder: str, *, legacy: bool) -> DataFrame:
    dataset = Dataset(spark, folder)
    output_path = create_scratch_folder(spark, "charts")
    songs.publish_charts(
        spark, dataset.path("listens"), output_path, REPORT_DATE, legacy=legacy
    )
    return songs.read_charts(spark, output_path)
