"""Named genre queries over a folder of exported tables.

Queries that persist output write it to a new scratch folder and read the result back.
"""

from pyspark.sql import DataFrame, SparkSession

from playlore.functions.periods import WEEKLY
from playlore.genres import audience, popular, reports
from playlore.sources.dataset import REPORT_DATE, Dataset
from playlore.storage.scratch import create_scratch_folder


def popular_genre_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the daily and weekly plays in genres with more than 10 plays."""
    return _run_genre_job(spark, folder, legacy=False)


def popular_genre_listens_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Run the genre job in legacy mode, where duplicate catalogue rows multiply play counts."""
    return _run_genre_job(spark, folder, legacy=True)


def top_songs_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most played songs per popular genre for the daily and weekly periods."""
    dataset = Dataset(spark, folder)
    listens = dataset.listens(since=WEEKLY.first_day(REPORT_DATE))
    return reports.build_genre_charts(listens, dataset.snapshot(), REPORT_DATE)


def genre_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return plays, listeners, listening time and play share per genre by day, month and overall."""
    dataset = Dataset(spark, folder)
    return reports.build_genre_rollup(dataset.listens(), dataset.snapshot())


def tag_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return play, listener and song counts per tag."""
    dataset = Dataset(spark, folder)
    return reports.compute_tag_popularity(dataset.listens(), dataset.track_info())


def approx_genre_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly listeners per genre from stored HyperLogLog sketches."""
    dataset = Dataset(spark, folder)
    path = create_scratch_folder(spark, "genre-sketches")
    audience.store_sketches(dataset.listens(), dataset.snapshot(), path)
    return audience.estimate_audiences(spark, path)


def _run_genre_job(spark: SparkSession, folder: str, *, legacy: bool) -> DataFrame:
    dataset = Dataset(spark, folder)
    output = create_scratch_folder(spark, "genres")
    popular.publish_genre_listens(
        spark,
        dataset.path("listens"),
        dataset.path("tracks"),
        output,
        REPORT_DATE,
        legacy=legacy,
    )
    return popular.read_genre_listens(spark, output, REPORT_DATE)
