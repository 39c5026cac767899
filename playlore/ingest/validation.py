"""Classify fetched entries as valid plays or rejects, so failures are never loaded as plays."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore.functions.days import EPOCH, epoch_seconds, started_between, utc_date
from playlore.functions.songs import PLAY_KEY, has_artist_and_title
from playlore.operators.joins import skew_join

REJECTS_SCHEMA = (
    "fetch_id bigint, username string, page_no int, fetched_at timestamp_ntz, failure string, "
    "position int, artist string, title string, played_at timestamp_ntz, now_playing boolean, "
    "reason string, run string"
)
_PAGE_COLUMNS = ("fetch_id", "username", "page_no", "fetched_at", "failure")


def classify_fetches(
    pages: DataFrame,
    since: date | Column,
    until: date,
    fetch_key: Sequence[str] = ("fetch_id",),
) -> DataFrame:
    """Validate complete fetches against the load window [``since``, ``until``).

    ``since`` may vary by page. A failed page leaves a gap in the history, so all entries with the
    same ``fetch_key`` are rejected. Returns one row per entry and per failed page, with a null
    ``reason`` for accepted rows.
    """
    failed_fetches = pages.where(F.isnotnull("failure")).select(*fetch_key).distinct()
    flagged = skew_join(
        pages, failed_fetches.withColumn("withdrawn", F.lit(True)), fetch_key, "left"
    )
    return _classify_entries(flagged, since, until).unionByName(
        _get_failed_pages(pages), True
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Streaming :func:`classify_fetches`: validate pages independently, with no lateness cutoff."""
    flagged = pages.withColumn("withdrawn", F.isnotnull("failure"))
    return _classify_entries(flagged, EPOCH, None).unionByName(
        _get_failed_pages(pages), True
    )


def filter_accepted_plays(classified: DataFrame) -> DataFrame:
    """Return the accepted plays without deduplicating them."""
    return classified.where(F.isnull("reason")).select(*PLAY_KEY)


def write_rejects(classified: DataFrame, path: str, run: date | str) -> None:
    """Write the rejected rows for a run date or batch, preserving their original values.

    Only this run's partition is overwritten, so a retry replaces the previous attempt.
    """
    rejects = classified.where(F.isnotnull("reason")).drop("start_song")
    rejects.hint("rebalance").write.mode("overwrite").parquet(f"{path}/run={run}")


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Read the rejects from all runs. Filter on ``run`` to prune partitions."""
    return spark.read.schema(REJECTS_SCHEMA).parquet(path)


def _classify_entries(
    pages: DataFrame, since: date | Column, until: date | None
) -> DataFrame:
    page_columns = (*_PAGE_COLUMNS, "withdrawn", "since")
    entries = (
        pages.withColumn("since", F.lit(since))
        .select(*page_columns, F.posexplode("entries").alias("index", "entry"))
        .select(*page_columns, (F.col("index") + 1).alias("position"), "entry.*")
    )
    reason = (
        F.when(F.col("withdrawn"), "fetch_failed")
        .when(F.col("now_playing"), "now_playing")
        .when(F.isnull(utc_date()), "no_time")
        .when(~has_artist_and_title(), "no_song")
        .when(utc_date() < F.col("since"), "before_mark")
        .when(~started_between(None, until), "after_window")
    )
    with_start_time = entries.withColumn("start_song", epoch_seconds("played_at"))
    return with_start_time.withColumn("reason", reason).drop("withdrawn", "since")


def _get_failed_pages(pages: DataFrame) -> DataFrame:
    failed_pages = pages.where(F.isnotnull("failure"))
    return failed_pages.select(*_PAGE_COLUMNS, F.lit("page_failed").alias("reason"))
