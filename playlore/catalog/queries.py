"""Named catalogue queries over a folder of exported tables.

Queries that write output use a new scratch folder and return the data read back from it.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore.catalog import gaps, refresh, repair, versions
from playlore.functions.songs import SPELLING_COLUMNS
from playlore.ingest.validation import filter_accepted_plays, classify_fetches
from playlore.sources.dataset import LOAD_DATE, REPORT_DATE, Dataset
from playlore.sources.lookups import recorded_lookup
from playlore.storage.scratch import create_scratch_folder
from playlore.storage.snapshots import (
    read_snapshot,
    list_snapshot_dates,
    write_snapshot,
)


def catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the next snapshot with canonical names, genre and duration for each played spelling."""
    data = Dataset(spark, folder)
    new_plays = filter_accepted_plays(
        classify_fetches(data.pages(), data.mark(), LOAD_DATE)
    )
    spellings = refresh.get_distinct_spellings(data.listens(), new_plays)
    snapshot = _store_snapshot(
        refresh.look_up_songs(spellings, recorded_lookup(data.track_info()))
    )
    return snapshot.withColumnRenamed("snapshot_date", "date").select(
        "asked_artist", "asked_title", *SPELLING_COLUMNS, "genre", "duration", "date"
    )


def catalog_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the next snapshot, looking up only songs that are new or lack a duration."""
    data = Dataset(spark, folder)
    spellings = refresh.get_distinct_spellings(data.listens())
    songs = refresh.look_up_missing_songs(
        spellings, data.snapshot(), recorded_lookup(data.track_info())
    )
    return _store_snapshot(songs).select(
        F.col("asked_artist").alias("artist"),
        F.col("asked_title").alias("title"),
        "genre",
        "duration",
        "source",
    )


def song_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return every played spelling, indexed in artist and title order."""
    return refresh.index_spellings(Dataset(spark, folder).listens())


def catalog_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Fix the swapped artist and title of failed lookups and deduplicate songs in each snapshot."""
    root = create_scratch_folder(spark, "repair")
    source = Dataset(spark, folder).path("tracks")
    repair.repair_catalog(spark, source, f"{root}/catalog", f"{root}/rejects")
    return repair.read_repaired(spark, f"{root}/catalog").select(
        "snapshot_date", *SPELLING_COLUMNS, "genre", "duration", "copies", "conflict"
    )


def catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the snapshots in order and return the current row for each song."""
    data = Dataset(spark, folder)
    current = versions.CurrentCatalog(
        spark, create_scratch_folder(spark, "current-catalog")
    )
    for day in list_snapshot_dates(data.tracks()):
        current.upsert(data.snapshot(day), day)
    return current.read()


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the songs that were added, removed or changed within the last week."""
    data = Dataset(spark, folder)
    return versions.compare_snapshots(
        data.snapshot(REPORT_DATE - timedelta(7)), data.snapshot()
    )


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each song with its validity date range (SCD Type 2)."""
    path = f"{create_scratch_folder(spark, 'catalog-history')}/versions"
    versions.build_song_versions(Dataset(spark, folder).tracks()).write.parquet(path)
    return spark.read.schema(versions.VERSIONS_SCHEMA).parquet(path)


def listens_catalog_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each play with its catalogue genre and duration as of the play date."""
    data = Dataset(spark, folder)
    return versions.join_catalog_as_of(data.listens(), data.tracks())


def unmatched_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the songs whose plays are dropped by the genre and session jobs."""
    data = Dataset(spark, folder)
    return gaps.find_unmatched_songs(data.listens(), data.snapshot())


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the plays for which each snapshot has a match, a genre and a duration."""
    data = Dataset(spark, folder)
    return gaps.compute_snapshot_coverage(data.listens(), data.tracks())


def song_fuzzy_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return the closest catalogue song within edit distance 2 of each unmatched song."""
    data = Dataset(spark, folder)
    return gaps.fuzzy_match_songs(data.listens(), data.snapshot())


def _store_snapshot(songs: DataFrame) -> DataFrame:
    path = create_scratch_folder(songs.sparkSession, "catalog")
    write_snapshot(songs, path, LOAD_DATE)
    return read_snapshot(songs.sparkSession, path, LOAD_DATE)
