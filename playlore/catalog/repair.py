"""Repair legacy snapshots with duplicate songs and swapped artist and title in failed lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore import schemas
from playlore.catalog.matching import lookup_failed, deduplicate_songs
from playlore.functions.days import DATE_PARTITION_COLUMNS, with_date_partitions
from playlore.functions.songs import SONG_KEY, has_artist_and_title
from playlore.storage.parquet import append_partitions, require_empty_paths
from playlore.storage.snapshots import read_snapshots

REPAIRED_SCHEMA = (
    f"{schemas.TRACKS}, copies bigint, conflict boolean, {schemas.CALENDAR}"
)


def repair_catalog(spark: SparkSession, source: str, target: str, rejects: str) -> None:
    """Write deduplicated snapshots to ``target`` and rows missing artist or title to ``rejects``.

    Both output paths must be empty. ``copies`` is a song's row count before deduplication, and
    ``conflict`` flags rows that disagreed on genre or duration.
    """
    require_empty_paths(spark, target, rejects)
    tracks = fix_swapped_names(read_snapshots(spark, source))
    attributes = F.struct("genre", "duration")
    duplicate_stats = (
        F.count("*").alias("copies"),
        (F.min(attributes) != F.max(attributes)).alias("conflict"),
    )
    songs = deduplicate_songs(tracks, ["snapshot_date"], duplicate_stats)
    songs = songs.drop(*SONG_KEY).withColumn("source", F.lit("repaired"))
    append_partitions(
        with_date_partitions(songs, "snapshot_date"), target, DATE_PARTITION_COLUMNS
    )
    append_partitions(tracks.where(~has_artist_and_title()), rejects, by=())


def fix_swapped_names(tracks: DataFrame) -> DataFrame:
    """Swap title and artist back for failed lookups. Rows with a ``source`` are already correct."""
    is_swapped = lookup_failed() & F.isnull("source")
    artist, title = F.col("artist"), F.col("title")
    return tracks.withColumns(
        {
            "artist": F.when(is_swapped, title).otherwise(artist),
            "title": F.when(is_swapped, artist).otherwise(title),
        }
    )


def read_repaired(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(REPAIRED_SCHEMA).parquet(path).drop(*DATE_PARTITION_COLUMNS)
    )
