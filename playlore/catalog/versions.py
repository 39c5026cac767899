"""Catalog versioning: snapshot diffs, version history, current state and as-of joins.

Failed lookups carry no song metadata, so this module ignores those rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from playlore.catalog.matching import lookup_failed, deduplicate_songs
from playlore.functions.days import EPOCH, day_number
from playlore.functions.songs import (
    PLAY_KEY,
    SONG_KEY,
    SPELLING_COLUMNS,
    filter_valid_plays,
)
from playlore.operators.joins import skew_join
from playlore.operators.ranges import with_range_bucket
from playlore.storage.snapshots import list_snapshot_dates
from playlore.storage.versioned import VersionedTable

VERSIONS_SCHEMA = (
    "artist_key string, title_key string, version int, genre string, duration bigint, "
    "valid_from date, valid_to date"
)
CURRENT_CATALOG_SCHEMA = (
    "artist_key string, title_key string, artist string, title string, genre string, "
    "duration bigint, first_seen date, last_seen date"
)


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the songs that were added, removed, or changed in genre or duration."""

    def select_metadata(snapshot: DataFrame, alias: str) -> DataFrame:
        songs = deduplicate_songs(snapshot.where(~lookup_failed()))
        return songs.select(*SONG_KEY, F.struct("genre", "duration").alias(alias))

    before, after = F.col("old"), F.col("new")
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        select_metadata(old, "old")
        .join(select_metadata(new, "new"), list(SONG_KEY), "full")
        .where(~before.eqNullSafe(after))
        .select(
            *SONG_KEY,
            change.alias("change"),
            before["genre"].alias("old_genre"),
            after["genre"].alias("new_genre"),
            before["duration"].alias("old_duration"),
            after["duration"].alias("new_duration"),
        )
    )


def build_song_versions(tracks: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with a new version when a song's genre or duration changes.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). It stays open
    if the song is missing from a snapshot.
    """
    metadata = F.struct("genre", "duration")
    has_changed = ~metadata.eqNullSafe(F.lag(metadata).over(_song_history_window()))
    return (
        _deduplicate_snapshots(tracks)
        .withColumn("changed", has_changed)
        .where("changed")
        .select(
            *SONG_KEY,
            F.row_number().over(_song_history_window()).alias("version"),
            "genre",
            "duration",
            F.col("snapshot_date").alias("valid_from"),
            F.lead("snapshot_date").over(_song_history_window()).alias("valid_to"),
        )
    )


def join_catalog_as_of(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Enrich each play with song metadata from the latest snapshot on or before its date.

    Snapshot dates define range buckets (``era``). A song's row is forward-filled into later
    buckets whose snapshots lack the song, so a play matches at most one row regardless of the
    number of snapshots. Plays are deduplicated after the join, where rows are clustered by song
    and compress well.
    """
    boundaries = [(day - EPOCH).days for day in list_snapshot_dates(tracks)]
    key_exprs = dict(zip(SONG_KEY, map(F.lower, SPELLING_COLUMNS)))
    songs = _deduplicate_snapshots(tracks.repartition(*key_exprs.values()))
    songs = songs.withColumn("day", F.unix_date("snapshot_date"))
    plays = filter_valid_plays(listens).withColumn("day", day_number())
    next_bucket = F.lead("era", default=len(boundaries) + 1).over(
        _song_history_window()
    )
    filled_catalog = (
        with_range_bucket(songs, "era", "day", boundaries)
        .withColumn("last_era", next_bucket - 1)
        .withColumn("era", F.explode(F.sequence("era", "last_era")))
        .select(*SONG_KEY, "era", "snapshot_date", "genre", "duration")
    )
    plays = with_range_bucket(plays, "era", "day", boundaries)
    joined = skew_join(
        plays, filled_catalog, [*SONG_KEY, "era"], "left", computed=key_exprs
    )
    enriched_plays = joined.select(*PLAY_KEY, "snapshot_date", "genre", "duration")
    return enriched_plays.repartition("username", *SPELLING_COLUMNS).distinct()


class CurrentCatalog:
    """A persisted table with the latest metadata for every song seen in any snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, CURRENT_CATALOG_SCHEMA)

    def upsert(self, snapshot: DataFrame, day: date) -> None:
        """Upsert the snapshot for ``day``, unless already applied. Order does not matter."""
        songs = deduplicate_songs(snapshot.where(~lookup_failed()))
        updates = songs.withColumns({"first_seen": F.lit(day), "last_seen": F.lit(day)})
        self._table.merge(f"snapshot-{day}", updates, _get_latest_per_song)

    def read(self) -> DataFrame:
        return self._table.read()


def _get_latest_per_song(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_seen", "artist", "title", "genre", "duration")).alias(
        "latest"
    )
    songs = rows.groupBy(*SONG_KEY).agg(latest, F.min("first_seen").alias("first_seen"))
    return songs.select(*SONG_KEY, "first_seen", "latest.*")


def _deduplicate_snapshots(tracks: DataFrame) -> DataFrame:
    return deduplicate_songs(tracks.where(~lookup_failed()), ["snapshot_date"])


def _song_history_window() -> WindowSpec:
    """Return a per-song window ordered by date, bounded in size to one row per snapshot."""
    return Window.partitionBy(*SONG_KEY).orderBy("snapshot_date")
