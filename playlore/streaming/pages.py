"""Streaming jobs that consume fetched history pages."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore.catalog.matching import lookup_failed
from playlore.catalog.refresh import look_up_songs
from playlore.functions.songs import (
    PLAY_KEY,
    SONG_KEY,
    SPELLING_COLUMNS,
    has_artist_and_title,
    with_song_key,
)
from playlore.ingest.validation import (
    filter_accepted_plays,
    classify_pages,
    write_rejects,
)
from playlore.operators.joins import skew_join
from playlore.sources.lookups import SongLookup
from playlore.storage.changelog import ChangeLog
from playlore.storage.history import append_missing, read_history
from playlore.storage.scratch import materialize, temporary
from playlore.streaming.job import StreamJob

NEW_SONGS_SCHEMA = (
    "artist string, title string, first_fetched timestamp_ntz, genre string, duration bigint, "
    "found boolean"
)
STATUSES_SCHEMA = "username string, seen_at timestamp_ntz, playing boolean, artist string, title string"


class PlayIngest(StreamJob):
    """Writes each fetched play to ``history`` exactly once, skipping plays found in ``archives``.

    The checkpoint replaces the ingestion watermark, so late plays are never dropped. Pass a
    warehouse's history path to include the plays in reports; by default the job uses its own table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        archives: Sequence[str] = (),
        history: str | None = None,
    ):
        super().__init__(path)
        self.history = history or f"{path}/listens"
        self.rejects = f"{path}/rejects"
        self._spark = spark
        self._archives = archives

    def apply(self, df: DataFrame, batch: str) -> None:
        with temporary(classify_pages(df)) as classified:
            write_rejects(classified, self.rejects, batch)
            append_missing(
                filter_accepted_plays(classified), self.history, archives=self._archives
            )

    def read(self) -> DataFrame:
        return read_history(self._spark, self.history).select(*PLAY_KEY, "date")


class NewSongs(StreamJob):
    """Looks up each artist/title spelling missing from the catalog once, when it first appears.

    A batch writes only new spellings and those fetched earlier than their stored ``first_fetched``.
    """

    def __init__(self, path: str, snapshot: DataFrame, lookup: SongLookup):
        super().__init__(path)
        self._snapshot = snapshot
        self._lookup = lookup
        self._songs = ChangeLog(
            snapshot.sparkSession, f"{path}/songs", NEW_SONGS_SCHEMA, SPELLING_COLUMNS
        )

    @cached_property
    def _catalogued(self) -> DataFrame:
        resolved_songs = self._snapshot.where(~lookup_failed())
        return materialize(with_song_key(resolved_songs).select(*SONG_KEY).distinct())

    def prepare(self, stream: DataFrame) -> DataFrame:
        entries = stream.where(F.isnull("failure")).select(
            "fetched_at", F.inline("entries")
        )
        return entries.where(has_artist_and_title()).select(
            *SPELLING_COLUMNS, "fetched_at"
        )

    def apply(self, df: DataFrame, batch: str) -> None:
        first_seen = with_song_key(
            df.groupBy(*SPELLING_COLUMNS).agg(F.min("fetched_at").alias("shown"))
        )
        with temporary(first_seen) as songs:
            # Semi join first so Spark can broadcast a small batch instead of shuffling the catalog.
            matched = skew_join(
                self._catalogued, songs.select(*SONG_KEY), SONG_KEY, "left_semi"
            )
            unmatched = skew_join(songs, matched, SONG_KEY, "left_anti").drop(*SONG_KEY)
            joined_df = unmatched.join(
                self._songs.read(songs), list(SPELLING_COLUMNS), "left"
            )
            is_new_or_earlier = F.coalesce(
                F.col("shown") < F.col("first_fetched"), F.lit(True)
            )
            with temporary(joined_df.where(is_new_or_earlier)) as updates_df:
                self._songs.upsert(batch, self._answered(updates_df))

    def read(self) -> DataFrame:
        return self._songs.read()

    def _answered(self, songs: DataFrame) -> DataFrame:
        """Add song metadata to the spellings that have not been looked up yet."""
        pending_df = songs.where(F.isnull("found")).select(*SPELLING_COLUMNS, "shown")
        metadata_df = look_up_songs(
            pending_df.select(*SPELLING_COLUMNS), self._lookup
        ).select(
            F.col("asked_artist").alias("artist"),
            F.col("asked_title").alias("title"),
            "genre",
            "duration",
            (F.col("source") != "failed").alias("found"),
        )
        existing_df = songs.where(F.isnotnull("found")).drop("first_fetched")
        enriched_df = existing_df.unionByName(
            pending_df.join(metadata_df, list(SPELLING_COLUMNS))
        )
        return enriched_df.withColumnRenamed("shown", "first_fetched")


class NowPlaying(StreamJob):
    """Maintains each user's now-playing status from their most recently fetched first page.

    Spark's state store holds the latest page per user, so older pages that arrive late are ignored.
    Each batch upserts statuses only for the users it contains.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self._statuses = ChangeLog(
            spark, f"{path}/statuses", STATUSES_SCHEMA, ["username"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        song = F.get(F.filter("entries", lambda entry: entry["now_playing"]), 0)
        page = F.struct("fetched_at", "fetch_id", song.alias("song"))
        return (
            stream.where(F.isnull("failure") & (F.col("page_no") == 1))
            .groupBy("username")
            .agg(F.max(page).alias("page"))
            .select(
                "username",
                F.col("page.fetched_at").alias("seen_at"),
                F.isnotnull("page.song").alias("playing"),
                "page.song.artist",
                "page.song.title",
            )
        )

    def apply(self, df: DataFrame, batch: str) -> None:
        # The state store only commits when a batch is consumed, so materialize it even on replay.
        with temporary(df) as updates_df:
            self._statuses.upsert(batch, updates_df)

    def read(self) -> DataFrame:
        return self._statuses.read()
