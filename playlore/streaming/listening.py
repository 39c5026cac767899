"""Streaming jobs that join new and earlier plays to build sessions and detect friend co-listens."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.functions.days import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    day_number,
    shift_days,
    utc_date,
    get_week_starts,
)
from playlore.functions.songs import SONG_KEY, filter_dated_plays, with_song_key
from playlore.graph.edges import build_undirected_edges
from playlore.operators.joins import skew_join
from playlore.operators.overlap import (
    USER_PAIR_KEY,
    bitmap_semi_join,
    find_shared_hashes,
    shared_items,
    with_both_users,
)
from playlore.sessions.cutting import MIN_PLAYS, GAP_TOLERANCE_SECONDS
from playlore.sessions.store import SessionStore
from playlore.storage.history import get_distinct_play_days
from playlore.storage.scratch import materialize, temporary
from playlore.storage.versioned import VersionedTable, partition_by_week
from playlore.streaming.job import StreamJob

# One row per distinct play, with the batch in which it first arrived.
SEEN_PLAYS = "username string, artist_key string, title_key string, start_song bigint, batch string"
CO_LISTENS = (
    "user_a string, user_b string, artist_key string, title_key string, start_a bigint, "
    "start_b bigint"
)

# Time slots per prefilter bucket; large enough that few plays fall into two buckets.
_SLOTS_PER_STRETCH = 8


class LiveSessions(StreamJob):
    """Maintains the session table, handling late-arriving and duplicate plays."""

    def __init__(
        self,
        path: str,
        snapshot: DataFrame,
        tolerance: int = GAP_TOLERANCE_SECONDS,
        min_plays: int = MIN_PLAYS,
    ):
        super().__init__(path)
        self._snapshot = snapshot
        self._store = SessionStore(snapshot.sparkSession, path, tolerance, min_plays)

    def apply(self, df: DataFrame, batch: str) -> None:
        self._store.merge(df, self._snapshot, batch)

    def read(self) -> DataFrame:
        return self._store.read()


class FriendCoListens(StreamJob):
    """Appends a match whenever two friends play the same song at most ``seconds`` apart.

    Each match is written exactly once, by the batch that first delivers the later-arriving of its
    two plays. Plays are joined through friendship edges, never across all listeners of a song.
    """

    def __init__(self, path: str, friends: DataFrame, seconds: int = SECONDS_PER_HOUR):
        super().__init__(path)
        spark = friends.sparkSession
        self._friends = friends
        self._seconds = seconds
        self._plays = VersionedTable(
            spark,
            f"{path}/plays",
            SEEN_PLAYS,
            partition_by_week(utc_date()),
            rebalance=False,
        )
        week = partition_by_week(utc_date("start_a"))
        self._matches = VersionedTable(spark, f"{path}/matches", CO_LISTENS, week)

    @cached_property
    def _links(self) -> DataFrame:
        return materialize(build_undirected_edges(self._friends))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_song_key(filter_dated_plays(stream)).select(
            "username", *SONG_KEY, "start_song"
        )

    def apply(self, df: DataFrame, batch: str) -> None:
        max_day_offset = self._seconds // SECONDS_PER_DAY + 1
        days = shift_days(
            get_distinct_play_days(df), range(-max_day_offset, max_day_offset + 1)
        )

        def read_nearby_plays() -> DataFrame:
            return self._plays.read(get_week_starts(days)).where(
                day_number().isin(days)
            )

        # A single shuffle by user and day both deduplicates the batch and excludes stored plays.
        new_plays = (
            df.withColumn("is_stored", F.lit(False))
            .unionByName(
                read_nearby_plays().drop("batch").withColumn("is_stored", F.lit(True))
            )
            .repartition("username", day_number())
            .withColumn("day", day_number())
            .groupBy("day", *df.columns)
            .agg(F.bool_or("is_stored").alias("is_stored"))
            .where(~F.col("is_stored"))
        )
        self._plays.append(batch, new_plays.withColumn("batch", F.lit(batch)))
        plays = (
            read_nearby_plays()
            .withColumn("is_new", F.col("batch") == batch)
            .drop("batch")
        )
        hashed = plays.withColumn("hash", F.explode(self._stretches()))
        with (
            temporary(
                find_shared_hashes(self._active_links(plays), hashed)
            ) as shared_hashes,
            temporary(
                bitmap_semi_join(hashed, shared_hashes).drop("hash").distinct()
            ) as filtered,
            temporary(self._contested(filtered)) as candidates,
        ):
            self._matches.append(batch, self._match(candidates))

    def read(self) -> DataFrame:
        return self._matches.read()

    def _stretches(self) -> Column:
        """Hash a play's song key with its time bucket, and also with the next if near the boundary.

        Matching plays always share a hash, so only plays sharing one with a friend are compared.
        """
        start = F.col("start_song")
        width = _SLOTS_PER_STRETCH * self._seconds
        hashes = (
            F.hash(*SONG_KEY, F.floor(ts / width))
            for ts in (start, start + self._seconds)
        )
        return F.array_distinct(F.array(*hashes))

    def _active_links(self, plays: DataFrame) -> DataFrame:
        """Return friendship edges where both users have plays and at least one has a new play."""
        users = plays.groupBy("username").agg(F.bool_or("is_new").alias("is_new"))
        return with_both_users(self._links, users).where(
            F.col("is_new_a") | F.col("is_new_b")
        )

    def _contested(self, plays: DataFrame) -> DataFrame:
        """Return plays in (song, time slot) groups that have multiple plays, including a new one.

        Each play is assigned to its own slot and the next, so any two within the time limit share
        a slot.
        """
        key = [*SONG_KEY, "slot"]
        start_slot = F.floor(F.col("start_song") / self._seconds)
        slotted = plays.withColumn(
            "slot", F.explode(F.array(start_slot, start_slot + 1))
        )
        groups = slotted.groupBy(*key).agg(
            (F.bool_or("is_new") & (F.count("*") > 1)).alias("busy")
        )
        return skew_join(slotted, groups.where("busy"), key, "left_semi")

    def _match(self, plays: DataFrame) -> DataFrame:
        start_a = F.col("start_song_a")
        start_b = F.col("start_song_b")
        later_slot = F.floor(F.greatest(start_a, start_b) / self._seconds)
        listeners = plays.select(F.col("username").alias("user_a")).distinct()
        edges = skew_join(self._links, listeners, "user_a", "left_semi")
        return (
            shared_items(edges, plays, [*SONG_KEY, "slot"])
            .where(F.col("is_new_a") | F.col("is_new_b"))
            .where(
                (F.abs(start_a - start_b) <= self._seconds)
                & (F.col("slot") == later_slot)
            )
            .select(
                *USER_PAIR_KEY,
                *SONG_KEY,
                start_a.alias("start_a"),
                start_b.alias("start_b"),
            )
        )
