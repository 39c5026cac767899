"""Case-insensitive matching of plays to the catalogue on artist and title."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.functions.songs import (
    FAILED_DURATION,
    SONG_HASH_COLUMNS,
    SONG_KEY,
    has_artist_and_title,
    with_song_hash,
    with_song_key,
)
from playlore.operators.joins import skew_join


def lookup_failed() -> Column:
    """Return whether a catalogue row is a placeholder for a failed lookup."""
    return F.col("duration") == FAILED_DURATION


def deduplicate_songs(
    tracks: DataFrame, group_cols: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Keep one row per song: the longest duration, then the smallest genre, artist and title.

    A snapshot can contain duplicate songs, which would fan out plays in a join.
    ``group_cols`` adds grouping columns and ``extra_aggs`` adds aggregates over each song's rows.
    """
    duration_desc = F.bitwise_not("duration").alias("rank")
    best_row = F.min(
        F.struct(duration_desc, "genre", "artist", "title", "duration")
    ).alias("best")
    songs = (
        with_song_key(tracks.where(has_artist_and_title()))
        .groupBy(*group_cols, *SONG_KEY)
        .agg(best_row, *extra_aggs)
    )
    return songs.select("*", "best.*").drop("best", "rank")


def join_catalog(plays: DataFrame, snapshot: DataFrame, *columns: str) -> DataFrame:
    """Enrich plays with the song key and the given catalogue columns, dropping unmatched plays.

    Requesting ``artist`` or ``title`` replaces the play's spelling with the catalogue's. The join
    key is a 128-bit hash of the song key, which avoids shuffling the key strings with every play.
    """
    songs = with_song_hash(deduplicate_songs(snapshot).select(*SONG_KEY, *columns))
    hashed_plays = with_song_hash(
        with_song_key(plays.where(has_artist_and_title()))
    ).drop(*SONG_KEY, *columns)
    return skew_join(hashed_plays, songs, SONG_HASH_COLUMNS).drop(*SONG_HASH_COLUMNS)
