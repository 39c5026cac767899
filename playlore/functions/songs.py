"""Keys, validity filters and column expressions for plays and songs.

Songs have no IDs. A *spelling* is an exact ``(artist, title)`` pair; a *song key* is its lowercase
form, used as the join key between plays and the catalogue. Text is never trimmed or normalised.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.functions.days import has_valid_date

SPELLING_COLUMNS = ("artist", "title")
SONG_KEY = ("artist_key", "title_key")
SONG_HASH_COLUMNS = ("digest_high", "digest_low")
PLAY_KEY = ("username", "artist", "title", "start_song")

# Catalogue sentinel values for a song without tags and for a failed lookup.
NO_GENRE = "no-genre"
FAILED_DURATION = -1


def is_failure_marker() -> Column:
    """Check whether a row marks a failed fetch, which older loads stored with a negative start."""
    return F.col("start_song") < 0


def has_artist_and_title() -> Column:
    """Check that artist and title are both non-null. Empty strings are valid."""
    return F.isnotnull("artist") & F.isnotnull("title")


def filter_valid_plays(listens: DataFrame) -> DataFrame:
    """Return plays with an artist and title, excluding failure markers. Duplicates are kept."""
    return listens.where(has_artist_and_title() & ~is_failure_marker()).select(
        *PLAY_KEY
    )


def filter_dated_plays(listens: DataFrame) -> DataFrame:
    """Return valid plays with an in-range start time, for tables stored by day or week."""
    return filter_valid_plays(listens).where(has_valid_date())


def distinct_plays(listens: DataFrame) -> DataFrame:
    """Return valid plays, deduplicating rows repeated by retried loads."""
    return filter_valid_plays(listens).distinct()


def with_song_key(df: DataFrame) -> DataFrame:
    """Add the lowercase join keys ``artist_key`` and ``title_key``."""
    return df.withColumns(
        {"artist_key": F.lower("artist"), "title_key": F.lower("title")}
    )


def with_song_hash(df: DataFrame) -> DataFrame:
    """Add two independent 64-bit hashes of the song key, which are cheaper to shuffle."""
    return df.withColumns(
        {name: F.xxhash64(F.lit(name), *SONG_KEY) for name in SONG_HASH_COLUMNS}
    )


def genre_from_tags(tags_column: str = "tags") -> Column:
    """Return the first (highest-ranked) tag as the genre, defaulting to ``NO_GENRE``."""
    return F.coalesce(F.get(tags_column, 0), F.lit(NO_GENRE))


def duration_or_zero() -> Column:
    """Return the catalogue duration, or 0 if it is unknown (null or negative)."""
    return F.greatest("duration", F.lit(0))
