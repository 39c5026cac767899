"""Build a catalogue snapshot by looking up played songs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.catalog.matching import deduplicate_songs
from playlore.functions.songs import (
    FAILED_DURATION,
    SONG_KEY,
    SPELLING_COLUMNS,
    genre_from_tags,
    filter_valid_plays,
    with_song_key,
)
from playlore.operators.joins import skew_join
from playlore.operators.ranking import with_row_index
from playlore.sources.lookups import SongLookup


def get_distinct_spellings(
    listens: DataFrame, new_plays: DataFrame | None = None
) -> DataFrame:
    """Return the distinct artist and title spellings in the listening history and any new plays."""
    spellings = filter_valid_plays(listens).select(*SPELLING_COLUMNS)
    if new_plays is not None:
        spellings = spellings.unionByName(new_plays.select(*SPELLING_COLUMNS))
    return spellings.distinct()


def index_spellings(listens: DataFrame) -> DataFrame:
    """Return every played spelling to look up, indexed in artist and title order."""
    return with_row_index(
        get_distinct_spellings(listens), SPELLING_COLUMNS, "song_index"
    )


def look_up_songs(spellings: DataFrame, lookup: SongLookup) -> DataFrame:
    """Look up one catalogue row per distinct spelling, preserving any extra input columns.

    Missing values default to the requested spelling, no genre and ``FAILED_DURATION``.
    ``source`` is ``looked_up`` or ``failed``.
    """
    results = lookup(spellings).withColumn("source", F.lit("looked_up"))
    return spellings.join(results, list(SPELLING_COLUMNS), "left").select(
        F.col("artist").alias("asked_artist"),
        F.col("title").alias("asked_title"),
        F.coalesce("canonical_artist", "artist").alias("artist"),
        F.coalesce("canonical_title", "title").alias("title"),
        genre_from_tags().alias("genre"),
        F.coalesce("duration", F.lit(FAILED_DURATION)).alias("duration"),
        F.coalesce("source", F.lit("failed")).alias("source"),
        *(name for name in spellings.columns if name not in SPELLING_COLUMNS),
    )


def look_up_missing_songs(
    spellings: DataFrame, previous_snapshot: DataFrame, lookup: SongLookup
) -> DataFrame:
    """Like :func:`look_up_songs`, but reuse songs that have a duration in the previous snapshot.

    Reused songs keep their played spelling and have ``source`` set to ``carried``.
    """
    known_songs = deduplicate_songs(previous_snapshot).where(F.col("duration") > 0)
    joined = skew_join(
        with_song_key(spellings),
        known_songs.select(*SONG_KEY, "genre", "duration"),
        SONG_KEY,
        "left",
    )
    carried_forward = joined.where(F.isnotnull("duration")).select(
        F.col("artist").alias("asked_artist"),
        F.col("title").alias("asked_title"),
        *SPELLING_COLUMNS,
        "genre",
        "duration",
        F.lit("carried").alias("source"),
    )
    missing = joined.where(F.isnull("duration")).select(*SPELLING_COLUMNS)
    return carried_forward.unionByName(look_up_songs(missing, lookup))
