"""Catalogue gaps: unmatched songs, snapshot coverage and fuzzy title matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.catalog.matching import lookup_failed, deduplicate_songs
from playlore.functions.songs import (
    NO_GENRE,
    SONG_KEY,
    has_artist_and_title,
    filter_valid_plays,
    with_song_key,
)
from playlore.operators.joins import skew_join


def find_unmatched_songs(listens: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Find played songs with no positive duration in the snapshot, with the reason and play counts.

    Older loads stored failed lookups with title and artist swapped, so match those on swapped keys.
    """
    tracks = with_song_key(snapshot.where(has_artist_and_title()))
    durations = tracks.select(*SONG_KEY, "duration")
    swapped = tracks.where(lookup_failed()).select(
        F.col("title_key").alias("artist_key"),
        F.col("artist_key").alias("title_key"),
        F.lit(True).alias("swapped"),
    )
    catalog = (
        durations.unionByName(swapped, allowMissingColumns=True)
        .groupBy(*SONG_KEY)
        .agg(F.max("duration").alias("duration"), F.bool_or("swapped").alias("swapped"))
    )
    reason = (
        F.when(F.isnotnull("duration"), "no_duration")
        .when(F.col("swapped"), "lookup_failed")
        .otherwise("not_in_catalog")
    )
    return (
        skew_join(with_song_key(filter_valid_plays(listens)), catalog, SONG_KEY, "left")
        .where(F.isnull("duration") | (F.col("duration") <= 0))
        .groupBy(*SONG_KEY, reason.alias("reason"))
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("username").alias("listeners"),
            F.max("start_song").alias("last_start"),
        )
    )


def compute_snapshot_coverage(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count each snapshot's songs and the plays for which it has a match, a genre and a duration.

    All snapshots are measured against the same plays, so a partially written one shows up as a
    drop in coverage before reports are built on it.
    """
    plays = filter_valid_plays(listens)
    play_counts = with_song_key(plays).groupBy(*SONG_KEY).count()

    def count_plays_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    return (
        deduplicate_songs(tracks, ["snapshot_date"])
        .join(play_counts, list(SONG_KEY), "left")
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("songs"),
            F.count_if(lookup_failed()).alias("failed_lookups"),
            count_plays_if(F.lit(True)).alias("matched_plays"),
            count_plays_if(F.col("genre") != NO_GENRE).alias("tagged_plays"),
            count_plays_if(F.col("duration") > 0).alias("timed_plays"),
        )
        .withColumn(
            "coverage",
            F.try_divide("matched_plays", plays.select(F.count("*")).scalar()),
        )
    )


def fuzzy_match_songs(
    listens: DataFrame, snapshot: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each unmatched played song to its artist's closest catalogue title by edit distance.

    Uses Pass-Join (Li et al., 2011) to avoid all-pairs comparison, even within an artist. Each
    catalogue title is split into ``max_edits + 1`` segments, so a match leaves at least one intact.
    Only played titles containing a segment near its original position are compared.
    """
    catalog_songs = with_song_key(
        snapshot.where(has_artist_and_title() & ~lookup_failed())
    )
    catalog_songs = catalog_songs.select(*SONG_KEY).distinct()
    play_counts = (
        with_song_key(filter_valid_plays(listens))
        .groupBy(*SONG_KEY)
        .agg(F.count("*").alias("plays"))
    )
    unmatched = play_counts.join(catalog_songs, list(SONG_KEY), "left_anti")

    index_segments = [(segment, 0, 0) for segment in range(max_edits + 1)]
    index = _with_signature(
        catalog_songs, index_segments, max_edits
    ).withColumnsRenamed({"artist_key": "match_artist", "title_key": "match_title"})
    probes = _with_signature(unmatched, _probes(max_edits), max_edits)
    best_match = F.min(F.struct("distance", "match_artist", "match_title")).alias(
        "best"
    )
    return (
        skew_join(probes, index, "signature")
        .where(F.trim("artist_key") == F.trim("match_artist"))
        .withColumn("distance", F.levenshtein("title_key", "match_title", max_edits))
        .where(F.col("distance") >= 0)
        .groupBy(*SONG_KEY, "plays")
        .agg(best_match)
        .select(
            *SONG_KEY, "best.match_artist", "best.match_title", "best.distance", "plays"
        )
    )


def _probes(max_edits: int) -> list[tuple[int, int, int]]:
    """List every ``(segment, length_diff, shift)`` that a match can have.

    ``length_diff`` is the catalogue title's length minus the played title's. At least one intact
    segment has no more edits than segments on each side of it, which bounds its shift relative to
    either end of the title.
    """
    return [
        (segment, length_diff, shift)
        for segment in range(max_edits + 1)
        for length_diff in range(-max_edits, max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff + shift) <= max_edits - segment
    ]


def _with_signature(
    songs: DataFrame, segment_specs: list[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """Return one row per song and spec, hashing artist, assumed length, segment index and text."""
    segment, length_diff, shift = (F.col("cut")[index] for index in range(3))
    length = F.char_length("title_key") + length_diff

    def get_boundary(segment_index: Column) -> Column:
        return F.floor(length * segment_index / (max_edits + 1)).cast("int")

    start = get_boundary(segment) + shift
    size = get_boundary(segment + 1) - get_boundary(segment)
    text = F.substr("title_key", start + 1, size)
    return (
        songs.withColumn(
            "cut", F.explode(F.lit([list(spec) for spec in segment_specs]))
        )
        .where((length >= 0) & (start >= 0))
        .withColumn(
            "signature", F.xxhash64(F.trim("artist_key"), length, segment, text)
        )
        .drop("cut")
    )
