"""Imputation of missing genres and durations in the song catalogue.

Both models take a ``hold_out`` condition on songs for evaluation. Labelled songs that match it are
predicted as if they were unlabelled, and their labels are never used for training.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlore.catalog.matching import lookup_failed, deduplicate_songs
from playlore.functions.days import SECONDS_PER_HOUR
from playlore.functions.songs import (
    NO_GENRE,
    SONG_KEY,
    filter_valid_plays,
    with_song_key,
)
from playlore.operators.joins import skew_join
from playlore.operators.ranking import most_frequent
from playlore.operators.timeline import Timeline, plan_slices
from playlore.storage.scratch import materialize

# Only intervals between plays in this range, in seconds, are plausible song durations.
_SHORTEST_SONG = 30
_LONGEST_SONG = 3 * SECONDS_PER_HOUR
# Intervals within this many seconds of each other count towards the same duration.
_SPACING_JITTER = 4
# Fallback when no song has a known duration.
_DEFAULT_DURATION_SECONDS = 240.0


def predict_genres(
    snapshot: DataFrame, listens: DataFrame, hold_out: Column
) -> DataFrame:
    """Predict each untagged or held-out song's genre by weighted vote of its artist and listeners.

    Each voter picks the most frequent genre of its tagged songs, weighted by that genre's share.
    Listener votes are normalised so that together they weigh as much as the artist's. Songs with
    no votes fall back to the most frequent genre overall.
    """
    songs = deduplicate_songs(snapshot).where(~lookup_failed())
    tagged, targets = _split_train_and_targets(
        songs, F.col("genre") != NO_GENRE, hold_out, "genre"
    )
    plays = with_song_key(filter_valid_plays(listens))
    user_songs = materialize(plays.select("username", *SONG_KEY).distinct())

    user_genres = _main_genre_per_voter(
        skew_join(user_songs, tagged, SONG_KEY), "username"
    )
    votes = skew_join(
        skew_join(user_songs, targets, SONG_KEY, "left_semi"), user_genres, "username"
    )
    genre_totals = votes.groupBy(*SONG_KEY, "genre").agg(F.sum("vote").alias("tally"))
    song_totals = genre_totals.groupBy(*SONG_KEY).agg(F.sum("tally").alias("turnout"))
    listener_votes = skew_join(genre_totals, song_totals, SONG_KEY).select(
        *SONG_KEY, "genre", (F.col("tally") / (F.col("turnout") + 1)).alias("vote")
    )
    artist_votes = skew_join(
        targets, _main_genre_per_voter(tagged, "artist_key"), "artist_key"
    )
    top_genres = (
        listener_votes.unionByName(artist_votes.select(*listener_votes.columns))
        .groupBy(*SONG_KEY, "genre")
        .agg(F.sum("vote").cast("float").alias("count"))
        .groupBy(*SONG_KEY)
        .agg(most_frequent("genre").alias("genre"))
    )
    genre_counts = tagged.groupBy("genre").count().orderBy(F.desc("count"), "genre")
    predicted = F.coalesce("genre", genre_counts.select("genre").limit(1).scalar())
    return targets.join(top_genres, list(SONG_KEY), "left").select(
        *SONG_KEY, "held_out", predicted.alias("predicted_genre")
    )


def estimate_durations(
    snapshot: DataFrame, listens: DataFrame, hold_out: Column
) -> DataFrame:
    """Estimate each unknown or held-out duration in seconds.

    When a song is played in full, the interval to the next play equals its duration, so that
    interval recurs, while skips and pauses produce noise. The estimate is the interval with the
    most support, penalised for deviating from a prior based on the artist and genre. The prior is
    the fallback when no interval scores high enough.
    """
    songs = deduplicate_songs(snapshot).where(F.col("duration") >= 0)
    known, targets = _split_train_and_targets(
        songs, F.col("duration") > 0, hold_out, "duration"
    )
    priors = materialize(_with_smoothed_duration(targets, known))

    jitter_window = Window.partitionBy(*SONG_KEY).orderBy("spacing")
    jitter_window = jitter_window.rangeBetween(-_SPACING_JITTER, _SPACING_JITTER)
    support = F.sum("count").over(jitter_window)
    mean_interval = (
        F.sum(F.col("count") * F.col("spacing")).over(jitter_window) / support
    )
    estimates = (
        _count_play_intervals(listens)
        .join(priors, list(SONG_KEY))
        .withColumns({"length": mean_interval, "support": support})
        .withColumn(
            "score", F.col("support") - F.abs(F.log(F.col("length") / F.col("usual")))
        )
        .where(F.col("score") > 0.5)
        .groupBy(*SONG_KEY)
        .agg(F.max_by("length", F.struct("score", "length")).alias("length"))
    )
    return priors.join(estimates, list(SONG_KEY), "left").select(
        *SONG_KEY, "held_out", F.coalesce("length", "usual").alias("predicted_seconds")
    )


def _split_train_and_targets(
    songs: DataFrame, is_known: Column, hold_out: Column, label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split songs into a training set and prediction targets, the latter without ``label_col``."""
    songs = materialize(songs.withColumn("held_out", is_known & hold_out))
    is_training = is_known & ~F.col("held_out")
    return songs.where(is_training), songs.where(~is_training).drop(label_col)


def _main_genre_per_voter(songs: DataFrame, voter_col: str) -> DataFrame:
    """Return each voter's top genre and its share of their songs, discounted for small samples."""
    share = F.max("count") / (F.sum("count") + 1)
    counts = songs.groupBy(voter_col, "genre").count()
    return counts.groupBy(voter_col).agg(
        most_frequent("genre").alias("genre"), share.alias("vote")
    )


def _with_smoothed_duration(targets: DataFrame, known: DataFrame) -> DataFrame:
    """Add the artist's median duration, shrunk towards the genre's with a pseudo-count of one."""
    median = F.percentile_approx("duration", 0.5).cast("double")
    song_count = F.count("*")
    artists = known.groupBy("artist_key").agg(
        median.alias("of_artist"), song_count.alias("songs")
    )
    genres = known.groupBy("genre").agg(
        F.when(song_count >= 5, median).alias("of_genre")
    )
    genre_prior = F.coalesce(
        "of_genre", known.select(median).scalar(), F.lit(_DEFAULT_DURATION_SECONDS)
    )
    smoothed = (F.col("of_artist") * F.col("songs") + genre_prior) / (
        F.col("songs") + 1
    )
    return (
        skew_join(
            skew_join(targets, artists, "artist_key", "left"), genres, "genre", "left"
        )
        .withColumn("usual", F.coalesce(smoothed, genre_prior))
        .select(*SONG_KEY, "held_out", "usual")
    )


def _count_play_intervals(listens: DataFrame) -> DataFrame:
    """Count plays by song and by the interval in seconds to the user's next play."""
    order_by = ("start_song", *SONG_KEY)
    plays = with_song_key(filter_valid_plays(listens)).select("username", *order_by)
    interval = F.col("start_song") - F.col("previous_start_song")
    return (
        Timeline.of(plays, order_by, plan_slices(listens))
        .rows()
        .where(interval.between(_SHORTEST_SONG, _LONGEST_SONG))
        .groupBy("previous_artist_key", "previous_title_key", interval)
        .count()
        .toDF(*SONG_KEY, "spacing", "count")
    )
