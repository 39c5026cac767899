"""Song and artist metrics based on play order: skip rates, transitions and co-occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.functions.songs import SPELLING_COLUMNS
from playlore.operators.cooccurrence import find_frequent_pairs
from playlore.operators.ranking import top_n, top_n_per_group
from playlore.sessions.cutting import (
    MIN_PLAYS,
    SESSION_KEY,
    GAP_TOLERANCE_SECONDS,
    is_session_start,
    build_play_timeline,
    compute_session_spans,
    timed_plays,
    with_sessions,
)
from playlore.storage.scratch import materialize


def compute_skip_rates(
    listens: DataFrame, snapshot: DataFrame, tolerance: int = GAP_TOLERANCE_SECONDS
) -> DataFrame:
    """Compute each song's skip rate and mean listening time before a skip.

    A play is skipped if the user's next play starts more than ``tolerance`` seconds before it ends.
    Only plays whose next play has a strictly later start time are counted.
    """
    listened_seconds = F.col("start_song") - F.col("previous_start_song")
    is_skipped = F.col("start_after") < -tolerance
    return (
        build_play_timeline(listens, snapshot)
        .rows()
        .where(listened_seconds > 0)
        .groupBy(*_previous_song_columns())
        .agg(
            F.count("*").alias("judged"),
            F.count_if(is_skipped).alias("skipped"),
            (F.count_if(is_skipped) / F.count("*")).alias("skip_rate"),
            F.avg(F.when(is_skipped, listened_seconds)).alias("mean_heard"),
        )
    )


def top_successors(
    listens: DataFrame,
    snapshot: DataFrame,
    size: int = 5,
    tolerance: int = GAP_TOLERANCE_SECONDS,
) -> DataFrame:
    """Return the songs most often played directly after each song within a session.

    Session numbers are not needed: two consecutive plays are in the same session if they start in
    the same second, or if no play in the later second starts a new session.
    """
    is_same_second = F.col("start_song") == F.col("previous_start_song")
    transition_counts = materialize(
        build_play_timeline(listens, snapshot)
        .with_second_aggregate("breaks", F.bool_or(is_session_start(tolerance)))
        .rows()
        .where(is_same_second | ~F.col("breaks"))
        .withColumnsRenamed({"artist": "next_artist", "title": "next_title"})
        .groupBy(*_previous_song_columns(), "next_artist", "next_title")
        .agg(F.count("*").alias("transitions"))
    )
    totals = transition_counts.groupBy(*SPELLING_COLUMNS).agg(
        F.sum("transitions").alias("total")
    )
    order = [F.desc("transitions"), "next_artist", "next_title"]
    return (
        top_n_per_group(transition_counts, SPELLING_COLUMNS, order, size)
        .join(totals, list(SPELLING_COLUMNS))
        .withColumn("probability", F.col("transitions") / F.col("total"))
        .select(
            *SPELLING_COLUMNS,
            "position",
            "next_artist",
            "next_title",
            "transitions",
            "probability",
        )
    )


def top_songs_in_longest_sessions(
    listens: DataFrame, snapshot: DataFrame, num_sessions: int = 50, size: int = 20
) -> DataFrame:
    """Return the most played songs in the ``num_sessions`` sessions with the most plays.

    Plays are matched to sessions by user and time range, which avoids sessionising them again.
    """
    longest = (
        compute_session_spans(listens, snapshot)
        .orderBy(F.desc("plays"), *SESSION_KEY)
        .limit(num_sessions)
    )
    longest = F.broadcast(materialize(longest))

    def filter_to_longest_sessions(plays: DataFrame) -> DataFrame:
        is_in_session = F.col("start_song").between(
            F.col("session_start"), F.col("last_start")
        )
        return plays.join(longest, "username").where(is_in_session)

    song_counts = (
        filter_to_longest_sessions(
            timed_plays(filter_to_longest_sessions(listens), snapshot)
        )
        .select(*SESSION_KEY, *SPELLING_COLUMNS, "start_song")
        .distinct()
        .groupBy(*SPELLING_COLUMNS)
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct(*SESSION_KEY).alias("sessions"),
        )
    )
    ranked = top_n(song_counts, [F.desc("plays"), *SPELLING_COLUMNS], size)
    return ranked.select("position", *SPELLING_COLUMNS, "plays", "sessions")


def mine_artist_association_rules(
    listens: DataFrame, snapshot: DataFrame, min_sessions: int = 5
) -> DataFrame:
    """Mine association rules between artists that co-occur in at least ``min_sessions`` sessions."""
    baskets = materialize(
        with_sessions(build_play_timeline(listens, snapshot))
        .with_run_size("plays", "session")
        .where(F.col("plays") >= MIN_PLAYS)
        .summarise(
            lambda plays: plays.select(
                *SESSION_KEY, F.lower("artist").alias("item")
            ).distinct()
        )
    )
    total_sessions = (
        baskets.select(*SESSION_KEY).distinct().select(F.count("*")).scalar()
    )
    confidence = F.col("shared") / F.col("item_baskets")
    return find_frequent_pairs(baskets, SESSION_KEY, min_sessions).select(
        F.col("item").alias("artist_key"),
        F.col("other").alias("other_key"),
        F.col("shared").alias("sessions"),
        confidence.alias("confidence"),
        (confidence / (F.col("other_baskets") / total_sessions)).alias("lift"),
    )


def _previous_song_columns() -> list[Column]:
    return [F.col(f"previous_{name}").alias(name) for name in SPELLING_COLUMNS]
