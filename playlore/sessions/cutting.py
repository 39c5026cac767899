"""Sessionization logic.

A user's plays are ordered by start time, title and artist. A play is a *session boundary* if it is
the first, or if it starts more than the tolerance before or after the previous play ends. Its
``session`` is the user's running count of boundaries up to and including its start second, so
plays in the same second always share a session and session numbers can have gaps. Spark's
``session_window`` is not a substitute: it never starts a new session on an overlap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.catalog.matching import join_catalog
from playlore.functions.songs import PLAY_KEY, SPELLING_COLUMNS, filter_valid_plays
from playlore.operators.timeline import Timeline, plan_slices

GAP_TOLERANCE_SECONDS = 10
MIN_PLAYS = 2

PLAY_ORDER = ("start_song", "title", "artist")
SESSION_KEY = ("username", "session")


def end_song() -> Column:
    return F.col("start_song") + F.col("duration")


def timed_plays(
    listens: DataFrame, snapshot: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return plays with a known duration, using the catalogue's spelling. Duplicates are kept."""
    matched = join_catalog(
        filter_valid_plays(listens),
        snapshot,
        *SPELLING_COLUMNS,
        "duration",
        *extra_columns
    )
    return matched.where(F.col("duration") > 0).select(
        *PLAY_KEY, "duration", *extra_columns
    )


def build_play_timeline(
    listens: DataFrame,
    snapshot: DataFrame,
    *extra_columns: str,
    tasks: int | None = None
) -> Timeline:
    """Return each user's deduplicated timed plays with gaps and catalogue ``extra_columns``."""
    plays = timed_plays(listens, snapshot, *extra_columns)
    return with_gaps(Timeline.of(plays, PLAY_ORDER, plan_slices(listens), tasks=tasks))


def with_gaps(plays: Timeline) -> Timeline:
    """Add ``start_after``: the seconds since the previous play's end, negative for an overlap."""
    previous_end = F.col("previous_start_song") + F.col("previous_duration")
    return plays.with_columns(start_after=F.col("start_song") - previous_end)


def is_session_start(tolerance: int) -> Column:
    """Return whether a play starts a new session, based on its ``start_after`` gap."""
    return F.coalesce(F.abs("start_after") > tolerance, F.lit(True))


def with_sessions(plays: Timeline, tolerance: int = GAP_TOLERANCE_SECONDS) -> Timeline:
    """Add a ``session`` number to plays that already have ``start_after``."""
    return plays.with_running_totals(session=is_session_start(tolerance).cast("long"))


def compute_session_spans(
    listens: DataFrame,
    snapshot: DataFrame,
    tolerance: int = GAP_TOLERANCE_SECONDS,
    min_plays: int = MIN_PLAYS,
) -> DataFrame:
    """Return each session's first start, last start and end (epoch seconds), and its play count."""
    spans = with_sessions(build_play_timeline(listens, snapshot), tolerance).summarise(
        lambda plays: plays.groupBy(*SESSION_KEY).agg(
            F.min("start_song").alias("session_start"),
            F.max("start_song").alias("last_start"),
            F.max(end_song()).alias("session_end"),
            F.count("*").alias("plays"),
        )
    )
    return spans.where(F.col("plays") >= min_plays)
