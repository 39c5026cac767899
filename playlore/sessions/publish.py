"""Sessionize each user's full history and write the plays of sessions that meet a minimum size."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore.functions.days import utc_timestamp
from playlore.functions.songs import (
    PLAY_KEY,
    SONG_KEY,
    SPELLING_COLUMNS,
    filter_valid_plays,
    with_song_key,
)
from playlore.operators.joins import skew_join
from playlore.operators.timeline import Timeline, plan_slices
from playlore.sessions.cutting import (
    MIN_PLAYS,
    PLAY_ORDER,
    SESSION_KEY,
    GAP_TOLERANCE_SECONDS,
    end_song,
    build_play_timeline,
    with_gaps,
    with_sessions,
)
from playlore.storage.history import read_listens
from playlore.storage.parquet import create_zstd_writer
from playlore.storage.snapshots import require_snapshot

SESSION_PLAYS_SCHEMA = (
    "username string, session bigint, title string, artist string, start_song timestamp_ntz, "
    "end_song timestamp_ntz, duration bigint, start_after bigint"
)


def publish_sessions(
    spark: SparkSession,
    history: str,
    catalog: str,
    output: str,
    run_date: date,
    tolerance: int = GAP_TOLERANCE_SECONDS,
    min_plays: int = MIN_PLAYS,
    *,
    legacy: bool = False,
) -> None:
    """Overwrite only the Parquet partition ``output/listening_session/data=<run date>``."""
    listens = read_listens(spark, history)
    snapshot = require_snapshot(spark, catalog, run_date)
    plays = session_plays(listens, snapshot, tolerance, min_plays, legacy=legacy)
    create_zstd_writer(plays).mode("overwrite").parquet(_folder(output, run_date))


def read_sessions(spark: SparkSession, output: str, run_date: date) -> DataFrame:
    """Read the session plays published for a run date."""
    plays = spark.read.schema(SESSION_PLAYS_SCHEMA).parquet(_folder(output, run_date))
    return plays.withColumn("data", F.lit(run_date))


def sessions_table_path(output: str) -> str:
    """Return the root path of the sessions table, which is partitioned by run date."""
    return f"{output}/listening_session"


def session_plays(
    listens: DataFrame,
    snapshot: DataFrame,
    tolerance: int = GAP_TOLERANCE_SECONDS,
    min_plays: int = MIN_PLAYS,
    *,
    legacy: bool = False,
) -> DataFrame:
    """Return one row per play for sessions with at least ``min_plays`` plays.

    ``legacy`` reproduces previously published sessions; see :func:`_build_legacy_sessions`.
    """
    if legacy:
        plays = _build_legacy_sessions(listens, snapshot, tolerance)
    else:
        plays = with_sessions(build_play_timeline(listens, snapshot), tolerance)
    return (
        plays.with_run_size("plays", "session")
        .rows()
        .where(F.col("plays") >= min_plays)
        .withColumn("end_song", end_song())
        .select(
            *SESSION_KEY,
            "title",
            "artist",
            utc_timestamp("start_song").alias("start_song"),
            utc_timestamp("end_song").alias("end_song"),
            "duration",
            "start_after",
        )
    )


def _build_legacy_sessions(
    listens: DataFrame, snapshot: DataFrame, tolerance: int
) -> Timeline:
    """Build sessions that reproduce the known bugs of legacy runs.

    The join fans out each listen to one play per distinct catalogue row for its song. A user's
    first play has a null boundary flag, so numbering starts at 0 and that play is dropped unless
    another play starts in the same second.
    """
    songs = with_song_key(snapshot.where(F.col("duration") > 0))
    songs = songs.select(*SONG_KEY, *SPELLING_COLUMNS, "duration").distinct()
    plays = skew_join(
        with_song_key(filter_valid_plays(listens)).drop(*SPELLING_COLUMNS),
        songs,
        SONG_KEY,
    )
    sort_columns = (*PLAY_ORDER, "duration")
    timeline = Timeline.of(
        plays.select(*PLAY_KEY, "duration"), sort_columns, plan_slices(listens)
    )
    boundary_flag = (F.abs("start_after") > tolerance).cast("long")
    return (
        with_gaps(timeline)
        .with_running_totals(session=boundary_flag)
        .where(F.isnotnull("session"))
    )


def _folder(output: str, run_date: date) -> str:
    return f"{sessions_table_path(output)}/data={run_date}"
