"""Session statistics: summaries, length percentiles and sensitivity to sessionisation settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlore.functions.days import week_start
from playlore.functions.songs import SPELLING_COLUMNS
from playlore.operators.joins import estimate_task_count
from playlore.operators.timeline import Timeline
from playlore.sessions.cutting import (
    MIN_PLAYS,
    SESSION_KEY,
    GAP_TOLERANCE_SECONDS,
    end_song,
    is_session_start,
    build_play_timeline,
    compute_session_spans,
    with_sessions,
)


def summarise_sessions(
    listens: DataFrame,
    snapshot: DataFrame,
    tolerance: int = GAP_TOLERANCE_SECONDS,
    min_plays: int = MIN_PLAYS,
) -> DataFrame:
    """Return one row per session with its time span, play, song and artist counts, and top genre."""
    # The aggregation holds several entries per play, so size the tasks by the number of plays.
    timeline = build_play_timeline(
        listens, snapshot, "genre", tasks=estimate_task_count(listens)
    )
    plays = with_sessions(timeline, tolerance)
    return plays.summarise(_aggregate_session_stats).where(F.col("plays") >= min_plays)


def _aggregate_session_stats(plays: DataFrame) -> DataFrame:
    """Aggregate songs by genre and by artist, then roll both up to one row per session.

    Unlike several distinct counts in one aggregate, this avoids reshuffling a user's rows.
    """
    bounds = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    )
    dimensions = F.array(
        F.struct(F.lit(True).alias("is_genre"), F.col("genre").alias("name")),
        F.struct(F.lit(False).alias("is_genre"), F.lower("artist").alias("name")),
    )

    def when_genre(value: Column) -> Column:
        return F.when(F.col("is_genre"), value)

    return (
        plays.withColumns(
            {"session_start": F.col("start_song"), "session_end": end_song()}
        )
        .groupBy(*SESSION_KEY, *SPELLING_COLUMNS, "genre")
        .agg(*bounds, F.count("*").alias("count"))
        .select("*", F.inline(dimensions))
        .groupBy(*SESSION_KEY, "is_genre", "name")
        .agg(*bounds, F.sum("count").alias("count"), F.count("*").alias("songs"))
        .groupBy(*SESSION_KEY)
        .agg(
            *bounds,
            F.sum(when_genre(F.col("count"))).alias("plays"),
            F.sum(when_genre(F.col("songs"))).alias("songs"),
            F.count_if(~F.col("is_genre")).alias("artists"),
            F.min(when_genre(F.struct(-F.col("count"), "name")))["name"].alias(
                "top_genre"
            ),
        )
    )


def sweep_tolerances(
    listens: DataFrame,
    snapshot: DataFrame,
    tolerances: Sequence[int] = (0, 10, 60, 1_800, 7_200),
    min_plays: int = MIN_PLAYS,
) -> DataFrame:
    """Compute session counts and sizes for each gap tolerance, sorting the plays only once."""
    start_flags = {
        f"session_{value}": is_session_start(value).cast("long") for value in tolerances
    }
    session_by_tolerance = F.map_from_arrays(
        F.lit(list(tolerances)), F.array(*start_flags)
    )
    play_count = F.col("count")
    has_min_plays = F.col("count") >= min_plays

    def aggregate_per_user(plays: DataFrame) -> DataFrame:
        return (
            plays.select(
                "username",
                F.explode(session_by_tolerance).alias("tolerance", "session"),
            )
            .groupBy("tolerance", *SESSION_KEY)
            .count()
            .groupBy("tolerance", "username")
            .agg(
                F.count_if(has_min_plays).alias("sessions"),
                F.sum(F.when(has_min_plays, play_count)).alias("plays"),
                F.max(F.when(has_min_plays, play_count)).alias("max_plays"),
                F.sum(F.when(~has_min_plays, play_count)).alias("lone_plays"),
            )
        )

    totals = (
        build_play_timeline(listens, snapshot)
        .with_running_totals(**start_flags)
        .summarise(aggregate_per_user)
        .groupBy("tolerance")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.count("plays").alias("users"),
            F.sum("plays").alias("plays"),
            F.max("max_plays").alias("max_plays"),
            F.sum("lone_plays").alias("lone_plays"),
        )
    )
    all_tolerances = listens.sparkSession.tvf.explode(F.lit(list(tolerances))).toDF(
        "tolerance"
    )
    return all_tolerances.join(F.broadcast(totals), "tolerance", "left").fillna(0)


def weekly_length_quantiles(
    listens: DataFrame,
    snapshot: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate weekly session length percentiles, with a rank error of ``1 / accuracy``."""
    length = F.col("session_end") - F.col("session_start")
    quantiles = F.percentile_approx(
        length, [value / 100 for value in percentiles], accuracy
    )
    length_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "lengths")
    return (
        compute_session_spans(listens, snapshot)
        .groupBy(week_start("session_start").alias("week_start"))
        .agg(F.count("*").alias("sessions"), quantiles.alias("lengths"))
        .select("*", F.explode(length_by_percentile).alias("percentile", "seconds"))
        .select("week_start", "percentile", "sessions", "seconds")
    )


def sessionise_by_idle_gap(listens: DataFrame, idle_seconds: int = 1_800) -> DataFrame:
    """Split plays into sessions wherever the gap between start times exceeds ``idle_seconds``.

    Song durations are not needed. Plays are pre-aggregated into time buckets too short to contain
    such a gap, so a user's window holds one row per bucket regardless of their play volume.
    """
    user_window = Window.partitionBy("username").orderBy("slot")
    idle_gap = F.col("first_start") - F.lag("last_start").over(user_window)

    def aggregate_visits(plays: DataFrame) -> DataFrame:
        time_bucket = F.floor(F.col("start_song") / (idle_seconds + 1))
        return (
            plays.groupBy("username", time_bucket.alias("slot"))
            .agg(
                F.min("start_song").alias("first_start"),
                F.max("start_song").alias("last_start"),
                F.count("*").alias("plays"),
            )
            .withColumn("opens_visit", F.coalesce(idle_gap > idle_seconds, F.lit(True)))
            .withColumn("visit", F.count_if("opens_visit").over(user_window))
            .groupBy("username", "visit")
            .agg(
                F.min("first_start").alias("first_start"),
                F.max("last_start").alias("last_start"),
                F.sum("plays").alias("plays"),
            )
        )

    return Timeline.of_plays(listens).summarise(aggregate_visits)
