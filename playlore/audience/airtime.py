"""Listening time and concurrency, computed from play intervals.

Plays are split at day or hour boundaries and pre-aggregated per second. Each day or hour can then
be processed independently, and its window partition has at most one row per second.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlore.functions.days import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_date
from playlore.sessions.cutting import end_song, build_play_timeline, timed_plays


def compute_listening_time(listens: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compute ``seconds`` (overlaps counted once) and total ``play_seconds`` per user and day."""
    user_day_key = ["username", "span_start"]
    preceding_window = (
        Window.partitionBy(*user_day_key)
        .orderBy("on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_seconds = F.col("off") - F.greatest("on", F.max("off").over(preceding_window))

    def aggregate_by_day(plays: DataFrame) -> DataFrame:
        return (
            _split_plays_by_interval(plays, SECONDS_PER_DAY)
            .groupBy(*user_day_key, "on")
            .agg(
                F.max("off").alias("off"),
                F.sum(F.col("off") - F.col("on")).alias("played"),
            )
            .withColumn("added", F.greatest(added_seconds, F.lit(0)))
            .groupBy("username", utc_date("span_start").alias("date"))
            .agg(F.sum("added").alias("seconds"), F.sum("played").alias("play_seconds"))
        )

    return build_play_timeline(listens, snapshot).summarise(aggregate_by_day)


def compute_hourly_concurrency(listens: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compute each hour's plays started, peak concurrency and first second at that peak."""

    def build_delta(time_col: str, delta: int, is_start: Column) -> Column:
        return F.struct(
            F.col(time_col).alias("second"),
            F.lit(delta).alias("change"),
            is_start.alias("new"),
        )

    starts_in_hour = F.col("on") == F.col("start_song")
    deltas = F.array(
        build_delta("on", 1, starts_in_hour), build_delta("off", -1, F.lit(False))
    )
    hour_window = Window.partitionBy("hour_start").orderBy("second")
    return (
        _split_plays_by_interval(
            timed_plays(listens, snapshot).distinct(), SECONDS_PER_HOUR
        )
        .select(F.col("span_start").alias("hour_start"), F.inline(deltas))
        .groupBy("hour_start", "second")
        .agg(F.sum("change").alias("change"), F.count_if("new").alias("started"))
        .withColumn("running", F.sum("change").over(hour_window))
        .groupBy("hour_start")
        .agg(
            F.sum("started").alias("started"),
            F.max("running").alias("peak"),
            F.min_by("second", F.struct(-F.col("running"), "second")).alias("peak_at"),
        )
    )


def _split_plays_by_interval(plays: DataFrame, interval_seconds: int) -> DataFrame:
    """Return one row per play and interval it overlaps, clipped to the half-open ``[on, off)``."""
    start = F.col("start_song")
    interval_starts = F.sequence(
        start - start % interval_seconds, end_song() - 1, F.lit(interval_seconds)
    )
    return plays.withColumn("span_start", F.explode(interval_starts)).withColumns(
        {
            "on": F.greatest(start, "span_start"),
            "off": F.least(end_song(), F.col("span_start") + interval_seconds),
        }
    )
