"""Per-user listening profiles and detection of implausibly high play rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlore.functions.days import SECONDS_PER_DAY, SECONDS_PER_HOUR, day_number
from playlore.functions.songs import SONG_KEY, filter_valid_plays, with_song_key
from playlore.operators.ranking import most_frequent
from playlore.operators.timeline import Timeline


def build_user_profiles(listens: DataFrame) -> DataFrame:
    """Build one row per user with counts, active days, longest streak, top artist and peak hour."""
    listening_stats = Timeline.of_plays(listens).summarise(
        lambda plays: _aggregate_listening_stats(plays).join(
            _compute_peak_hours(plays), "username"
        )
    )
    return listening_stats.join(_aggregate_activity_stats(listens), "username").select(
        "username",
        "plays",
        "artists",
        "songs",
        "first_day",
        "last_day",
        "active_days",
        "longest_streak",
        "top_artist",
        "peak_hour",
    )


def count_plays_by_artist(listens: DataFrame) -> DataFrame:
    """Return the ``count`` of distinct plays per user and ``artist_key``."""
    return Timeline.of_plays(listens).summarise(
        lambda plays: with_song_key(plays).groupBy("username", "artist_key").count()
    )


def play_bursts(
    listens: DataFrame, seconds: int = 60, max_plays: int = 10
) -> DataFrame:
    """Find user-days where a play's trailing window of ``seconds`` exceeds ``max_plays`` plays.

    Plays are pre-aggregated per second, so a user-day partition has at most one row per second.
    A day's last seconds are replicated into the next day to detect bursts that cross midnight.
    """
    start = F.col("start_song")
    affected_days = F.sequence(
        day_number(), F.floor((start + seconds - 1) / SECONDS_PER_DAY).cast("int")
    )
    rate_window = (
        Window.partitionBy("username", "day")
        .orderBy(start)
        .rangeBetween(1 - seconds, 0)
    )
    is_burst = F.col("rate") > max_plays

    def aggregate_by_day(plays: DataFrame) -> DataFrame:
        return (
            plays.groupBy("username", start)
            .count()
            .withColumn("day", F.explode(affected_days))
            .withColumn("rate", F.sum("count").over(rate_window))
            .where(F.col("day") == day_number())
            .groupBy("username", F.date_from_unix_date("day").alias("date"))
            .agg(
                F.sum("count").alias("plays"),
                F.sum(F.when(is_burst, F.col("count"))).alias("flagged"),
                F.max("rate").alias("max_rate"),
                F.min(F.when(is_burst, start)).alias("first_flagged"),
            )
        )

    return (
        Timeline.of_plays(listens)
        .summarise(aggregate_by_day)
        .where(F.col("max_rate") > max_plays)
    )


def _aggregate_listening_stats(plays: DataFrame) -> DataFrame:
    return (
        with_song_key(plays)
        .groupBy("username", *SONG_KEY)
        .count()
        .groupBy("username", "artist_key")
        .agg(F.sum("count").alias("count"), F.count("*").alias("songs"))
        .groupBy("username")
        .agg(
            F.sum("count").alias("plays"),
            F.count("*").alias("artists"),
            F.sum("songs").alias("songs"),
            most_frequent("artist_key").alias("top_artist"),
        )
    )


def _compute_peak_hours(plays: DataFrame) -> DataFrame:
    hour = (F.col("start_song") % SECONDS_PER_DAY / SECONDS_PER_HOUR).cast("int")
    hourly_counts = plays.groupBy("username", hour.alias("hour")).count()
    return hourly_counts.groupBy("username").agg(
        most_frequent("hour").alias("peak_hour")
    )


def _aggregate_activity_stats(listens: DataFrame) -> DataFrame:
    # Gaps and islands: day minus row number is constant within a run of consecutive days.
    streak_id = F.col("day") - F.row_number().over(
        Window.partitionBy("username").orderBy("day")
    )
    return (
        filter_valid_plays(listens)
        .select("username", day_number().alias("day"))
        .distinct()
        .withColumn("streak", streak_id)
        .groupBy("username", "streak")
        .agg(
            F.min("day").alias("first"),
            F.max("day").alias("last"),
            F.count("*").alias("days"),
        )
        .groupBy("username")
        .agg(
            F.date_from_unix_date(F.min("first")).alias("first_day"),
            F.date_from_unix_date(F.max("last")).alias("last_day"),
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )
