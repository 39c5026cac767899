"""Per-genre song charts, genre rollups over time, and tag popularity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.catalog.matching import join_catalog
from playlore.charts.songs import CHART_SIZE, rank_songs
from playlore.functions.days import utc_date
from playlore.functions.periods import GENRE_PERIODS, count_by_period
from playlore.functions.songs import (
    SONG_KEY,
    SPELLING_COLUMNS,
    duration_or_zero,
    filter_valid_plays,
    with_song_key,
)
from playlore.genres.popular import POPULARITY_THRESHOLD
from playlore.operators.joins import skew_join, spread
from playlore.storage.scratch import materialize


def build_genre_charts(
    listens: DataFrame,
    snapshot: DataFrame,
    run_date: date,
    size: int = CHART_SIZE,
    threshold: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Rank the most played songs per popular genre for the daily and weekly periods."""
    chart_keys = ["period", "genre"]
    spelling_counts = count_by_period(
        filter_valid_plays(listens), SPELLING_COLUMNS, run_date, GENRE_PERIODS
    )
    song_counts = materialize(
        join_catalog(spelling_counts, snapshot, "genre", *SPELLING_COLUMNS)
        .groupBy(*chart_keys, *SPELLING_COLUMNS)
        .agg(F.sum("count").alias("count"))
    )
    genre_counts = song_counts.groupBy(*chart_keys).agg(
        F.sum("count").alias("genre_plays")
    )
    return (
        rank_songs(song_counts, chart_keys, size)
        .join(genre_counts.where(F.col("genre_plays") > threshold), chart_keys)
        .select(
            *chart_keys,
            "position",
            *SPELLING_COLUMNS,
            F.col("count").alias("plays"),
            "genre_plays",
        )
    )


def build_genre_rollup(listens: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Aggregate plays, listeners, seconds and play share per genre by day, month and all time.

    Rows with a null genre are period totals. Plays are pre-aggregated by user, day and genre, then
    repartitioned by user, so listeners are deduplicated at every level without an extra shuffle.
    """
    sum_exprs = (F.sum("plays").alias("plays"), F.sum("seconds").alias("seconds"))
    group_keys = ["level", "period_start", "genre"]
    period_starts = F.map_from_arrays(
        F.lit(["day", "month", "all"]),
        F.array("day", F.trunc("day", "month"), F.lit(None)),
    )
    rollup = materialize(
        join_catalog(filter_valid_plays(listens), snapshot, "genre", "duration")
        .groupBy("username", utc_date().alias("day"), "genre")
        .agg(F.count("*").alias("plays"), F.sum(duration_or_zero()).alias("seconds"))
        .transform(spread, "username")
        .select("*", F.explode(period_starts).alias("level", "period_start"))
        .withColumn("genre", F.explode(F.array("genre", F.lit(None))))
        .groupBy("username", *group_keys)
        .agg(*sum_exprs)
        .groupBy(*group_keys)
        .agg(*sum_exprs, F.count("*").alias("listeners"))
        .withColumn("period", F.concat_ws(" ", "level", "period_start"))
    )
    period_totals = rollup.where(F.isnull("genre")).select(
        "period", F.col("plays").alias("total")
    )
    return (
        skew_join(rollup, period_totals, "period")
        .withColumn("share", F.col("plays") / F.col("total"))
        .select(
            "level", "period_start", "genre", "plays", "listeners", "seconds", "share"
        )
    )


def compute_tag_popularity(listens: DataFrame, track_info: DataFrame) -> DataFrame:
    """Count plays, listeners and songs per lowercase tag, plus plays where it is the first tag."""
    lowercase_tags = F.transform("tags", lambda tag: F.lower(tag))
    song_tags = track_info.select(
        *SPELLING_COLUMNS,
        F.array_distinct(F.array_compact(lowercase_tags)).alias("tags"),
        F.get(lowercase_tags, 0).alias("first_tag"),
    ).distinct()

    def join_and_explode_tags(df: DataFrame) -> DataFrame:
        return skew_join(df, song_tags, SPELLING_COLUMNS).withColumn(
            "tag", F.explode("tags")
        )

    plays = filter_valid_plays(listens)
    plays_as_genre = F.when(
        F.col("tag") == F.col("first_tag"), F.col("count")
    ).otherwise(0)
    tag_counts = (
        join_and_explode_tags(with_song_key(plays.groupBy(*SPELLING_COLUMNS).count()))
        .groupBy("tag")
        .agg(
            F.sum("count").alias("plays"),
            F.count_distinct(*SONG_KEY).alias("songs"),
            F.sum(plays_as_genre).alias("plays_as_genre"),
        )
    )
    listener_counts = (
        join_and_explode_tags(plays)
        .groupBy("tag")
        .agg(F.count_distinct("username").alias("listeners"))
    )
    return tag_counts.join(listener_counts, "tag").select(
        "tag", "plays", "listeners", "songs", "plays_as_genre"
    )
