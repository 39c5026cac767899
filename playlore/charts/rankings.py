"""Additional charts: by artist, listener count, user, week and listener growth."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlore.charts.songs import CHART_SIZE, rank_songs
from playlore.functions.days import started_between, week_start
from playlore.functions.periods import CHART_PERIODS, count_by_period
from playlore.functions.songs import (
    SONG_KEY,
    SPELLING_COLUMNS,
    filter_valid_plays,
    with_song_key,
)
from playlore.operators.joins import skew_join
from playlore.operators.ranking import top_n, top_n_per_group
from playlore.storage.scratch import materialize

# Number of songs per chart position used to compute the pruning threshold.
_LEADERS_PER_PLACE = 3


def build_artist_charts(
    listens: DataFrame, run_date: date, size: int = CHART_SIZE
) -> DataFrame:
    """Return the most played artists per period, with listener count, song count and play share.

    Counting distinct listeners is expensive, so it is done only for the top artists.
    """
    group_keys = ["period", "artist_key"]
    plays = filter_valid_plays(listens)
    artist_counts = (
        with_song_key(count_by_period(plays, SPELLING_COLUMNS, run_date))
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("plays"), F.count_distinct("title_key").alias("songs")
        )
    )
    top_artists = materialize(
        top_n_per_group(
            artist_counts, ["period"], [F.desc("plays"), "artist_key"], size
        )
    )
    top_artist_plays = with_song_key(plays).join(
        F.broadcast(top_artists), "artist_key", "left_semi"
    )
    user_plays = count_by_period(top_artist_plays, ["artist_key", "username"], run_date)
    return (
        top_artists.join(
            user_plays.groupBy(*group_keys).agg(F.count("*").alias("listeners")),
            group_keys,
        )
        .join(count_by_period(plays, [], run_date), "period")
        .withColumn("share", F.col("plays") / F.col("count"))
        .select(
            "period", "position", "artist_key", "plays", "listeners", "songs", "share"
        )
    )


def build_canonical_charts(
    listens: DataFrame, track_info: DataFrame, run_date: date, size: int = CHART_SIZE
) -> DataFrame:
    """Return the top songs by distinct listeners per period, grouped by canonical name.

    These charts are robust to misspellings and to a single account playing a song on repeat.

    Counting distinct listeners is expensive, but a song's row count is an upper bound on the
    result. The songs with the most rows set a listener threshold, and songs with too few rows to
    reach it are pruned before the final count.
    """
    name_lookup = track_info.select(
        *SPELLING_COLUMNS, "canonical_artist", "canonical_title"
    ).distinct()
    canonical_key = {
        "artist_key": F.lower(F.coalesce("canonical_artist", "artist")),
        "title_key": F.lower(F.coalesce("canonical_title", "title")),
    }
    group_keys = ["period", *SONG_KEY]
    valid_plays = filter_valid_plays(listens)
    spellings = materialize(
        skew_join(
            count_by_period(valid_plays, SPELLING_COLUMNS, run_date),
            name_lookup,
            SPELLING_COLUMNS,
            "left",
        )
        .withColumns(canonical_key)
        .select(*group_keys, *SPELLING_COLUMNS, "count")
    )
    songs = materialize(
        spellings.groupBy(*group_keys).agg(
            F.count("*").alias("spellings"), F.sum("count").alias("rows")
        )
    )
    in_selected_period = F.greatest(
        *(
            F.array_contains("periods", period.name) & period.covers(run_date)
            for period in CHART_PERIODS
        )
    )

    def with_listener_stats(selected_songs: DataFrame) -> DataFrame:
        spelling_lookup = materialize(
            skew_join(spellings, selected_songs, group_keys, "left_semi")
            .groupBy(*SPELLING_COLUMNS, *SONG_KEY)
            .agg(F.collect_set("period").alias("periods"))
        )
        plays = skew_join(
            valid_plays, spelling_lookup, SPELLING_COLUMNS, where=in_selected_period
        )
        plays = plays.select(*SONG_KEY, "username", "start_song").distinct()
        return (
            count_by_period(plays, [*SONG_KEY, "username"], run_date)
            .groupBy(*group_keys)
            .agg(F.count("*").alias("listeners"), F.sum("count").alias("plays"))
            .join(selected_songs, group_keys)
        )

    chart_order = [F.desc("listeners"), F.desc("plays"), *SONG_KEY]
    row_count_order = [F.desc("rows"), *SONG_KEY]
    seed_songs = materialize(
        top_n_per_group(songs, ["period"], row_count_order, _LEADERS_PER_PLACE * size)
    )
    provisional_charts = top_n_per_group(
        with_listener_stats(seed_songs), ["period"], chart_order, size
    )
    thresholds = provisional_charts.groupBy("period").agg(
        F.min("listeners").alias("bar")
    )
    candidates = songs.join(F.broadcast(thresholds), "period").where(
        F.col("rows") >= F.col("bar")
    )
    top_songs = top_n_per_group(
        with_listener_stats(materialize(candidates)), ["period"], chart_order, size
    )
    return top_songs.select(
        "period", "position", *SONG_KEY, "listeners", "plays", "spellings"
    )


def build_user_charts(
    listens: DataFrame, run_date: date, size: int = CHART_SIZE
) -> DataFrame:
    """Return the most played songs per user and period."""
    group_keys = ["username", "period"]
    counts = count_by_period(
        filter_valid_plays(listens), ["username", *SPELLING_COLUMNS], run_date
    )
    ranked = rank_songs(counts, group_keys, size)
    return ranked.select(
        *group_keys, "position", *SPELLING_COLUMNS, F.col("count").alias("plays")
    )


def compute_weekly_movers(listens: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return each calendar week's chart, with each song's movement, peak and weeks on the chart."""
    counts = (
        filter_valid_plays(listens)
        .groupBy(week_start().alias("week_start"), *SPELLING_COLUMNS)
        .count()
    )
    song_window = Window.partitionBy(*SPELLING_COLUMNS).orderBy("week_start")
    charted_last_week = F.lag("week_start").over(song_window) == F.date_sub(
        "week_start", 7
    )
    position = F.col("position")
    previous_position = F.col("previous_position")
    movement = (
        F.when(F.col("weeks_on_chart") == 1, "new")
        .when(previous_position.isNull(), "re-entry")
        .when(position < previous_position, "up")
        .when(position > previous_position, "down")
        .otherwise("same")
    )
    return (
        rank_songs(counts, ["week_start"], size)
        .select(
            "week_start",
            "position",
            *SPELLING_COLUMNS,
            F.col("count").alias("plays"),
            F.when(charted_last_week, F.lag(position).over(song_window)).alias(
                "previous_position"
            ),
            F.min(position).over(song_window).alias("peak"),
            F.row_number().over(song_window).alias("weeks_on_chart"),
        )
        .withColumn("movement", movement)
    )


def find_trending_songs(
    listens: DataFrame, run_date: date, size: int = CHART_SIZE, smoothing: int = 10
) -> DataFrame:
    """Return the songs with the highest week-over-week growth in distinct listeners.

    ``smoothing`` is added to both weeks' counts so that small changes (e.g. 1 to 3) do not trend.
    """
    in_last_week = started_between(run_date - timedelta(7), None)
    listeners = (
        with_song_key(filter_valid_plays(listens))
        .where(started_between(run_date - timedelta(14), run_date))
        .select(*SONG_KEY, "username", in_last_week.alias("is_recent"))
        .distinct()
    )
    recent_count = F.col("recent")
    earlier_count = F.col("earlier")
    growing_songs = (
        listeners.groupBy(*SONG_KEY)
        .agg(
            F.count_if("is_recent").alias("recent"),
            F.count_if(~F.col("is_recent")).alias("earlier"),
        )
        .where(recent_count > earlier_count)
        .withColumn("growth", (recent_count + smoothing) / (earlier_count + smoothing))
    )
    ranked = top_n(growing_songs, [F.desc("growth"), F.desc("recent"), *SONG_KEY], size)
    return ranked.select("position", *SONG_KEY, "recent", "earlier", "growth")
