"""Reports that join the friend graph with the plays."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.audience.profiles import count_plays_by_artist
from playlore.charts.songs import CHART_SIZE
from playlore.functions.days import SECONDS_PER_DAY, started_between
from playlore.functions.songs import SONG_KEY, filter_valid_plays, with_song_key
from playlore.graph.edges import build_directed_edges, build_undirected_edges
from playlore.operators.joins import skew_join, spread
from playlore.operators.overlap import USER_PAIR_KEY, shared_items, with_both_users
from playlore.operators.ranking import top_n_per_group
from playlore.storage.scratch import materialize


def build_friends_charts(
    friends: DataFrame, listens: DataFrame, since: date, size: int = CHART_SIZE
) -> DataFrame:
    """Rank songs for each user by the number of friends who played them on or after ``since``.

    A song needs at least two friends to qualify, so the friend with the most songs is excluded from
    candidate generation and only checked against the other friends' candidates. This avoids fanning
    out a high-volume account's songs to its followers.
    """
    plays = with_song_key(filter_valid_plays(listens))
    recent_plays = plays.where(started_between(since, None))
    recent_plays = materialize(
        recent_plays.select(F.col("username").alias("dst"), *SONG_KEY).distinct()
    )

    active_friends = skew_join(
        build_directed_edges(friends), recent_plays.groupBy("dst").count(), "dst"
    )
    most_active = active_friends.groupBy("src").agg(
        F.max(F.struct("count", "dst"))["dst"].alias("busiest")
    )
    other_friends = skew_join(active_friends, most_active, "src").where(
        F.col("dst") != F.col("busiest")
    )
    candidates = (
        skew_join(spread(other_friends, "src", "dst"), recent_plays, "dst")
        .groupBy("src", F.col("busiest").alias("dst"), *SONG_KEY)
        .count()
    )
    friend_counts = (
        skew_join(
            candidates,
            recent_plays.withColumn("also", F.lit(1)),
            ["dst", *SONG_KEY],
            "left",
        )
        .withColumn("friend_count", F.col("count") + F.zeroifnull("also"))
        .where(F.col("friend_count") >= 2)
        .withColumnRenamed("src", "username")
    )

    heard_songs = plays.select(
        "username", *SONG_KEY, F.lit(True).alias("heard")
    ).distinct()
    return (
        top_n_per_group(
            friend_counts, ["username"], [F.desc("friend_count"), *SONG_KEY], size
        )
        .join(heard_songs, ["username", *SONG_KEY], "left")
        .withColumn("heard", F.isnotnull("heard"))
        .select("username", "position", *SONG_KEY, "friend_count", "heard")
    )


def compute_taste_similarity(friends: DataFrame, listens: DataFrame) -> DataFrame:
    """Compute Jaccard and cosine similarity over artists for each pair of friends who both have plays."""
    play_count = F.col("count").cast("double").alias("plays")
    artist_plays = materialize(
        count_plays_by_artist(listens).select("username", "artist_key", play_count)
    )
    user_stats = artist_plays.groupBy("username").agg(
        F.count("*").alias("artists"), F.sqrt(F.sum(F.col("plays") ** 2)).alias("norm")
    )
    edges = build_undirected_edges(friends)
    overlaps = (
        shared_items(edges, artist_plays, ["artist_key"])
        .groupBy(*USER_PAIR_KEY)
        .agg(
            F.count("*").alias("shared_artists"),
            F.sum(F.col("plays_a") * F.col("plays_b")).alias("product"),
        )
    )
    shared_count = F.col("shared_artists")
    return (
        with_both_users(edges, user_stats)
        .join(overlaps, list(USER_PAIR_KEY), "left")
        .fillna(0)
        .select(
            *USER_PAIR_KEY,
            shared_count,
            (
                shared_count / (F.col("artists_a") + F.col("artists_b") - shared_count)
            ).alias("jaccard"),
            (F.col("product") / (F.col("norm_a") * F.col("norm_b"))).alias("cosine"),
        )
    )


def artist_spread(
    friends: DataFrame, listens: DataFrame, window_seconds: int = 7 * SECONDS_PER_DAY
) -> DataFrame:
    """Compute the share of each artist's listeners who adopted it within ``window_seconds`` after a friend.

    A user adopts an artist when they first play it.
    """
    adoptions = materialize(
        filter_valid_plays(listens)
        .groupBy("username", F.lower("artist").alias("artist_key"))
        .agg(F.min("start_song").alias("adopted"))
    )
    follower_counts = (
        shared_items(
            build_directed_edges(friends).toDF(*USER_PAIR_KEY),
            adoptions,
            ["artist_key"],
        )
        .where((F.col("adopted_a") - F.col("adopted_b")).between(1, window_seconds))
        .groupBy("artist_key")
        .agg(F.count_distinct("user_a").alias("followers"))
    )
    return (
        adoptions.groupBy("artist_key")
        .agg(F.count("*").alias("adopters"))
        .join(follower_counts, "artist_key", "left")
        .fillna(0)
        .withColumn("rate", F.col("followers") / F.col("adopters"))
    )
