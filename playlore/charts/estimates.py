"""Approximate song statistics computed with fixed-size sketches."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.functions.periods import CHART_PERIODS, Period
from playlore.functions.songs import (
    SONG_KEY,
    SPELLING_COLUMNS,
    filter_valid_plays,
    with_song_key,
)

# 2^13 HyperLogLog registers give a standard error of about 1.1%; small sets are nearly exact.
_SKETCH_BITS = 13
# Task sketches are merged in this many groups first, so that no task has to merge all of them.
_MERGE_GROUPS = 256


def estimate_song_listeners(listens: DataFrame, run_date: date) -> DataFrame:
    """Return exact play counts and approximate distinct listeners per song and chart period.

    Tasks shuffle one sketch per song and period instead of one row per listener.
    """

    def aggregate_metrics(period: Period) -> Column:
        listener = F.when(period.covers(run_date), F.col("listener"))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(listener, _SKETCH_BITS))
        play_count = F.count(listener)
        return F.struct(
            play_count.alias("plays"), F.least(estimate, play_count).alias("listeners")
        )

    return (
        with_song_key(filter_valid_plays(listens))
        .withColumn("listener", F.xxhash64("username"))
        .groupBy(*SONG_KEY)
        .agg(
            *(aggregate_metrics(period).alias(period.name) for period in CHART_PERIODS)
        )
        .unpivot(list(SONG_KEY), None, "period", "measures")
        .select("period", *SONG_KEY, "measures.*")
        .where(F.col("plays") > 0)
    )


def find_heavy_hitter_songs(listens: DataFrame, share: float = 0.001) -> DataFrame:
    """Find spellings with at least ``share`` of all plays, using a frequent-items sketch.

    With ``m`` counters the error is at most ``3.5 / m`` of all plays, regardless of row order.
    The sketch is sized for an error of ``share / 4`` and the reporting threshold is
    ``0.75 * share``, so no heavy hitter is missed and no song below ``share / 2`` is reported.
    """
    num_counters = math.ceil(14 / share)
    max_results = math.ceil(2 / share)
    song_json = F.to_json(F.struct(*SPELLING_COLUMNS))
    sketches = (
        filter_valid_plays(listens)
        .select(
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
            song_json.alias("song"),
        )
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(song, {num_counters})").alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Spark cannot merge zero sketches, so a global aggregate would fail on empty input.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    frequent_items = F.expr(f"approx_top_k_estimate(sketch, {max_results})")
    return (
        merged.select(F.inline(frequent_items), "total")
        .where(F.col("count") >= F.col("total") * share * 0.75)
        .withColumn("song", F.from_json("item", "artist string, title string"))
        .select("song.*", F.col("count").alias("estimate"), "total")
    )
