"""Data quality reports for fetches and the stored history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.functions.days import (
    DATE_PARTITION_COLUMNS,
    utc_date,
    with_date_partitions,
)
from playlore.functions.periods import MIN_PLAY_DATE, COMPARISONS, day_condition
from playlore.functions.songs import (
    PLAY_KEY,
    SPELLING_COLUMNS,
    has_artist_and_title,
    is_failure_marker,
)
from playlore.operators.joins import skew_join
from playlore.sources.pages import FETCH_KEY


def audit_fetches(pages: DataFrame) -> DataFrame:
    """Compare each fetch's successful pages with the expected count and flag users to refetch."""
    is_successful = F.isnull("failure")
    fetch_summaries = pages.groupBy(*FETCH_KEY).agg(
        F.max(F.when(is_successful, F.col("total_pages"))).alias("expected_pages"),
        F.bool_or(~is_successful).alias("failed"),
    )
    expected_pages = F.col("expected_pages")
    page_no = F.col("number")
    is_received = F.col("received")
    is_required = page_no.between(1, expected_pages)
    fetches = (
        skew_join(_get_page_numbers(pages), fetch_summaries, FETCH_KEY)
        .groupBy(*FETCH_KEY, "expected_pages", "failed")
        .agg(
            F.count_if(is_received).alias("received_pages"),
            (
                F.greatest(expected_pages, F.lit(0))
                - F.count_if(is_received & is_required)
            ).alias("missing_pages"),
            F.min(F.when(~is_received & is_required, page_no))
            .cast("int")
            .alias("first_missing"),
        )
        .withColumn(
            "status",
            F.when(F.col("failed"), "failed")
            .when(expected_pages.isNull() | (F.col("missing_pages") > 0), "incomplete")
            .otherwise("complete"),
        )
        .drop("failed")
    )
    refetch_flags = fetches.groupBy("username").agg(
        F.bool_and(F.col("status") != "complete").alias("refetch")
    )
    return skew_join(fetches, refetch_flags, "username").select(
        *fetches.columns, "refetch"
    )


def _get_page_numbers(pages: DataFrame) -> DataFrame:
    """Return received page numbers and possible gap starts (page 1 and each page's successor)."""
    page_no = F.col("page_no").cast("long")
    candidates = pages.withColumn(
        "number", F.explode(F.array(F.lit(1), page_no, page_no + 1))
    )
    is_received = F.isnull("failure") & (F.col("number") == page_no)
    return candidates.groupBy(*FETCH_KEY, "number").agg(
        F.bool_or(is_received).alias("received")
    )


def compute_daily_quality(listens: DataFrame) -> DataFrame:
    """Count failure markers, missing names, duplicate rows and conflicting plays per day.

    Rows with out-of-range timestamps are reported under a null date.
    """
    quality_checks = {
        "markers": is_failure_marker(),
        "null_songs": ~has_artist_and_title(),
        "blank_songs": (F.trim("artist") == "") | (F.trim("title") == ""),
    }
    copies = F.col("count")
    timestamp_stats = (
        listens.groupBy(*PLAY_KEY)
        .count()
        .groupBy("username", "start_song")
        .agg(
            F.sum(copies).alias("row_count"),
            F.count("*").alias("variants"),
            *(
                F.sum(F.when(condition, copies).otherwise(0)).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
    )
    return timestamp_stats.groupBy(utc_date().alias("date")).agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("username").alias("users"),
        *(F.sum(name).alias(name) for name in quality_checks),
        F.sum(F.col("row_count") - F.col("variants")).alias("repeats"),
        F.count_if(F.col("variants") > 1).alias("clashes"),
    )


def compute_daily_volume(history: DataFrame) -> DataFrame:
    """Count plays, distinct users and distinct song spellings per day."""
    return history.groupBy("date").agg(
        F.count("*").alias("plays"),
        F.count_distinct("username").alias("users"),
        F.count_distinct(*SPELLING_COLUMNS).alias("songs"),
    )


def compute_daily_growth(history: DataFrame) -> DataFrame:
    """Count each day's total rows, distinct rows and rows added by loads since the import."""
    # Repartition first: duplicates are rare, so map-side aggregation would only spill and widen rows.
    play_counts = (
        history.repartition("date", "username")
        .groupBy("date", *PLAY_KEY)
        .agg(F.count("*").alias("copies"), F.count("loaded_on").alias("added"))
    )
    return play_counts.groupBy("date").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.sum("added").alias("added"),
    )


def compute_load_deltas(history: DataFrame, run_date: date) -> DataFrame:
    """Return row counts with and without the ``run_date`` load for each day it added plays to."""
    is_new = F.col("loaded_on").eqNullSafe(run_date)
    daily_counts = history.groupBy("date").agg(
        F.count_if(~is_new).alias("rows_before"),
        F.count_if(is_new).alias("added"),
        F.count_distinct(F.when(is_new, F.col("username"))).alias("users"),
        F.count("*").alias("rows_after"),
    )
    return daily_counts.where(F.col("added") > 0)


def audit_period_filter(
    listens: DataFrame, comparison_date: date = MIN_PLAY_DATE
) -> DataFrame:
    """Return the days matched by each period filter operator, with their row counts."""
    daily_counts = with_date_partitions(
        listens.groupBy(utc_date().alias("date")).count()
    )
    operators = F.array(
        *(F.when(day_condition(name, comparison_date), name) for name in COMPARISONS)
    )
    return daily_counts.select(
        F.explode(F.array_compact(operators)).alias("operator"),
        *DATE_PARTITION_COLUMNS,
        "count",
    )
