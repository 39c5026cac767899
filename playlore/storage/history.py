"""The listening history table, stored as Parquet partitioned by year, month and day of play."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore import schemas
from playlore.functions.days import (
    DATE_PARTITION_COLUMNS,
    SECONDS_PER_DAY,
    partition_date,
    day_number,
    has_valid_date,
    started_between,
    utc_date,
    with_date_partitions,
)
from playlore.functions.periods import day_condition
from playlore.functions.songs import PLAY_KEY
from playlore.operators.joins import skew_join
from playlore.storage import files
from playlore.storage.bulk import copy_partitions
from playlore.storage.parquet import append_partitions, read_if_present


def read_listens(
    spark: SparkSession, path: str, since: date | None = None, until: date | None = None
) -> DataFrame:
    """Read the reported plays from ``since`` (inclusive) to ``until`` (exclusive).

    ``path`` is either a history table, which allows partition pruning, or an unpartitioned export,
    where Parquet statistics are used to skip row groups outside the date range.
    """
    df = spark.read.schema(schemas.HISTORY).parquet(path)
    for comparison, day in ((">=", since), ("<", until)):
        if day is not None:
            df = df.where(F.isnull("year") | day_condition(comparison, day))
    return df.where(started_between(since, until)).select(*PLAY_KEY)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of the history table. The result is empty before the first load."""
    return read_if_present(spark, path, schemas.HISTORY)


def append_listens(
    listens: DataFrame, path: str, loaded_on: date | None = None
) -> None:
    """Append listens to the history table without deduplicating."""
    append_partitions(
        _to_history_schema(listens, loaded_on), path, DATE_PARTITION_COLUMNS
    )


def copy_listens(listens: DataFrame, path: str) -> None:
    """Bulk copy an exported table into the history table without deduplicating."""
    copy_partitions(
        _to_history_schema(listens, None), path, DATE_PARTITION_COLUMNS, ["username"]
    )


def append_missing(
    plays: DataFrame,
    path: str,
    loaded_on: date | None = None,
    archives: Sequence[str] = (),
) -> None:
    """Append the distinct plays that are not already in the history table or ``archives``.

    ``plays`` must all have a valid date and should be materialized, as they are scanned several
    times. Only matching days are read, and only rows of matching users are compared. The call is
    idempotent: a retry, even after a partial failure, appends only the plays still missing.
    """
    spark = plays.sparkSession
    days = get_distinct_play_days(plays)
    new_plays = plays.select(*PLAY_KEY).distinct()
    users = plays.select("username").distinct()
    for table in (path, *archives):
        if days and files.exists(spark, table):
            existing_df = skew_join(
                _read_days(spark, table, days), users, "username", "left_semi"
            )
            # An anti join cannot split a skewed right side, so deduplicate before the shuffle.
            new_plays = new_plays.join(
                existing_df.distinct(), list(PLAY_KEY), "left_anti"
            )
    append_listens(new_plays, path, loaded_on)


def get_distinct_play_days(plays: DataFrame) -> list[int]:
    """Collect the sorted, distinct epoch days of the plays. The date range bounds the result size.

    Days are returned as integers because a bad timestamp can exceed Python's maximum date.
    """
    days = plays.where(has_valid_date()).select(day_number()).distinct()
    return sorted(day for (day,) in days.collect())


def _to_history_schema(listens: DataFrame, loaded_on: date | None) -> DataFrame:
    load_date = F.lit(loaded_on).cast("date").alias("loaded_on")
    return with_date_partitions(
        listens.select(*PLAY_KEY, utc_date().alias("date"), load_date)
    )


def _read_days(spark: SparkSession, path: str, days: Sequence[int]) -> DataFrame:
    df = spark.read.schema(schemas.HISTORY).parquet(path)
    partition_filter = F.isnull("year") | F.unix_date(partition_date()).isin(*days)
    row_filter = (
        F.col("start_song") >= min(days) * SECONDS_PER_DAY
    ) & day_number().isin(*days)
    return df.where(partition_filter & row_filter).select(*PLAY_KEY)
