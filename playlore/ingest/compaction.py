"""History compaction: remove failure markers and deduplicate plays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore import schemas
from playlore.functions.days import (
    DATE_PARTITION_COLUMNS,
    SECONDS_PER_HOUR,
    has_valid_date,
    utc_date,
    with_date_partitions,
)
from playlore.functions.songs import (
    SONG_KEY,
    SPELLING_COLUMNS,
    has_artist_and_title,
    is_failure_marker,
    with_song_key,
)
from playlore.operators.joins import estimate_task_count
from playlore.storage.parquet import append_partitions, require_empty_paths

COMPACTED_SCHEMA = f"copies bigint, {schemas.HISTORY}"

# Avoid setting this too low: above 200 tasks, Spark buffers each whole input split to shuffle it.
_ROWS_PER_SORT = 2_000_000


def compact_history(
    spark: SparkSession, source: str, target: str, rejects: str
) -> None:
    """Write deduplicated valid plays to ``target`` and invalid rows to ``rejects``.

    Both output paths must be new. The source is never modified, so an interrupted run loses no
    data. The target is a regular history table and can replace the source directly.
    """
    require_empty_paths(spark, target, rejects)
    history = spark.read.schema(schemas.HISTORY).parquet(source)
    is_valid_play = has_artist_and_title() & has_valid_date() & ~is_failure_marker()
    append_partitions(
        with_date_partitions(deduplicate_plays(history.where(is_valid_play))),
        target,
        DATE_PARTITION_COLUMNS,
    )
    append_partitions(history.where(~is_valid_play), rejects, by=())


def deduplicate_plays(history: DataFrame) -> DataFrame:
    """Deduplicate plays, ignoring artist and title case and keeping the spelling that sorts first.

    Repartitions first to bound partition size, since each task sorts all the rows it aggregates.
    """
    hour = F.floor(F.col("start_song") / SECONDS_PER_HOUR)
    return (
        with_song_key(
            history.repartition(
                estimate_task_count(history, _ROWS_PER_SORT), "username", hour
            )
        )
        .withColumn("hour", hour)
        .groupBy("username", "hour", "start_song", *SONG_KEY)
        .agg(
            F.min(F.struct(*SPELLING_COLUMNS)).alias("spelling"),
            F.min("loaded_on").alias("loaded_on"),
            F.count("*").alias("copies"),
        )
        .select(
            "username",
            "spelling.*",
            "start_song",
            utc_date().alias("date"),
            "loaded_on",
            "copies",
        )
    )


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Read a compacted history, including ``copies``, the number of source rows for each play."""
    return spark.read.schema(COMPACTED_SCHEMA).parquet(path)
