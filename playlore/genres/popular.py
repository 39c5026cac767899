"""Genre job that publishes all plays in popular genres for the daily and weekly periods."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore.catalog.matching import join_catalog
from playlore.functions.periods import GENRE_PERIODS, WEEKLY, count_by_period
from playlore.functions.songs import (
    SONG_KEY,
    SPELLING_COLUMNS,
    filter_valid_plays,
    with_song_key,
)
from playlore.operators.joins import skew_join, spread
from playlore.operators.repetition import explode_into_blocks
from playlore.session import run_concurrently
from playlore.storage.delimited import read_delimited, write_delimited
from playlore.storage.history import read_listens
from playlore.storage.parquet import NULL_PARTITION, read_if_present
from playlore.storage.scratch import materialize
from playlore.storage.snapshots import require_snapshot

# A genre is popular in a period if its play count exceeds this threshold.
POPULARITY_THRESHOLD = 10

_PERIOD_FOLDER = "most_listened_song_genre"
_ROWS_PER_BLOCK = 10_000
_ROWS_PER_FILE = 1_000_000

_MAX_NAME_BYTES = 255
# Characters that Spark percent-encodes in partition folder names, taking three bytes each.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_HASHED_NAME_PREFIX = "~sha256-"


def publish_genre_listens(
    spark: SparkSession,
    history: str,
    catalog: str,
    output: str,
    run_date: date,
    threshold: int = POPULARITY_THRESHOLD,
    *,
    legacy: bool = False,
) -> None:
    """Write CSV to ``output/most_listened_song_genre=<period>/data=<run date>/genre=<genre>``.

    The run date's partitions are fully overwritten, so a rerun leaves no stale genres.
    A genre that is not a valid folder name uses its hash as the partition value, and the mapping
    to its full name is stored in ``output/genre_names/data=<run date>``.
    """
    listens = read_listens(spark, history, since=WEEKLY.first_day(run_date))
    snapshot = require_snapshot(spark, catalog, run_date)
    song_counts = count_popular_genre_plays(
        listens, snapshot, run_date, threshold, legacy=legacy
    )

    def write_period(period: str) -> None:
        plays = _explode_play_counts(song_counts.where(F.col("period") == period))
        write_delimited(
            plays.write.partitionBy("genre"), _folder(output, period, run_date)
        )

    def write_genre_names() -> None:
        genre_names = song_counts.where(_needs_hashed_name()).select(
            _genre_partition_value().alias("folder"), "genre"
        )
        if not genre_names.isEmpty():
            genre_names.distinct().write.mode("overwrite").parquet(
                _genre_names_path(output, run_date)
            )

    run_concurrently(
        spark,
        write_genre_names,
        *(partial(write_period, period.name) for period in GENRE_PERIODS),
    )


def read_genre_listens(spark: SparkSession, output: str, run_date: date) -> DataFrame:
    """Read the genre job's output for a run date, resolving hashed genre names."""
    folders = [_folder(output, period.name, run_date) for period in GENRE_PERIODS]
    schema = (
        f"title string, count bigint, {_PERIOD_FOLDER} string, data date, genre string"
    )
    plays = read_delimited(spark, output, folders, schema).withColumnRenamed(
        "genre", "folder"
    )
    genre_names = read_if_present(
        spark, _genre_names_path(output, run_date), "folder string, genre string"
    )
    return skew_join(plays, genre_names, "folder", "left").select(
        F.col(_PERIOD_FOLDER).alias("period"),
        # Empty partition values are read back as null. Genres are never null, so restore "".
        F.coalesce("genre", "folder", F.lit("")).alias("genre"),
        "title",
        "count",
        "data",
    )


def count_popular_genre_plays(
    listens: DataFrame,
    snapshot: DataFrame,
    run_date: date,
    threshold: int = POPULARITY_THRESHOLD,
    *,
    legacy: bool = False,
) -> DataFrame:
    """Count ``plays`` per period, popular genre and spelling, with the genre total as ``count``.

    In ``legacy`` mode each play counts once per matching catalogue row, to match previously
    published files. Plays are aggregated before the join, so popular songs do not cause skew.
    """
    spelling_counts = count_by_period(
        filter_valid_plays(listens), SPELLING_COLUMNS, run_date, GENRE_PERIODS
    )
    spelling_counts = spelling_counts.withColumnRenamed("count", "plays")
    if legacy:
        catalog_counts = with_song_key(snapshot).groupBy(*SONG_KEY, "genre").count()
        matched = skew_join(with_song_key(spelling_counts), catalog_counts, SONG_KEY)
        matched = matched.withColumn("plays", F.col("plays") * F.col("count"))
    else:
        matched = join_catalog(spelling_counts, snapshot, "genre")
    matched = materialize(matched.select("period", "genre", *SPELLING_COLUMNS, "plays"))

    genre_counts = matched.groupBy("period", "genre").agg(F.sum("plays").alias("count"))
    return skew_join(
        matched, genre_counts.where(F.col("count") > threshold), ["period", "genre"]
    )


def _explode_play_counts(song_counts: DataFrame) -> DataFrame:
    """Explode counts into one row per play, repartitioned so only large genres span many files."""
    file_number = F.pmod(
        F.xxhash64(*SPELLING_COLUMNS, "first"), F.ceil(F.col("count") / _ROWS_PER_FILE)
    )
    return (
        spread(
            explode_into_blocks(song_counts, "plays", _ROWS_PER_BLOCK),
            "genre",
            file_number,
        )
        .withColumn("genre", _genre_partition_value())
        .withColumn("play", F.explode(F.sequence("first", "last")))
        .select("genre", "title", "count")
    )


def _needs_hashed_name() -> Column:
    genre = F.col("genre")
    name_bytes = (
        len("genre=")
        + F.octet_length(genre)
        + 2 * F.regexp_count(genre, F.lit(_ESCAPED_CHARS_PATTERN))
    )
    is_reserved = (genre == NULL_PARTITION) | genre.startswith(_HASHED_NAME_PREFIX)
    return (name_bytes > _MAX_NAME_BYTES) | genre.contains("\0") | is_reserved


def _genre_partition_value() -> Column:
    hashed_name = F.concat(F.lit(_HASHED_NAME_PREFIX), F.sha2("genre", 256))
    return F.when(_needs_hashed_name(), hashed_name).otherwise(F.col("genre"))


def _genre_names_path(output: str, run_date: date) -> str:
    return f"{output}/genre_names/data={run_date}"


def _folder(output: str, period: str, run_date: date) -> str:
    return f"{output}/{_PERIOD_FOLDER}={period}/data={run_date}"
