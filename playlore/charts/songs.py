"""The chart job: daily, weekly, monthly and all-time rankings of the most played songs.

These charts count raw rows. Duplicates are included, spellings are not normalized, and a null
name counts as a separate spelling; only failure markers are filtered out.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlore.functions.days import started_between, utc_date
from playlore.functions.periods import (
    CHART_PERIODS,
    LEGACY_CHART_PERIODS,
    MONTHLY,
    Period,
    count_by_period,
)
from playlore.functions.songs import SPELLING_COLUMNS, is_failure_marker
from playlore.operators.joins import spread
from playlore.operators.ranking import top_n_per_group
from playlore.storage.delimited import read_delimited, write_delimited
from playlore.storage.history import read_listens
from playlore.storage.parquet import create_empty_dataframe
from playlore.storage.scratch import materialize_measured

CHART_SIZE = 20

_PERIOD_FOLDER = "most_listened_song"
_CSV_SCHEMA = "artist string, title string, count bigint"


def publish_charts(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    run_date: date,
    size: int = CHART_SIZE,
    *,
    legacy: bool = False,
) -> None:
    """Write one CSV file per period to ``output/most_listened_song=<period>/data=<run date>``."""
    charts = build_period_charts(
        read_listens(spark, history_path), run_date, size, legacy=legacy
    )
    _write(charts, output_path, [run_date])


def backfill_charts(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    start_date: date,
    end_date: date,
    size: int = CHART_SIZE,
) -> None:
    """Write charts for each run date from ``start_date`` to ``end_date`` inclusive, in one scan."""
    if start_date > end_date:
        raise ValueError(
            f"the first run date {start_date} lies after the last, {end_date}"
        )
    run_dates = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    listens = read_listens(spark, history_path, until=end_date)
    _write(
        build_historical_charts(listens, start_date, end_date, size),
        output_path,
        run_dates,
    )


def read_charts(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the published charts for all run dates; filter on ``data`` to prune partitions."""
    folders = [
        f"{output_path}/{_PERIOD_FOLDER}={period.name}" for period in CHART_PERIODS
    ]
    schema = f"{_CSV_SCHEMA}, {_PERIOD_FOLDER} string, data date"
    charts = read_delimited(spark, output_path, folders, schema)
    return charts.select(
        F.col(_PERIOD_FOLDER).alias("period"), *SPELLING_COLUMNS, "count", "data"
    )


def rank_songs(
    counts: DataFrame, group_keys: Sequence[str], size: int = CHART_SIZE
) -> DataFrame:
    """Return the top ``size`` songs by ``count`` per group, breaking ties by artist, then title."""
    return top_n_per_group(
        counts, group_keys, [F.desc("count"), *SPELLING_COLUMNS], size
    )


def build_period_charts(
    listens: DataFrame, run_date: date, size: int = CHART_SIZE, *, legacy: bool = False
) -> DataFrame:
    """Build the four charts for a run date.

    ``legacy`` reproduces previously published charts, which compared dates as strings and
    counted failure markers as a song.
    """
    if legacy:
        counts = count_by_period(
            listens, SPELLING_COLUMNS, run_date, LEGACY_CHART_PERIODS
        )
    else:
        counts = count_by_period(
            listens.where(~is_failure_marker()), SPELLING_COLUMNS, run_date
        )
    return rank_songs(counts, ["period"], size).withColumn("data", F.lit(run_date))


def build_historical_charts(
    listens: DataFrame, start_date: date, end_date: date, size: int = CHART_SIZE
) -> DataFrame:
    """Build the four charts for each run date in a range, using the plays before that date.

    A running total is computed per song and date, and a period's count is the difference of two
    totals. Each song's window partition has one row per date, regardless of its play count.
    """
    # Collapse dates that only affect the all-time charts into a single date.
    effective_date = F.greatest(
        F.date_add(utc_date(), 1), F.lit(MONTHLY.first_day(start_date))
    )
    song_window = Window.partitionBy(*SPELLING_COLUMNS).orderBy("data")
    fill_until = F.coalesce(
        F.date_sub(F.lead("data").over(song_window), 1), F.lit(end_date)
    )

    def count_plays(period: Period) -> Column:
        count = F.col("total")
        if period.days_back is not None:
            count -= F.lag("total", period.days_back, 0).over(song_window)
        return count.alias(period.name)

    daily_counts = (
        listens.where(~is_failure_marker() & started_between(None, end_date))
        .groupBy(*SPELLING_COLUMNS, effective_date.alias("data"))
        .count()
    )
    period_counts = (
        spread(daily_counts, *SPELLING_COLUMNS)
        .withColumns({"total": F.sum("count").over(song_window), "until": fill_until})
        .withColumn("data", F.explode(F.sequence("data", "until")))
        .select(*SPELLING_COLUMNS, "data", *map(count_plays, CHART_PERIODS))
        .where(F.col("data") >= start_date)
        .unpivot([*SPELLING_COLUMNS, "data"], None, "period", "count")
        .where(F.col("count") > 0)
    )
    return rank_songs(period_counts, ["data", "period"], size)


def _write(charts: DataFrame, output_path: str, run_dates: Sequence[date]) -> None:
    """Overwrite the partitions for ``run_dates``, each with one file sorted by chart position."""
    charts, nonempty_partitions = materialize_measured(
        charts, F.collect_set(F.concat_ws("/", "period", "data"))
    )
    sorted_charts = (
        charts.withColumnRenamed("period", _PERIOD_FOLDER)
        .transform(spread, _PERIOD_FOLDER, "data")
        .sortWithinPartitions(_PERIOD_FOLDER, "data", "position")
        .select(*SPELLING_COLUMNS, "count", _PERIOD_FOLDER, "data")
    )
    writer = sorted_charts.write.partitionBy(_PERIOD_FOLDER, "data")
    write_delimited(writer, output_path, only_written_partitions=True)

    empty_chart = create_empty_dataframe(charts.sparkSession, _CSV_SCHEMA)
    for period in CHART_PERIODS:
        for run_date in run_dates:
            if f"{period.name}/{run_date}" not in nonempty_partitions:
                folder = f"{output_path}/{_PERIOD_FOLDER}={period.name}/data={run_date}"
                write_delimited(empty_chart.write, folder)
