"""All-time play totals per song, updated incrementally to avoid full history scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore.charts.songs import CHART_SIZE
from playlore.functions.songs import SPELLING_COLUMNS, filter_valid_plays
from playlore.operators.ranking import top_n
from playlore.storage.versioned import VersionedTable

TOTALS_SCHEMA = (
    "artist string, title string, plays bigint, first_start bigint, last_start bigint"
)


class SongTotals:
    """A persisted table of play totals, with one row per (artist, title) spelling."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, TOTALS_SCHEMA)

    def merge(self, listens: DataFrame, batch_id: str) -> None:
        """Merge a batch of plays into the totals. Idempotent for a given ``batch_id``."""
        start = F.col("start_song")
        metrics = (
            F.lit(1).alias("plays"),
            start.alias("first_start"),
            start.alias("last_start"),
        )
        plays = filter_valid_plays(listens).select(*SPELLING_COLUMNS, *metrics)
        self._table.merge(batch_id, plays, _aggregate_totals)

    def read(self) -> DataFrame:
        return self._table.read()

    def chart(self, size: int = CHART_SIZE) -> DataFrame:
        """Return the all-time chart from the stored totals, which exclude songs with null names."""
        return top_n(self.read(), [F.desc("plays"), *SPELLING_COLUMNS], size)


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SPELLING_COLUMNS).agg(
        F.sum("plays").alias("plays"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
    )
