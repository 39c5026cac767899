"""A keyed table whose upserts write only the changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore.operators.joins import skew_join
from playlore.storage.versioned import VersionedTable

_VERSION_COLUMN = "table_version"


class ChangeLog:
    """A merge-on-read table that returns the latest row per key and is compacted periodically."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self._log = VersionedTable(spark, path, f"{schema}, {_VERSION_COLUMN} bigint")
        self._key = key

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the given distinct ``keys``."""
        df = self._log.read()
        if keys is not None:
            df = skew_join(df, keys.select(*self._key), self._key, "left_semi")
        return self._newest(df).drop(_VERSION_COLUMN)

    def has_applied(self, batch: str) -> bool:
        return self._log.has_applied(batch)

    def upsert(self, batch: str, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must have at most one row per key."""
        version = F.lit(self._log.version() + 1).cast("bigint")
        self._log.append(
            batch, df.withColumn(_VERSION_COLUMN, version), fold=self._newest
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct("*"), _VERSION_COLUMN).alias("row")
        return df.groupBy(*self._key).agg(latest_row).select("row.*")
