"""Per-user date ranges that still need ingesting, even if the watermark has passed them."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore.storage.versioned import VersionedTable

PENDING_WINDOWS_SCHEMA = "username string, since date, until date"


class PendingWindows:
    """Tracks one pending ``[since, until)`` window per user. Updates are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, PENDING_WINDOWS_SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def open(self, users: DataFrame, since: date, until: date) -> None:
        """Mark a date range as pending for ``users``, extending existing windows to cover it."""
        new_df = users.select(
            "username", F.lit(since).alias("since"), F.lit(until).alias("until")
        )
        bounds = F.min("since").alias("since"), F.max("until").alias("until")
        self._store(self.read().unionByName(new_df).groupBy("username").agg(*bounds))

    def close(self, users: DataFrame) -> None:
        """Remove the pending windows of ``users``. Call only after their plays are written."""
        self._store(self.read().join(users, "username", "left_anti"))

    def _store(self, windows: DataFrame) -> None:
        self._table.rewrite(uuid4().hex, windows)
