"""Readers for the folder of exported tables used by each package's named queries.

Each table is a Parquet file or folder named ``<table>.parquet``. The dates below apply only to the
named queries; the underlying jobs take their dates as arguments.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playlore import schemas
from playlore.storage.history import read_listens
from playlore.storage.mark import parse_latest_watermark
from playlore.storage.snapshots import read_snapshot, read_snapshots

# Run date of the export's last completed load, which its reports are based on.
REPORT_DATE = date(2024, 1, 31)
# Run date of the load that the export's pages and song lookups were fetched for.
LOAD_DATE = date(2024, 2, 7)
# Seed user for friend graph crawls.
START_USER = "origin_kvale"


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def listens(
        self, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        return read_listens(self.spark, self.path("listens"), since, until)

    def tracks(self) -> DataFrame:
        """Read all catalogue snapshots."""
        return read_snapshots(self.spark, self.path("tracks"))

    def snapshot(self, day: date = REPORT_DATE) -> DataFrame:
        return read_snapshot(self.spark, self.path("tracks"), day)

    def pages(self) -> DataFrame:
        return self._read("history_pages", schemas.PAGES)

    def track_info(self) -> DataFrame:
        return self._read("track_info", schemas.TRACK_INFO)

    def friends(self) -> DataFrame:
        return self._read("friends", schemas.FRIENDS)

    def mark(self) -> date:
        state = self._read("ingestion_state", schemas.STATE)
        return parse_latest_watermark(line for (line,) in state.collect())

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
