"""Bootstrap a warehouse from externally collected data."""

from pyspark.sql import SparkSession

from playlore import schemas
from playlore.sources.dataset import Dataset
from playlore.storage.history import copy_listens
from playlore.storage.mark import parse_latest_watermark, write_mark
from playlore.storage.parquet import require_empty_paths
from playlore.storage.snapshots import append_snapshots
from playlore.storage.warehouse import Warehouse

# Legacy installations partition by user, and use "startSong" and "date" in place of "start_song"
# and "snapshot_date".
_LEGACY_LISTENS_SCHEMA = f"artist string, title string, startSong bigint, username string, {schemas.CALENDAR}"
_LEGACY_TRACKS_SCHEMA = f"artist string, title string, genre string, duration bigint, date date, {schemas.CALENDAR}"


def import_history(spark: SparkSession, folder: str, root: str) -> Warehouse:
    """Import ``listens`` and the watermark from exported tables into a new warehouse."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse(root)
    require_empty_paths(spark, warehouse.history)
    copy_listens(dataset.listens(), warehouse.history)
    write_mark(spark, warehouse.mark, dataset.mark())
    return warehouse


def import_catalog(spark: SparkSession, folder: str, root: str) -> None:
    """Import ``tracks`` from exported tables into a warehouse that has no catalogue."""
    catalog = Warehouse(root).catalog
    require_empty_paths(spark, catalog)
    append_snapshots(Dataset(spark, folder).tracks(), catalog)


def import_legacy(
    spark: SparkSession, listens: str, tracks: str, state: str, root: str
) -> Warehouse:
    """Migrate a legacy installation's history, catalogue and state into a new warehouse."""
    warehouse = Warehouse(root)
    require_empty_paths(spark, warehouse.history, warehouse.catalog)
    watermark = parse_latest_watermark(
        line for (line,) in spark.read.text(state).distinct().toLocalIterator()
    )
    plays = spark.read.schema(_LEGACY_LISTENS_SCHEMA).parquet(listens)
    songs = spark.read.schema(_LEGACY_TRACKS_SCHEMA).parquet(tracks)
    copy_listens(plays.withColumnRenamed("startSong", "start_song"), warehouse.history)
    append_snapshots(
        songs.withColumnRenamed("date", "snapshot_date"), warehouse.catalog
    )
    write_mark(spark, warehouse.mark, watermark)
    return warehouse
