"""The song catalog: one full snapshot per load, as Parquet partitioned by year, month and day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore import schemas
from playlore.functions.days import DATE_PARTITION_COLUMNS, with_date_partitions
from playlore.functions.periods import day_condition
from playlore.storage import files
from playlore.storage.parquet import append_partitions


class MissingSnapshotError(FileNotFoundError):
    """Raised when a required snapshot is missing or incomplete."""


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read all snapshots from a catalog table or an unpartitioned export."""
    return spark.read.schema(schemas.CATALOG).parquet(path)


def read_snapshot(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Read the snapshot for ``day``. The result is empty if there is none."""
    partition_filter = F.isnull("year") | day_condition("=", day)
    df = read_snapshots(spark, path).where(
        partition_filter & (F.col("snapshot_date") == day)
    )
    return df.drop(*DATE_PARTITION_COLUMNS)


def require_snapshot(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Like :func:`read_snapshot`, but raise if the snapshot is missing or incomplete.

    Otherwise a job would match few or no plays and overwrite valid output with partial results.
    Unpartitioned exports have no per-snapshot success markers, so they are not checked.
    """
    names = files.children(spark, path)
    is_export = names and not any(name.startswith("year=") for name in names)
    if not is_export and not has_snapshot(spark, path, day):
        raise MissingSnapshotError(
            f"{path} has no snapshot of {day}; run that day's load first"
        )
    return read_snapshot(spark, path, day)


def append_snapshots(tracks: DataFrame, path: str) -> None:
    """Append full snapshots by ``snapshot_date``. The dates must not already be in the catalog."""
    append_partitions(
        with_date_partitions(tracks, "snapshot_date"), path, DATE_PARTITION_COLUMNS
    )
    for day in list_snapshot_dates(tracks):
        files.write_text(tracks.sparkSession, f"{_folder(path, day)}/_SUCCESS", "")


def write_snapshot(songs: DataFrame, path: str, day: date) -> None:
    """Write ``songs`` as the snapshot for ``day``, overwriting any existing one."""
    snapshot = songs.withColumn("snapshot_date", F.lit(day))
    snapshot.write.mode("overwrite").parquet(_folder(path, day))


def has_snapshot(spark: SparkSession, path: str, day: date) -> bool:
    """Return whether a complete snapshot exists for ``day``."""
    return files.exists(spark, f"{_folder(path, day)}/_SUCCESS")


def list_snapshot_dates(tracks: DataFrame) -> list[date]:
    """Return the snapshot dates in ascending order. There is at most one snapshot per day."""
    return sorted(day for (day,) in tracks.select("snapshot_date").distinct().collect())


def _folder(path: str, day: date) -> str:
    return f"{path}/year={day.year}/month={day.month}/day={day.day}"
