"""Versioned Parquet tables with exactly-once batch updates.

A batch writes the affected partitions to a new directory, then commits a small manifest listing
the directories of every partition. Readers use the latest manifest, so a failure at any point
leaves the previous version readable, and unaffected partitions are never rewritten.
Concurrent writers are not supported. Finding the latest manifest or checking whether a batch was
applied takes a few lookups regardless of the number of versions.
"""

import json
import re
from collections.abc import Callable, Iterable
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlore.operators.joins import skew_join
from playlore.storage import files
from playlore.storage.parquet import (
    create_zstd_writer,
    create_empty_dataframe,
    create_partitioned_writer,
)
from playlore.storage.scratch import temporary

# Appends compact a partition once it spans this many directories.
MAX_FOLDERS = 32

_VERSION_DIGITS = 12
_PARTITION_COLUMN = "part"
_SINGLE_PARTITION = "all"
_BATCH_NAME_PATTERN = re.compile(r"[\w.-]+")

# Partition value -> names of the directories that contain its rows.
Manifest = dict[str, list[str]]


def partition_by_week(date_col: Column | str = "date") -> Column:
    """Return a weekly partition expression: the epoch day of the week's Monday.

    Late-arriving plays make nearly every batch affect the last two weeks anyway, so daily
    partitions would save little rewriting and produce seven times as many files.
    """
    return F.unix_date(F.trunc(date_col, "week"))


class VersionedTable:
    """A versioned table, optionally partitioned by a date or numeric ``partition`` expression.

    Without one, the table is a single partition of many files, which suits batches that update
    most of it. Every write has a batch name and is skipped if that batch was already applied.
    With ``rebalance=False``, each task writes its own file per partition, which avoids a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
        *,
        rebalance: bool = True,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._rebalance = rebalance
        self._partitioned = partition is not None
        self._partition = (
            partition.cast("string") if self._partitioned else F.lit(_SINGLE_PARTITION)
        )
        self._own_folders: list[files.ManagedFolder] = []

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        manifest = self._manifest()
        selected_partitions = (
            manifest if partitions is None else sorted(set(map(str, partitions)))
        )
        paths = [
            f"{self._path}/{folder}/{_PARTITION_COLUMN}={value}"
            for value in selected_partitions
            for folder in manifest.get(value, ())
        ]
        if not paths:
            return create_empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def has_applied(self, batch: str) -> bool:
        if not _BATCH_NAME_PATTERN.fullmatch(batch):
            raise ValueError(
                f"a batch name holds only letters, digits and ._-, got {batch!r}"
            )
        if self._latest()["batch"] == batch:
            return True
        return files.exists(
            self._spark, f"{self._path}/manifests/applied/{batch}.batch"
        )

    def version(self) -> int:
        """Return the number of applied batches, scanning forward from the version hint file."""
        hint = f"{self._path}/manifests/hint"
        version = (
            int(files.read_text(self._spark, hint))
            if files.exists(self._spark, hint)
            else 0
        )
        while files.exists(self._spark, self._manifest_path(version + 1)):
            version += 1
        return version

    def partitions(self) -> list[str]:
        """Return the partitions that contain data."""
        return list(self._manifest())

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the partition values of ``df``, bounded by the date range or bucket count."""
        if not self._partitioned:
            return [_SINGLE_PARTITION]
        return [value for (value,) in df.select(self._partition).distinct().collect()]

    def append(
        self,
        batch: str,
        df: DataFrame,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows and compact fragmented partitions, applying ``fold`` to their stored rows."""
        fragmented = [
            part
            for part, names in self._manifest().items()
            if len(names) >= MAX_FOLDERS
        ]
        existing_df = self.read(fragmented)
        compacted_df = existing_df if fold is None else fold(existing_df)
        self.overwrite(
            batch, fragmented, compacted_df.unionByName(df.select(*existing_df.columns))
        )

    def rewrite(self, batch: str, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.overwrite(batch, self._manifest(), df)

    def overwrite(
        self, batch: str, partitions: Iterable[object], df: DataFrame
    ) -> None:
        """Atomically truncate the given partitions and append ``df``."""
        if self.has_applied(batch):
            return
        folder = files.ManagedFolder(self._spark, self._path, "rows")
        self._own_folders.append(folder)
        self._write(df.select(*StructType.fromDDL(self._schema).names), folder.path)

        previous = self._manifest()
        truncated = set(map(str, partitions))
        manifest = {
            value: names for value, names in previous.items() if value not in truncated
        }
        for partition_dir in files.children(self._spark, folder.path):
            value = partition_dir.removeprefix(f"{_PARTITION_COLUMN}=")
            manifest[value] = [*manifest.get(value, ()), folder.name]
        self._publish(batch, manifest)
        self._remove_own_folders_outside(previous, manifest)

    def merge(
        self, batch: str, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``df`` by applying ``merge_fn`` to its union with the affected partitions."""
        if self.has_applied(batch):
            return
        with temporary(df) if self._partitioned else nullcontext(df) as updates_df:
            affected = self.partitions_of(updates_df)
            self.overwrite(
                batch, affected, merge_fn(self.read(affected).unionByName(updates_df))
            )

    def replace(self, batch: str, keys: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching ``keys``, which must be distinct, and insert ``df``."""
        if self.has_applied(batch):
            return
        affected = self.partitions_of(keys)
        retained_df = skew_join(self.read(affected), keys, keys.columns, "left_anti")
        self.overwrite(batch, affected, retained_df.unionByName(df))

    def unused_folders(self) -> list[str]:
        """List unreferenced directories left by earlier runs, for cleanup by a retention job."""
        referenced = _get_manifest_folders(self._manifest()) | {"manifests"}
        names = files.children(self._spark, self._path)
        return [f"{self._path}/{name}" for name in names if name not in referenced]

    def _write(self, df: DataFrame, path: str) -> None:
        output_df = df.withColumn(_PARTITION_COLUMN, self._partition)
        if not self._partitioned:
            create_zstd_writer(df).parquet(
                f"{path}/{_PARTITION_COLUMN}={_SINGLE_PARTITION}"
            )
        elif self._rebalance:
            create_partitioned_writer(output_df, [_PARTITION_COLUMN]).mode(
                "append"
            ).parquet(path)
        else:
            create_zstd_writer(output_df).partitionBy(_PARTITION_COLUMN).mode(
                "append"
            ).parquet(path)

    def _manifest_path(self, version: int) -> str:
        return f"{self._path}/manifests/{version:0{_VERSION_DIGITS}d}.json"

    def _latest(self) -> dict:
        if version := self.version():
            return json.loads(
                files.read_text(self._spark, self._manifest_path(version))
            )
        return {"batch": None, "partitions": {}}

    def _manifest(self) -> Manifest:
        return self._latest()["partitions"]

    def _publish(self, batch: str, manifest: Manifest) -> None:
        """Mark the previous batch as applied, then commit this one by writing its manifest."""
        if prev_batch := self._latest()["batch"]:
            files.write_text(
                self._spark, f"{self._path}/manifests/applied/{prev_batch}.batch", ""
            )
        version = self.version() + 1
        content = json.dumps({"batch": batch, "partitions": manifest})
        files.write_text(self._spark, self._manifest_path(version), content)
        files.write_text(self._spark, f"{self._path}/manifests/hint", str(version))

    def _remove_own_folders_outside(
        self, previous: Manifest, current: Manifest
    ) -> None:
        """Delete this writer's obsolete directories, keeping the previous version readable."""
        referenced = _get_manifest_folders(previous) | _get_manifest_folders(current)
        for folder in self._own_folders:
            if folder.name not in referenced:
                folder.remove()
        self._own_folders = [
            folder for folder in self._own_folders if folder.name in referenced
        ]


def _get_manifest_folders(manifest: Manifest) -> set[str]:
    return {name for names in manifest.values() for name in names}
