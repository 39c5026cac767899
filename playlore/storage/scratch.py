"""Intermediate results, written to the cluster's shared directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playlore.storage.files import ManagedFolder
from playlore.storage.parquet import create_zstd_writer

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the scratch root, deleted when the application exits."""
    folder = ManagedFolder(spark, _get_scratch_root(spark), f"playlore-{label}")
    folder.remove_on_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and return a scan of that table.

    This truncates the lineage and, unlike a checkpoint, gives the planner accurate size statistics.
    """
    return _stored(rows, create_scratch_folder(rows.sparkSession, "step"))


def materialize_measured(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    return materialize_measured(rows, F.count("*"))


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete it on block exit, so streaming jobs do not leak files."""
    spark = rows.sparkSession
    folder = ManagedFolder(spark, _get_scratch_root(spark), "playlore-step")
    try:
        yield _stored(rows, folder.path)
    finally:
        folder.remove()


def _stored(rows: DataFrame, path: str) -> DataFrame:
    create_zstd_writer(rows).mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()
