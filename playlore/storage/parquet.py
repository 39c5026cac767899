"""Partitioned Parquet tables that stay consistent when a job is rerun or interrupted."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlore.storage import files

# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    fields = StructType.fromDDL(schema).fields
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(1).select(*columns).limit(0)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)


def create_zstd_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer using Zstandard, which compresses names far better than Spark's default."""
    return df.write.option("compression", "zstd")


def create_partitioned_writer(df: DataFrame, by: Sequence[str]) -> DataFrameWriter:
    """Create a writer that emits one file per small partition and splits large ones over tasks."""
    return create_zstd_writer(df.hint("rebalance", *by)).partitionBy(*by)


def append_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Append rows to a partitioned table without modifying existing files."""
    append_files(create_partitioned_writer(df, by), path)


def append_files(writer: DataFrameWriter, path: str) -> None:
    """Append a writer's output to a table without committing files left by an interrupted job."""
    # A killed job leaves completed task output in the table's staging directory. The next job with
    # the same attempt ID would commit those files along with its own, duplicating their rows.
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    writer = writer.option("mapreduce.job.application.attempt.id", attempt_id)
    writer.mode("append").parquet(path)


def require_empty_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any path contains data. Existing data is never deleted."""
    for path in paths:
        if files.children(spark, path):
            raise FileExistsError(f"{path} is not empty")
