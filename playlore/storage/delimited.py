"""Pipe-delimited CSV with a header, quoted so that any string round-trips.

Nulls are written as empty fields and empty strings as ``""``. Quotes are doubled, as in RFC 4180.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_CSV_OPTIONS = {
    "sep": "|",
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(
    writer: DataFrameWriter, path: str, *, only_written_partitions: bool = False
) -> None:
    """Write CSV to ``path``, overwriting the whole table or only the partitions being written."""
    mode = "dynamic" if only_written_partitions else "static"
    writer.mode("overwrite").option("partitionOverwriteMode", mode).csv(
        path, **_CSV_OPTIONS
    )


def read_delimited(
    spark: SparkSession, base_path: str, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read the given directories. ``schema`` includes the partition columns under ``base_path``."""
    # The reader also converts strings equal to nullValue to null, so use a value not in the data.
    reader = spark.read.schema(schema).option("basePath", base_path)
    return reader.csv(
        list(paths), multiLine=True, nullValue=uuid4().hex, **_CSV_OPTIONS
    )
