"""Materialize job steps to survive executor loss and limit disk usage to one step at a time."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.storage.scratch import materialize_measured

MAX_BROADCAST_VALUES = 500_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the cluster's shared folder and read it back."""
    return materialize_with_metric(df, F.count("*"))[0]


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute an aggregate metric in the same pass.

    The step's shuffle files are not needed afterwards, so immediate shuffle cleanup is enabled.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize_measured(df, metric)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def broadcast_if_small(df: DataFrame, num_values: int | None) -> DataFrame:
    """Add a broadcast hint if the table's measured count of small values is within the limit.

    Intended for joins with texts, which are hundreds of times larger than their metadata, so
    broadcasting pays off above Spark's own threshold. Larger tables use a regular shuffle join.
    """
    return F.broadcast(df) if (num_values or 0) <= MAX_BROADCAST_VALUES else df
