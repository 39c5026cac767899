"""Skew-aware joins that let Spark split hot keys across tasks."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.session import shuffle_partitions

ROWS_PER_TASK = 250_000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    computed: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared columns whose values may be skewed.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. A side just aggregated on the join
    key, such as a catalogue with one row per song, prevents that, so a hot key ends up in a single
    task. Also joining on a hash of the key forces dedicated shuffles for the join. Spark can still
    broadcast a side that is small enough.

    ``where`` is an additional join condition. ``computed`` maps join keys missing from ``left`` to
    expressions over its columns, so they add nothing to the shuffle size.
    """
    keys = [on] if isinstance(on, str) else list(on)
    renamed = {key: f"_right_{key}" for key in keys}
    left_keys = [(computed or {}).get(key, F.col(key)) for key in keys]
    conditions = [
        key == F.col(right_key) for key, right_key in zip(left_keys, renamed.values())
    ]
    conditions.insert(0, F.xxhash64(*left_keys) == F.xxhash64(*renamed.values()))
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def spread(rows: DataFrame, *by: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before a step with high fan-out.

    Otherwise Spark sizes partitions by their input and would give such a step too few tasks.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *by)


def estimate_task_count(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Estimate the number of tasks needed to fit the rows in memory, regardless of compression."""
    return max(
        shuffle_partitions(rows.sparkSession), math.ceil(rows.count() / rows_per_task)
    )
