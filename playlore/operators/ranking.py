"""Top-n selection and global row numbering that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlore.storage.scratch import materialize

Order = Sequence[Column | str]


def most_frequent(value_col: str) -> Column:
    """Aggregate to the value with the highest ``count``, breaking ties by smallest value."""
    return F.min_by(value_col, F.struct(-F.col("count"), value_col))


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows in a total order, with a 1-based ``position``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return each group's first ``n`` rows in a total order, with a 1-based ``position``.

    Each task emits at most ``n`` rows per group. Spark does this itself up to its window group
    limit threshold; for larger ``n``, the limit is first applied within each input partition.
    """

    def limit_per_group(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("position", position).where(F.col("position") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_task", F.spark_partition_id()), [*group_cols, "_task"]
        )
    return limit_per_group(df.drop("_task"), group_cols)


def with_row_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Add a 1-based global row index in a total order, along with the ``total`` row count.

    Rows are range-partitioned and sorted within partitions. Only the partition sizes, one row per
    shuffle partition, are summed in a single task and broadcast back as offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    running_window = Window.orderBy("_range")
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("size"), F.max("_id").alias("last_id"))
        .select(
            "_range",
            (F.sum("size").over(running_window) - F.col("last_id")).alias("_offset"),
            F.sum("size").over(Window.partitionBy()).alias("total"),
        )
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_id") + F.col("_offset")).alias(index_col), "total"
    )
