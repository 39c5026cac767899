"""Expansion of a count into rows, in blocks that can be processed in parallel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_into_blocks(df: DataFrame, count_col: str, block_size: int) -> DataFrame:
    """Split the range from 1 to each row's positive count into ``first`` to ``last`` blocks.

    Exploding a large count directly would build one huge array and leave its rows in one task.
    """
    starts = F.sequence(F.lit(1), count_col, F.lit(block_size))
    end_offset = F.least(F.col(count_col) - F.col("first"), F.lit(block_size - 1))
    return df.withColumn("first", F.explode(starts)).withColumn(
        "last", F.col("first") + end_offset
    )
