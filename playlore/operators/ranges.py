"""Range bucketing, which turns a range condition into an equality key."""

import math
from collections.abc import Iterable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_range_bucket(
    df: DataFrame, output_col: str, input_col: str, boundaries: Iterable[int]
) -> DataFrame:
    """Add a bucket index by binary search: the count of distinct boundaries <= ``input_col``."""
    splits = sorted(set(map(float, boundaries)))
    if not splits:
        return df.withColumn(output_col, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol=input_col, outputCol=output_col
    )
    return bucketizer.transform(df).withColumn(
        output_col, F.col(output_col).cast("int")
    )
