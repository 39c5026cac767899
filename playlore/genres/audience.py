"""Approximate distinct listeners per genre over sliding windows, using stored daily sketches.

Distinct counts are not additive across days, but HyperLogLog sketches can be merged. Each day
is aggregated once, so weekly and monthly estimates do not need to rescan the plays.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlore.catalog.matching import join_catalog
from playlore.functions.days import utc_date
from playlore.functions.songs import filter_valid_plays
from playlore.storage.parquet import create_partitioned_writer

SKETCHES_SCHEMA = "genre string, sketch binary, date date"
WINDOW_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}

# 2^13 registers: at most 8 KB per sketch and a standard error of about 1.1%.
_SKETCH_BITS = 13


def store_sketches(listens: DataFrame, snapshot: DataFrame, path: str) -> None:
    """Write sketches for complete days of plays, overwriting only those date partitions."""
    sketches = (
        join_catalog(filter_valid_plays(listens), snapshot, "genre")
        .groupBy("genre", utc_date().alias("date"))
        .agg(F.hll_sketch_agg(F.xxhash64("username"), _SKETCH_BITS).alias("sketch"))
    )
    writer = create_partitioned_writer(sketches, ["date"]).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)


def estimate_audiences(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct listeners per genre and date over trailing 1-, 7- and 30-day windows."""
    genre_window = Window.partitionBy("genre").orderBy(F.unix_date("date"))
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(genre_window.rangeBetween(1 - days, 0))
        ).alias(name)
        for name, days in WINDOW_DAYS.items()
    )
    return (
        spark.read.schema(SKETCHES_SCHEMA)
        .parquet(path)
        .select("genre", "date", *estimates)
    )
