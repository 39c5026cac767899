"""Spark session setup for the CLI, and concurrent execution of independent jobs.

Job results do not depend on the session or its time zone; these settings only affect
performance. Master, memory and ``spark.checkpoint.dir`` come from ``spark-submit``.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    # AQE splits skewed join partitions at runtime; see playlore.operators.joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows for the same song compress well, so a skewed partition looks smaller than it is.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Plays compress to a few bytes each, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of each expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let multi-stage jobs compile each generated class only once, using a shared class loader.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default config, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=DEFAULT_SPARK_CONFIG | dict(settings or {})
    )
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], None]) -> None:
    """Run jobs concurrently so that low-parallelism stages do not leave executors idle.

    Wait for all jobs to finish, then raise the first error in submission order, if any.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()
