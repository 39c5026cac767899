"""Daily pipeline: run the incremental load, then publish charts, genre listens and sessions."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore.charts.songs import publish_charts, read_charts
from playlore.functions.periods import CHART_PERIODS, GENRE_PERIODS
from playlore.genres.popular import publish_genre_listens, read_genre_listens
from playlore.graph.crawl import CRAWL_DEPTH
from playlore.ingest.providers import Provider
from playlore.plans.load import load_delivery, load_from_service
from playlore.session import run_concurrently
from playlore.sessions.publish import publish_sessions, read_sessions
from playlore.sources.service import MusicService
from playlore.storage.history import read_history
from playlore.storage.snapshots import read_snapshot
from playlore.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_day(
    spark: SparkSession,
    root: str,
    run_date: date,
    delivery: str | None = None,
    *,
    service: MusicService | Provider | None = None,
    start_user: str | None = None,
    depth: int = CRAWL_DEPTH,
    max_users: int | None = None,
    carry_over: bool = False,
) -> None:
    """Load the day's plays from a service or a delivery folder, then publish the outputs.

    A ``service`` is queried for the users within ``depth`` hops of ``start_user``, optionally
    limited to the nearest ``max_users``. ``delivery`` defaults to ``<root>/inbox/<run date>``.

    The three publishing jobs run concurrently once the load has succeeded. Each overwrites only
    its own output for this run date, so a failed run can safely be rerun from the start.
    """
    if service is not None and (start_user is None or delivery is not None):
        raise ValueError(
            "a service needs a start user, and takes the place of a delivery"
        )
    if service is None and max_users is not None:
        raise ValueError("only a load from a service can be kept to a number of users")
    warehouse = Warehouse(root)
    history = warehouse.history
    catalog = warehouse.catalog
    output = warehouse.attributes
    log.info("%s: loading plays and catalogue", run_date)
    if service is None:
        delivery = delivery or f"{root}/inbox/{run_date}"
        load_delivery(
            spark, delivery, root, run_date, start_user, depth, carry_over=carry_over
        )
    else:
        load_from_service(
            spark,
            service,
            root,
            run_date,
            start_user,
            depth,
            max_users,
            carry_over=carry_over,
        )
    log.info("%s: publishing charts, genre listens and sessions", run_date)
    run_concurrently(
        spark,
        lambda: publish_charts(spark, history, output, run_date),
        lambda: publish_genre_listens(spark, history, catalog, output, run_date),
        lambda: publish_sessions(spark, history, catalog, output, run_date),
    )
    log.info("%s: done", run_date)


def measure_outputs(spark: SparkSession, root: str, run_date: date) -> DataFrame:
    """Return the ``row_count`` and a control ``total`` for each output of a run date."""
    warehouse = Warehouse(root)

    def compute_metrics(name: str, df: DataFrame, total: Column) -> DataFrame:
        return df.select(
            F.lit(name).alias("output"),
            F.count("*").alias("row_count"),
            F.zeroifnull(total).alias("total"),
        )

    def filter_period(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("period") == name)

    charts = read_charts(spark, warehouse.attributes).where(F.col("data") == run_date)
    genres = read_genre_listens(spark, warehouse.attributes, run_date)
    metrics = [
        compute_metrics(
            "listens",
            read_history(spark, warehouse.history),
            F.count_distinct("username"),
        ),
        compute_metrics(
            "catalog",
            read_snapshot(spark, warehouse.catalog, run_date),
            F.sum("duration"),
        ),
        *(
            compute_metrics(
                f"chart_{period.name}",
                filter_period(charts, period.name),
                F.sum("count"),
            )
            for period in CHART_PERIODS
        ),
        *(
            compute_metrics(
                f"genre_{period.name}",
                filter_period(genres, period.name),
                F.count_distinct("genre"),
            )
            for period in GENRE_PERIODS
        ),
        compute_metrics(
            "sessions",
            read_sessions(spark, warehouse.attributes, run_date),
            F.sum("duration"),
        ),
    ]
    return reduce(DataFrame.unionByName, metrics)
