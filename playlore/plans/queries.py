"""Named load queries over a folder of exported tables.

Each query runs its jobs against a new scratch warehouse and reads back the results.
"""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore.functions.days import DATE_PARTITION_COLUMNS
from playlore.functions.songs import PLAY_KEY, SPELLING_COLUMNS
from playlore.graph.crawl import CRAWL_DEPTH, crawl
from playlore.ingest import audits
from playlore.ingest.providers import Provider, make_history_source
from playlore.operators.joins import skew_join
from playlore.plans import daily, erasure, load
from playlore.plans.importing import import_history
from playlore.session import run_concurrently
from playlore.sessions.publish import publish_sessions
from playlore.sources.dataset import LOAD_DATE, REPORT_DATE, START_USER, Dataset
from playlore.storage.history import read_history
from playlore.storage.owed import PendingWindows
from playlore.storage.scratch import materialize, create_scratch_folder
from playlore.storage.snapshots import read_snapshot
from playlore.storage.warehouse import Warehouse

# Run date of an intermediate load between the last completed load and the next one.
INTERIM_DATE = LOAD_DATE - timedelta(4)


def ingest_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plays that the next load appends for all fetched users."""
    warehouse = _import_scratch_warehouse(spark, folder)
    load.load_pages(Dataset(spark, folder).pages(), warehouse, LOAD_DATE)
    return _read_appended_plays(spark, warehouse).select(
        *PLAY_KEY, "date", *DATE_PARTITION_COLUMNS
    )


def ingest_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plays appended for the start user's network, enriched from the new catalogue."""
    warehouse = _import_scratch_warehouse(spark, folder)
    load.load_delivery(spark, folder, warehouse.root, LOAD_DATE, START_USER)
    songs = read_snapshot(spark, warehouse.catalog, LOAD_DATE).select(
        F.col("asked_artist").alias("artist"),
        F.col("asked_title").alias("title"),
        "genre",
        "duration",
    )
    plays = skew_join(_read_appended_plays(spark, warehouse), songs, SPELLING_COLUMNS)
    return plays.select(*PLAY_KEY, "date", "genre", "duration")


def ingest_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily volume after an initial load into an empty warehouse."""
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    load.load_pages(Dataset(spark, folder).pages(), warehouse, LOAD_DATE)
    return audits.compute_daily_volume(read_history(spark, warehouse.history))


def late_plays_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late-arriving plays and return the deltas for each affected day."""
    warehouse = _import_scratch_warehouse(spark, folder)
    load.merge_late_plays(Dataset(spark, folder).pages(), warehouse, LOAD_DATE)
    return audits.compute_load_deltas(read_history(spark, warehouse.history), LOAD_DATE)


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and control total for each of the daily pipeline's nine outputs."""
    warehouse = _import_scratch_warehouse(spark, folder)
    daily.run_day(spark, warehouse.root, LOAD_DATE, delivery=folder)
    return daily.measure_outputs(spark, warehouse.root, LOAD_DATE)


def crawl_fetch_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Return output and crawl metrics for a daily run against recorded service responses."""
    dataset = Dataset(spark, folder)
    warehouse = _import_scratch_warehouse(spark, folder)
    service = Provider.recorded(dataset)
    daily.run_day(
        spark, warehouse.root, LOAD_DATE, service=service, start_user=START_USER
    )
    user_metrics = crawl(dataset.friends(), START_USER, CRAWL_DEPTH).select(
        F.lit("users").alias("output"),
        F.count("*").alias("row_count"),
        F.sum("hop").alias("total"),
    )
    return daily.measure_outputs(spark, warehouse.root, LOAD_DATE).unionByName(
        user_metrics
    )


def failed_window_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's added and recovered play counts and pending window after two loads.

    The first load replays each user's first fetch, and the second replays their last.
    """
    pages = Dataset(spark, folder).pages()
    warehouse = _import_scratch_warehouse(spark, folder)
    users = pages.select("username").distinct()
    for run_date, select_fetch in ((INTERIM_DATE, F.min), (LOAD_DATE, F.max)):
        load.load_users(
            users, make_history_source(pages, select_fetch), warehouse, run_date
        )

    is_recovered = (F.col("loaded_on") == LOAD_DATE) & (F.col("date") < INTERIM_DATE)
    play_counts = (
        read_history(spark, warehouse.history)
        .where(F.isnotnull("loaded_on"))
        .groupBy("username")
        .agg(F.count("*").alias("added"), F.count_if(is_recovered).alias("recovered"))
    )
    windows = PendingWindows(spark, warehouse.open_windows).read()
    pending_windows = windows.select("username", F.col("since").alias("open_since"))
    return (
        users.join(play_counts, "username", "left")
        .fillna(0)
        .join(pending_windows, "username", "left")
    )


def user_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the erasure of closed and inactive accounts, and audit it by table and day."""
    dataset = Dataset(spark, folder)
    warehouse = _import_scratch_warehouse(spark, folder)
    history = dataset.path("listens")
    catalog = dataset.path("tracks")
    publish_sessions(spark, history, catalog, warehouse.attributes, REPORT_DATE)
    users = materialize(
        erasure.find_closed_or_inactive_users(
            dataset.pages(), dataset.listens(), REPORT_DATE
        )
    )
    tables = erasure.list_personal_data_tables(warehouse, dataset.path("friends"))
    target = create_scratch_folder(spark, "erasure")
    jobs = (partial(erasure.prepare_erasure, users, table, target) for table in tables)
    run_concurrently(spark, *jobs)
    reports = (erasure.audit_erasure(users, table, target) for table in tables)
    return reduce(DataFrame.union, reports)


def _import_scratch_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return import_history(spark, folder, create_scratch_folder(spark, "warehouse"))


def _read_appended_plays(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return read_history(spark, warehouse.history).where(F.col("loaded_on") == LOAD_DATE)
