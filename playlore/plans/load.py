"""The incremental load.

A load ingests plays from the watermark up to, but excluding, its run date. Every write is
idempotent and the watermark is updated last, so a failed load can be rerun and a delayed load
catches up on all missed days. The watermark advances even if fetches fail, so each affected
user's missing days are tracked as a pending window that later loads retry.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore.catalog.refresh import (
    look_up_songs,
    look_up_missing_songs,
    get_distinct_spellings,
)
from playlore.functions.days import EPOCH
from playlore.graph.crawl import CRAWL_DEPTH, crawl, fetch_friend_lists
from playlore.ingest.fetching import get_failed_fetches
from playlore.ingest.providers import HistorySource, Provider
from playlore.ingest.validation import (
    filter_accepted_plays,
    classify_fetches,
    write_rejects,
)
from playlore.operators.joins import skew_join
from playlore.session import run_concurrently
from playlore.sources.dataset import Dataset
from playlore.sources.lookups import SongLookup, recorded_lookup
from playlore.sources.pages import FETCH_KEY
from playlore.sources.service import MusicService
from playlore.storage import files
from playlore.storage.history import append_missing, read_history
from playlore.storage.mark import read_watermark, write_mark
from playlore.storage.owed import PendingWindows
from playlore.storage.scratch import temporary
from playlore.storage.snapshots import has_snapshot, read_snapshot, write_snapshot
from playlore.storage.warehouse import Warehouse


def load_delivery(
    spark: SparkSession,
    delivery: str,
    root: str,
    run_date: date,
    start_user: str | None = None,
    depth: int = CRAWL_DEPTH,
    *,
    carry_over: bool = False,
) -> None:
    """Run the load on a folder containing ``history_pages`` and ``track_info``.

    If ``start_user`` is set, load only users within ``depth`` hops in the folder's ``friends``.
    """
    dataset = Dataset(spark, delivery)
    users = None if start_user is None else crawl(dataset.friends(), start_user, depth)
    lookup = recorded_lookup(dataset.track_info())
    load_pages(
        dataset.pages(),
        Warehouse(root),
        run_date,
        lookup,
        users=users,
        carry_over=carry_over,
    )


def load_from_service(
    spark: SparkSession,
    service: MusicService | Provider,
    root: str,
    run_date: date,
    start_user: str,
    depth: int = CRAWL_DEPTH,
    max_users: int | None = None,
    *,
    carry_over: bool = False,
) -> None:
    """Run the load against the service: crawl for users, fetch their plays, look up the songs.

    ``max_users`` caps a rate-limited load at that many of the nearest users. Users with a pending
    window are fetched regardless of the cap.
    """
    warehouse = Warehouse(root)
    provider = service if isinstance(service, Provider) else Provider.live(service)

    def fetch_and_store(mark: date) -> None:
        friends = fetch_friend_lists(spark, provider.friends, start_user, depth)
        users = crawl(friends, start_user, depth)
        if max_users is not None:
            users = users.orderBy("hop", "username").limit(max_users)
        _load_open_windows(users, provider.histories, warehouse, mark, run_date)

    _run_load(spark, warehouse, run_date, fetch_and_store, provider.songs, carry_over)


def load_users(
    users: DataFrame, histories: HistorySource, warehouse: Warehouse, run_date: date
) -> None:
    """Load plays for ``users`` and all users with a pending window; skip the catalogue refresh."""
    store_since = partial(
        _load_open_windows, users, histories, warehouse, run_date=run_date
    )
    _run_load(users.sparkSession, warehouse, run_date, store_since)


def load_pages(
    pages: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    lookup: SongLookup | None = None,
    *,
    users: DataFrame | None = None,
    carry_over: bool = False,
) -> None:
    """Append new plays, refresh the catalogue if ``lookup`` is set, then advance the watermark.

    The watermark never moves back, and run dates at or before it are not reloaded. With
    ``carry_over``, songs that have a duration in the last load's snapshot are not looked up.
    """
    store_since = partial(store_plays, pages, warehouse, run_date=run_date, users=users)
    _run_load(pages.sparkSession, warehouse, run_date, store_since, lookup, carry_over)


def store_plays(
    pages: DataFrame,
    warehouse: Warehouse,
    mark: date,
    run_date: date,
    users: DataFrame | None = None,
) -> None:
    """Append accepted plays and write rejects, optionally only for ``users`` (load step 1).

    A failed fetch opens a pending window, and plays within a pending window are accepted. Delivered
    pages do not record the requested date range, so they never close a window.
    """
    windows = PendingWindows(pages.sparkSession, warehouse.open_windows)
    pages_with_windows = skew_join(pages, windows.read(), "username", "left")
    items = classify_fetches(
        pages_with_windows, F.least("since", F.lit(mark)), run_date
    )
    failed_fetches = get_failed_fetches(pages)
    if users is not None:
        items = skew_join(items, users, "username", "left_semi")
        failed_fetches = skew_join(failed_fetches, users, "username", "left_semi")
    run_concurrently(
        pages.sparkSession,
        lambda: _store_items(items, warehouse, run_date),
        lambda: windows.open(failed_fetches, mark, run_date),
    )


def refresh_catalog(
    spark: SparkSession,
    warehouse: Warehouse,
    run_date: date,
    lookup: SongLookup,
    carry_from: date | None = None,
) -> None:
    """Write the run date's catalogue snapshot of all songs in the history (load step 2).

    Songs that have a duration in the earlier snapshot ``carry_from`` are not looked up again.
    """
    spellings = get_distinct_spellings(read_history(spark, warehouse.history))
    if carry_from not in (None, run_date) and files.exists(spark, warehouse.catalog):
        previous_snapshot = read_snapshot(spark, warehouse.catalog, carry_from)
        songs = look_up_missing_songs(spellings, previous_snapshot, lookup)
    else:
        songs = look_up_songs(spellings, lookup)
    write_snapshot(songs, warehouse.catalog, run_date)


def merge_late_plays(pages: DataFrame, warehouse: Warehouse, run_date: date) -> None:
    """Append late-arriving plays that predate the watermark and are missing from the history.

    New files are added to their date partitions; existing files and the watermark are unchanged.
    """
    mark = read_watermark(pages.sparkSession, warehouse.mark)
    with temporary(
        filter_accepted_plays(classify_fetches(pages, EPOCH, mark))
    ) as late_plays:
        append_missing(late_plays, warehouse.history, run_date)


def _run_load(
    spark: SparkSession,
    warehouse: Warehouse,
    run_date: date,
    store_since: Callable[[date], None],
    lookup: SongLookup | None = None,
    carry_over: bool = False,
) -> None:
    mark = read_watermark(spark, warehouse.mark)
    is_due = mark < run_date
    if is_due:
        store_since(mark)
    if lookup is not None and (
        is_due or not has_snapshot(spark, warehouse.catalog, run_date)
    ):
        refresh_catalog(
            spark, warehouse, run_date, lookup, mark if carry_over else None
        )
    if is_due:
        write_mark(spark, warehouse.mark, run_date)


def _load_open_windows(
    users: DataFrame,
    histories: HistorySource,
    warehouse: Warehouse,
    mark: date,
    run_date: date,
) -> None:
    """Open windows for the users' new days, load all pending windows, and close completed ones."""
    windows = PendingWindows(users.sparkSession, warehouse.open_windows)
    windows.open(users, mark, run_date)
    pending_windows = windows.read()
    with temporary(histories(pending_windows, run_date)) as pages:
        pages_with_windows = skew_join(pages, pending_windows, "username")
        items = classify_fetches(
            pages_with_windows, F.col("since"), run_date, FETCH_KEY
        )
        _store_items(items, warehouse, run_date)
        failure_counts = pages.groupBy("username").agg(
            F.count("failure").alias("failures")
        )
        windows.close(failure_counts.where(F.col("failures") == 0))


def _store_items(items: DataFrame, warehouse: Warehouse, run_date: date) -> None:
    with temporary(items) as classified:
        run_concurrently(
            items.sparkSession,
            lambda: append_missing(
                filter_accepted_plays(classified), warehouse.history, run_date
            ),
            lambda: write_rejects(classified, warehouse.rejects, run_date),
        )
