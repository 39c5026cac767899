"""Command-line interface with one subcommand per job, each delegating to the library."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from playlore import schemas
from playlore.catalog.repair import repair_catalog
from playlore.charts.songs import CHART_SIZE, backfill_charts, publish_charts
from playlore.genres.popular import POPULARITY_THRESHOLD, publish_genre_listens
from playlore.graph.crawl import CRAWL_DEPTH
from playlore.ingest.compaction import compact_history
from playlore.plans.daily import run_day
from playlore.plans.erasure import list_personal_data_tables, prepare_erasure
from playlore.plans.importing import import_catalog, import_history, import_legacy
from playlore.plans.load import load_delivery, merge_late_plays, refresh_catalog
from playlore.session import build_session
from playlore.sessions.cutting import MIN_PLAYS, GAP_TOLERANCE_SECONDS
from playlore.sessions.publish import publish_sessions
from playlore.sources.dataset import Dataset
from playlore.sources.lookups import recorded_lookup
from playlore.sources.service import MusicService
from playlore.storage import files
from playlore.storage.mark import read_watermark
from playlore.storage.snapshots import MissingSnapshotError, require_snapshot
from playlore.storage.versioned import VersionedTable
from playlore.storage.warehouse import Warehouse
from playlore.streaming.counts import (
    ClosedDays,
    DailyCharts,
    PopularGenres,
    SlidingSongCounts,
)
from playlore.streaming.job import read_files
from playlore.streaming.listening import LiveSessions
from playlore.streaming.pages import NowPlaying, PlayIngest

NamedQuery = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "ingest",
    "catalog",
    "charts",
    "genres",
    "sessions",
    "audience",
    "graph",
    "social",
    "streaming",
    "models",
)

_PAGE_STREAMS = {"ingest": PlayIngest, "now-playing": NowPlaying}
_PLAY_STREAMS = {
    "charts": DailyCharts,
    "sliding": SlidingSongCounts,
    "closed-days": ClosedDays,
}
_CATALOG_STREAMS = {"genres": PopularGenres, "sessions": LiveSessions}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("playlore").setLevel(logging.INFO)
    command = options.pop("command")
    job = options.pop("job")
    try:
        job(build_session(f"playlore {command}"), **options)
    except MissingSnapshotError as error:
        raise SystemExit(str(error)) from error


def discover_queries() -> dict[str, NamedQuery]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"playlore.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Option names must match the job function's parameter names."""
    parser = argparse.ArgumentParser(
        "playlore", description="Listening-history analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    def add_dated_command(
        name: str, job: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, job, *positionals)
        today = datetime.now(UTC).date()
        subparser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=today,
            help="by default today in UTC",
        )
        return subparser

    daily_parser = add_dated_command("daily", run_day, "root")
    source_group = daily_parser.add_mutually_exclusive_group()
    source_group.add_argument("--delivery")
    source_group.add_argument(
        "--service",
        type=_service,
        metavar="MODULE:FUNCTION",
        help="returns your MusicService",
    )
    daily_parser.add_argument(
        "--max-users", type=int, help="ask the service about only the nearest"
    )

    for load_parser in (
        daily_parser,
        add_dated_command("load", load_delivery, "delivery", "root"),
    ):
        load_parser.add_argument(
            "--start-user", help="load only this user's circle of friends"
        )
        load_parser.add_argument("--depth", type=int, default=CRAWL_DEPTH)
        load_parser.add_argument(
            "--carry-over", action="store_true", help="look up only new songs"
        )

    add_dated_command("merge-late", _merge_late, "delivery", "root")
    add_dated_command("refresh-catalog", _refresh_catalog, "delivery", "root")

    charts_parser = add_dated_command("charts", _charts, "root")
    charts_parser.add_argument("--size", type=int, default=CHART_SIZE)
    mode_group = charts_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--backfill-from", type=date.fromisoformat, help="the first run date"
    )
    mode_group.add_argument(
        "--legacy", action="store_true", help="compare days as text"
    )

    genres_parser = add_dated_command("genres", _genres, "root")
    genres_parser.add_argument("--threshold", type=int, default=POPULARITY_THRESHOLD)
    genres_parser.add_argument(
        "--legacy", action="store_true", help="count repeated catalogue rows"
    )

    sessions_parser = add_dated_command("sessions", _sessions, "root")
    sessions_parser.add_argument(
        "--tolerance", type=int, default=GAP_TOLERANCE_SECONDS, help="in seconds"
    )
    sessions_parser.add_argument("--min-plays", type=int, default=MIN_PLAYS)
    sessions_parser.add_argument(
        "--legacy", action="store_true", help="number from 0, lose first plays"
    )

    add_command("import", _import, "folder", "root")
    add_command("import-legacy", import_legacy, "listens", "tracks", "state", "root")
    add_command("compact", compact_history, "source", "target", "rejects")
    add_command("repair-catalog", repair_catalog, "source", "target", "rejects")
    add_command("unused-folders", _unused_folders, "table")

    erasure_parser = add_command(
        "prepare-erasure", _prepare_erasure, "users", "root", "target"
    )
    erasure_parser.add_argument(
        "--friends", help="stored friend lists to erase from as well"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument(
        "name", choices=[*_PAGE_STREAMS, *_PLAY_STREAMS, *_CATALOG_STREAMS]
    )
    stream_parser.add_argument("inbox")
    stream_parser.add_argument("root")
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; by default, catch up and stop"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("folder")
    query_parser.add_argument(
        "--output", help="a new Parquet folder; by default, show the first rows"
    )
    return parser


def _service(name: str) -> MusicService:
    module_name, _, factory_name = name.partition(":")
    return getattr(import_module(module_name), factory_name)()


def _merge_late(spark: SparkSession, delivery: str, root: str, run_date: date) -> None:
    """Merge a delivery's late-arriving plays (before the high-water mark) into the history."""
    merge_late_plays(Dataset(spark, delivery).pages(), Warehouse(root), run_date)


def _refresh_catalog(
    spark: SparkSession, delivery: str, root: str, run_date: date
) -> None:
    """Rebuild the catalogue snapshot for a run date from a delivery's track metadata."""
    lookup = recorded_lookup(Dataset(spark, delivery).track_info())
    refresh_catalog(spark, Warehouse(root), run_date, lookup)


def _charts(
    spark: SparkSession,
    root: str,
    run_date: date,
    size: int,
    backfill_from: date | None,
    legacy: bool,
) -> None:
    """Publish the song charts for a run date, or backfill a range of run dates."""
    warehouse = Warehouse(root)
    if backfill_from is None:
        publish_charts(
            spark,
            warehouse.history,
            warehouse.attributes,
            run_date,
            size,
            legacy=legacy,
        )
    else:
        backfill_charts(
            spark,
            warehouse.history,
            warehouse.attributes,
            backfill_from,
            run_date,
            size,
        )


def _genres(spark: SparkSession, root: str, run_date: date, **settings: object) -> None:
    """Publish the plays of popular genres."""
    warehouse = Warehouse(root)
    history = warehouse.history
    catalog = warehouse.catalog
    output = warehouse.attributes
    publish_genre_listens(spark, history, catalog, output, run_date, **settings)


def _sessions(
    spark: SparkSession, root: str, run_date: date, **settings: object
) -> None:
    """Publish the listening sessions."""
    warehouse = Warehouse(root)
    publish_sessions(
        spark,
        warehouse.history,
        warehouse.catalog,
        warehouse.attributes,
        run_date,
        **settings,
    )


def _import(spark: SparkSession, folder: str, root: str) -> None:
    """Populate a new warehouse from a folder of exported tables."""
    import_history(spark, folder, root)
    import_catalog(spark, folder, root)


def _unused_folders(spark: SparkSession, table: str) -> None:
    """List the unused folders of a versioned table that a retention job may delete."""
    versioned_table = VersionedTable(spark, table, schema="")
    if not versioned_table.version():
        raise SystemExit(f"{table} is not a table that is updated batch by batch")
    print(*versioned_table.unused_folders(), sep="\n")


def _prepare_erasure(
    spark: SparkSession, users: str, root: str, target: str, friends: str | None
) -> None:
    """Write replacement folders that exclude the users listed in a text file, one per line."""
    warehouse = Warehouse(root)
    for path in filter(None, (warehouse.history, friends)):
        if not files.exists(spark, path):
            raise SystemExit(f"there is no table at {path}")
    usernames = spark.read.text(users).toDF("username")
    for table in list_personal_data_tables(warehouse, friends):
        prepare_erasure(usernames, table, target)


def _stream(
    spark: SparkSession, name: str, inbox: str, root: str, interval: str | None
) -> None:
    """Run a streaming job that updates a table as play or page files arrive in a folder."""
    warehouse = Warehouse(root)
    if name in _CATALOG_STREAMS:
        snapshot = require_snapshot(
            spark, warehouse.catalog, read_watermark(spark, warehouse.mark)
        )
        job = _CATALOG_STREAMS[name](warehouse.stream(name), snapshot)
    elif name == "ingest":
        job = PlayIngest(spark, warehouse.stream(name), history=warehouse.history)
    else:
        job = (_PAGE_STREAMS | _PLAY_STREAMS)[name](spark, warehouse.stream(name))
    schema = schemas.PAGES if name in _PAGE_STREAMS else schemas.LISTENS
    job.start(read_files(spark, inbox, schema), interval).awaitTermination()


def _query(spark: SparkSession, name: str, folder: str, output: str | None) -> None:
    """Run a named query on a folder of exported tables."""
    result = discover_queries()[name](spark, folder)
    if output is None:
        result.show()
    else:
        result.write.parquet(output)
