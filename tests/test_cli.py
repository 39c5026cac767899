"""End-to-end tests for the CLI, from data import to published files."""

import inspect
from datetime import datetime

import pytest

from playlore import schemas
from playlore.charts.songs import read_charts
from playlore.charts.sql import SONG_CHARTS
from playlore.cli import build_parser, main
from playlore.genres.popular import read_genre_listens
from playlore.genres.sql import POPULAR_GENRE_LISTENS
from playlore.ingest.sql import LISTENS_QUALITY
from playlore.sessions.publish import read_sessions
from playlore.sessions.sql import LISTENING_SESSIONS_COMPAT
from playlore.sources.dataset import REPORT_DATE
from playlore.storage.versioned import VersionedTable
from playlore.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    collect_row_counts,
    run_duckdb_sql,
    write_parquet_file,
)


@pytest.mark.parametrize(
    "line",
    [
        "daily root --run-date 2024-02-07 --delivery folder",
        "load folder root --start-user ann --depth 3 --carry-over",
        "merge-late folder root",
        "refresh-catalog folder root",
        "charts root --size 5 --backfill-from 2024-01-01",
        "genres root --threshold 3 --legacy",
        "sessions root --tolerance 60 --min-plays 3",
        "import-legacy plays songs state root",
        "compact source target rejects",
        "repair-catalog source target rejects",
        "stream closed-days inbox root",
        "unused-folders table",
        "prepare-erasure users root target --friends lists",
    ],
)
def test_parsed_options_match_job_signature(line):
    options = vars(build_parser().parse_args(line.split()))
    del options["command"]
    inspect.signature(options.pop("job")).bind("spark", **options)


def test_charts_include_streamed_plays(spark, tmp_path):
    entries = [
        ("Abel", "Tide", datetime(2024, 1, 30, hour), False) for hour in (1, 2, 2)
    ]
    page = (1, "ann", 1, 1, datetime(2024, 1, 31), None, entries)
    root = str(tmp_path / "root")
    main(
        [
            "stream",
            "ingest",
            write_parquet_file(tmp_path / "page.parquet", schemas.PAGES, [page]),
            root,
        ]
    )
    main(["charts", root, "--run-date", str(REPORT_DATE)])
    charts_df = read_charts(spark, Warehouse(root).attributes)
    assert collect_row_counts(charts_df, "title", "count") == {("Tide", 2): 4}


def test_unused_folders_lists_outdated_versions(spark, tmp_path, capsys):
    VersionedTable(spark, str(tmp_path), "id long").rewrite("first", spark.range(1))
    (outdated_folder,) = tmp_path.glob("rows-*")
    VersionedTable(spark, str(tmp_path), "id long").rewrite("second", spark.range(2))
    main(["unused-folders", str(tmp_path)])
    assert capsys.readouterr().out.split() == [str(outdated_folder)]


def test_named_query_writes_result(spark, awkward, tmp_path):
    output_path = str(tmp_path / "quality")
    main(["query", "listens_quality", awkward, "--output", output_path])
    assert_same_rows(
        spark.read.parquet(output_path), run_duckdb_sql(LISTENS_QUALITY, awkward)
    )
