"""Tests for the load and the daily run: outputs, write order and failure recovery."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from playlore import schemas
from playlore.catalog.repair import read_repaired, repair_catalog
from playlore.ingest.compaction import compact_history, read_compacted
from playlore.ingest.validation import read_rejects
from playlore.plans import daily, load
from playlore.plans.importing import import_catalog, import_history, import_legacy
from playlore.sources.dataset import Dataset
from playlore.storage.history import read_history, read_listens
from playlore.storage.mark import read_watermark
from playlore.storage.snapshots import read_snapshot
from playlore.storage.warehouse import Warehouse
from tests.support import (
    SimulatedJobFailure,
    read_data_files,
    create_dataframe,
    collect_row_counts,
    second,
    stop,
    write_parquet_file,
    write_tables,
)

MARK = date(2024, 1, 31)
RUN_DATE = date(2024, 2, 7)
LOAD_STEPS = ("append_missing", "write_rejects", "write_snapshot", "write_mark")
FETCHED_AT = datetime(2024, 2, 7, 6)

STORED_LISTENS = [
    ("ann", "Abel", "Old", second("2024-01-10")),
    ("ann", "Abel", "Old", second("2024-01-10")),
    ("ann", "Abel", "Old", second("2024-01-20")),
    ("ann", "Abel", "Known", second("2024-01-31 08:00")),
]


def entry(title, played_at, now_playing=False):
    return "Abel", title, played_at and datetime.fromisoformat(played_at), now_playing


ENTRIES = [
    entry("Playing", None, True),
    entry("Too new", "2024-02-07"),
    entry("Second", "2024-02-06 10:01:40"),
    entry("First", "2024-02-06 10:00"),
    entry("First", "2024-02-06 10:00"),
    entry(None, "2024-02-05"),
    entry("Timeless", None),
    entry("Known", "2024-01-31 08:00"),
    entry("At the mark", "2024-01-31"),
    entry("Late", "2024-01-20 12:00"),
]
PAGES = [
    (1, "ann", 1, 1, FETCHED_AT, None, ENTRIES),
    (2, "bob", 1, 2, FETCHED_AT, None, [entry("Withdrawn", "2024-02-01")]),
    (2, "bob", 2, None, FETCHED_AT, "down", None),
    (3, "cat", 1, 1, FETCHED_AT, None, [entry("Stranger", "2024-02-02")]),
]
EXPECTED_TITLE_COUNTS = Counter(
    ["Old"] * 3 + ["Known", "At the mark", "First", "Second", "Stranger"]
)


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("delivery"),
        listens=STORED_LISTENS,
        history_pages=PAGES,
        track_info=[
            ("Abel", title, "ABEL", title, ["rock"], 100)
            for title in ("First", "Second")
        ],
        tracks=[("abel", "first", "jazz", 77, MARK)],
        friends=[("bob", "ann"), ("ann", "cat")],
        ingestion_state=[("31-1-2024",)],
    )


@pytest.fixture
def warehouse(spark, delivery, tmp_path):
    return import_history(spark, delivery, str(tmp_path))


def count_history_titles(spark, warehouse):
    return Counter(
        row.title for row in read_history(spark, warehouse.history).collect()
    )


def test_load_writes_plays_rejects_catalog_and_watermark_idempotently(
    spark, delivery, warehouse
):
    imported_files = read_data_files(warehouse.history)
    load.load_delivery(spark, delivery, warehouse.root, RUN_DATE)

    assert count_history_titles(spark, warehouse) == EXPECTED_TITLE_COUNTS
    assert read_data_files(warehouse.history).items() >= imported_files.items()
    assert Path(warehouse.history, "year=2024/month=2/day=6").is_dir()
    assert Path(warehouse.mark).read_text() == "7-2-2024\n"
    assert dict(
        read_rejects(spark, warehouse.rejects).select("reason", "title").collect()
    ) == {
        "now_playing": "Playing",
        "after_window": "Too new",
        "no_song": None,
        "no_time": "Timeless",
        "before_mark": "Late",
        "fetch_failed": "Withdrawn",
        "page_failed": None,
    }
    snapshot_df = read_snapshot(spark, warehouse.catalog, RUN_DATE)
    songs = collect_row_counts(snapshot_df, "artist", "title", "genre", "duration")
    assert songs.total() == len(EXPECTED_TITLE_COUNTS)
    assert songs.keys() >= {
        ("ABEL", "First", "rock", 100),
        ("Abel", "Old", "no-genre", -1),
    }

    loaded_files = read_data_files(warehouse.root)
    load.load_delivery(spark, delivery, warehouse.root, RUN_DATE)
    load.load_pages(Dataset(spark, delivery).pages(), warehouse, date(2024, 2, 3))
    assert read_data_files(warehouse.root) == loaded_files


def test_load_supports_crawl_filter_and_catalog_carry_over(spark, delivery, warehouse):
    import_catalog(spark, delivery, warehouse.root)
    load.load_delivery(
        spark, delivery, warehouse.root, RUN_DATE, "bob", depth=1, carry_over=True
    )
    assert count_history_titles(spark, warehouse) == EXPECTED_TITLE_COUNTS - Counter(
        ["Stranger"]
    )
    songs = collect_row_counts(
        read_snapshot(spark, warehouse.catalog, RUN_DATE), "title", "genre", "source"
    )
    assert songs.keys() >= {
        ("First", "jazz", "carried"),
        ("Second", "rock", "looked_up"),
    }


def test_initial_load_requires_no_existing_state(spark, delivery, tmp_path):
    warehouse = Warehouse(str(tmp_path / "new"))
    load.load_delivery(spark, delivery, warehouse.root, RUN_DATE)
    assert count_history_titles(spark, warehouse) == EXPECTED_TITLE_COUNTS - Counter(
        Old=3
    ) + Counter(["Late"])
    assert read_watermark(spark, warehouse.mark) == RUN_DATE


@pytest.mark.parametrize("step", LOAD_STEPS)
def test_failed_load_preserves_watermark_and_recovers_on_rerun(
    spark, delivery, warehouse, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(load, step, stop)
        load.load_delivery(spark, delivery, warehouse.root, RUN_DATE)
    assert read_watermark(spark, warehouse.mark) == MARK

    load.load_delivery(spark, delivery, warehouse.root, RUN_DATE)
    assert count_history_titles(spark, warehouse) == EXPECTED_TITLE_COUNTS
    assert read_rejects(spark, warehouse.rejects).count() == 7
    assert read_snapshot(spark, warehouse.catalog, RUN_DATE).count() == len(
        EXPECTED_TITLE_COUNTS
    )
    assert read_watermark(spark, warehouse.mark) == RUN_DATE


def test_late_arriving_plays_modify_only_their_partition(spark, delivery, warehouse):
    files_before = read_data_files(warehouse.root)
    for _ in range(2):
        load.merge_late_plays(Dataset(spark, delivery).pages(), warehouse, RUN_DATE)
    files_after = read_data_files(warehouse.root)
    assert files_after.items() >= files_before.items()
    (added_file,) = files_after.keys() - files_before.keys()
    assert added_file.startswith("raw/listens/year=2024/month=1/day=20/")


def test_nothing_is_published_after_failed_load(
    spark, delivery, warehouse, monkeypatch
):
    monkeypatch.setattr(load, "store_plays", stop)
    with pytest.raises(SimulatedJobFailure):
        daily.run_day(spark, warehouse.root, RUN_DATE, delivery)
    assert not Path(warehouse.attributes).exists()


def test_daily_rerun_after_partial_failure_writes_no_duplicates(
    spark, delivery, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(daily, "publish_genre_listens", stop)
        daily.run_day(spark, warehouse.root, RUN_DATE, delivery)
    daily.run_day(spark, warehouse.root, RUN_DATE, delivery)
    metrics_df = daily.measure_outputs(spark, warehouse.root, RUN_DATE)
    assert {row.output: row[1:] for row in metrics_df.collect()} == {
        "listens": (8, 2),
        "catalog": (6, 196),
        "chart_daily": (2, 2),
        "chart_weekly": (5, 5),
        "chart_monthly": (6, 8),
        "chart_all": (6, 8),
        "genre_daily": (0, 0),
        "genre_weekly": (0, 0),
        "sessions": (2, 200),
    }


def test_import_fails_if_history_exists(spark, delivery, warehouse):
    with pytest.raises(FileExistsError):
        import_history(spark, delivery, warehouse.root)


def test_imports_legacy_installation(spark, tmp_path):
    partition = "year=2024/month=1/day=31"
    write_parquet_file(
        tmp_path / f"plays/username=007/{partition}/part.parquet",
        "artist string, title string, startSong bigint, date date",
        [("Abel", "Tide", second("2024-01-31"), MARK)],
    )
    write_parquet_file(
        tmp_path / f"songs/{partition}/part.parquet",
        "title string, artist string, genre string, duration bigint, date date",
        [("Tide", "Abel", "rock", 200, MARK)],
    )
    create_dataframe(spark, schemas.STATE, [("31-1-2024",)]).write.text(
        str(tmp_path / "state")
    )

    paths = (str(tmp_path / name) for name in ("plays", "songs", "state", "root"))
    warehouse = import_legacy(spark, *paths)
    plays = collect_row_counts(read_listens(spark, warehouse.history))
    assert list(plays) == [("007", "Abel", "Tide", second("2024-01-31"))]
    songs = collect_row_counts(
        read_snapshot(spark, warehouse.catalog, MARK), "artist", "title", "duration"
    )
    assert list(songs) == [("Abel", "Tide", 200)]
    assert read_watermark(spark, warehouse.mark) == MARK


@pytest.mark.parametrize(
    ("table", "rewrite", "read"),
    [
        ("listens", compact_history, read_compacted),
        ("tracks", repair_catalog, read_repaired),
    ],
)
def test_rewrite_row_counts_reconcile_with_source(
    spark, awkward, tmp_path, table, rewrite, read
):
    source_path = Dataset(spark, awkward).path(table)
    first_path, second_path, rejects_path = (
        str(tmp_path / name) for name in ("once", "twice", "rejects")
    )
    rewrite(spark, source_path, first_path, rejects_path)
    valid_count = sum(row.copies for row in read(spark, first_path).collect())
    assert (
        valid_count + spark.read.parquet(rejects_path).count()
        == spark.read.parquet(source_path).count()
    )

    rewrite(spark, first_path, second_path, str(tmp_path / "more-rejects"))
    first_df, second_df = (
        read(spark, path).drop("copies", "conflict")
        for path in (first_path, second_path)
    )
    assert collect_row_counts(first_df) == collect_row_counts(second_df)
    with pytest.raises(FileExistsError):
        rewrite(spark, first_path, first_path, str(tmp_path / "unused"))
