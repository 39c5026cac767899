"""Tests for the files published by the chart, genre and session jobs."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from playlore import schemas
from playlore.charts.songs import backfill_charts, publish_charts, read_charts
from playlore.genres.popular import publish_genre_listens, read_genre_listens
from playlore.sessions.publish import publish_sessions, read_sessions
from playlore.storage.snapshots import MissingSnapshotError
from tests.support import (
    read_data_files,
    collect_row_counts,
    second,
    write_parquet_file,
)

RUN_DATE = date(2024, 1, 31)
NEXT_DATE = date(2024, 2, 1)
YESTERDAY = second("2024-01-30")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def history(spark, tmp_path):
    songs = [
        ("A", "x"),
        ("a", "X"),
        ("A", "y|z"),
        ("A", "y|z"),
        ("A", "y|z"),
        ("b", None),
    ]
    rows = [("ann", *song, YESTERDAY + 100 * index) for index, song in enumerate(songs)]
    return write_parquet_file(tmp_path / "listens.parquet", schemas.LISTENS, rows)


@pytest.fixture
def catalog(spark, tmp_path):
    songs = [
        ("a", "x", "r&b/soul", 100),
        ("A", "X", "r&b/soul", 100),
        ("a", "y|z", "pop", 100),
    ]
    rows = [(*song, day) for song in songs for day in (RUN_DATE, NEXT_DATE)]
    return write_parquet_file(tmp_path / "tracks.parquet", schemas.TRACKS, rows)


def read_texts_by_folder(output: str) -> dict[str, str]:
    files = read_data_files(output)
    texts = {
        str(Path(path).parent): content.decode() for path, content in files.items()
    }
    assert len(texts) == len(files), "a folder holds several files"
    return texts


def read_run_files(output: str, run_date: date) -> dict[str, bytes]:
    files = {
        path: data
        for path, data in read_data_files(output).items()
        if f"={run_date}/" in path
    }
    assert files
    return files


def test_writes_one_sorted_chart_file_per_period(spark, history, output):
    publish_charts(spark, history, output, RUN_DATE, size=3)
    expected_chart = 'artist|title|count\nA|"y|z"|3\nA|x|1\na|X|1\n'
    assert read_texts_by_folder(output) == {
        f"most_listened_song={period}/data=2024-01-31": expected_chart
        for period in ("daily", "weekly", "monthly", "all")
    }


def test_genres_unsafe_for_partition_paths_round_trip(spark, tmp_path, output):
    genres = [
        "é" * 150,
        "g/" * 70,
        "x" * 249,
        "__HIVE_DEFAULT_PARTITION__",
        "~sha256-1",
        "\0",
        "",
    ]
    songs = [
        ("a", str(index), genre, 100, RUN_DATE) for index, genre in enumerate(genres)
    ]
    plays = [("ann", "a", str(index), YESTERDAY) for index in range(len(genres))]
    history = write_parquet_file(tmp_path / "plays.parquet", schemas.LISTENS, plays)
    catalog = write_parquet_file(tmp_path / "songs.parquet", schemas.TRACKS, songs)
    publish_genre_listens(spark, history, catalog, output, RUN_DATE, threshold=0)
    published = collect_row_counts(
        read_genre_listens(spark, output, RUN_DATE), "title", "genre"
    )
    assert published == {(str(index), genre): 2 for index, genre in enumerate(genres)}
    assert list(Path(output).rglob(f"genre={'x' * 249}"))


@pytest.mark.parametrize("publish", [publish_genre_listens, publish_sessions])
def test_publishing_requires_complete_snapshot(
    spark, history, tmp_path, output, publish
):
    with pytest.raises(MissingSnapshotError):
        publish(spark, history, str(tmp_path / "stored"), output, RUN_DATE)
    uncommitted_file = tmp_path / "stored/year=2024/month=1/day=31/part.parquet"
    write_parquet_file(
        uncommitted_file, schemas.TRACKS, [("a", "x", "pop", 100, RUN_DATE)]
    )
    with pytest.raises(MissingSnapshotError):
        publish(spark, history, str(tmp_path / "stored"), output, RUN_DATE)
    assert not Path(output).exists()


def test_chart_rerun_with_empty_input_clears_only_its_run_date(
    spark, history, output, empty
):
    backfill_charts(spark, history, output, RUN_DATE, NEXT_DATE)
    next_date_files = read_run_files(output, NEXT_DATE)
    publish_charts(spark, f"{empty}/listens.parquet", output, RUN_DATE)
    assert read_run_files(output, NEXT_DATE) == next_date_files
    assert collect_row_counts(read_charts(spark, output), "data") == {(NEXT_DATE,): 12}


def test_backfill_rejects_reversed_date_range(spark, history, output):
    with pytest.raises(ValueError, match="lies after"):
        backfill_charts(spark, history, output, NEXT_DATE, RUN_DATE)


def test_genre_output_is_partitioned_and_overwritten_by_run_date(
    spark, history, catalog, output
):
    for run_date in (RUN_DATE, NEXT_DATE):
        publish_genre_listens(spark, history, catalog, output, run_date, threshold=1)
    folder = "most_listened_song_genre=daily/data=2024-01-31/genre=r&b%2Fsoul"
    header, *lines = read_texts_by_folder(output)[folder].splitlines()
    assert (header, sorted(lines)) == ("title|count", ["X|2", "x|2"])

    next_date_files = read_run_files(output, NEXT_DATE)
    publish_genre_listens(spark, history, catalog, output, RUN_DATE, threshold=2)
    assert read_run_files(output, NEXT_DATE) == next_date_files
    assert collect_row_counts(read_genre_listens(spark, output, RUN_DATE)) == {
        (period, "pop", "y|z", 3, RUN_DATE): 3 for period in ("daily", "weekly")
    }


def test_duplicate_catalog_rows_multiply_plays_in_legacy_mode(
    spark, history, catalog, output
):
    publish_genre_listens(
        spark, history, catalog, output, RUN_DATE, threshold=3, legacy=True
    )
    published = read_genre_listens(spark, output, RUN_DATE).where("period = 'daily'")
    assert collect_row_counts(published, "title", "count") == Counter(
        [("x", 4), ("X", 4)] * 2
    )


def test_session_rerun_overwrites_only_its_run_date(spark, history, catalog, output):
    for run_date in (RUN_DATE, NEXT_DATE):
        publish_sessions(spark, history, catalog, output, run_date)
    assert Path(output, "listening_session/data=2024-01-31").is_dir()
    publish_sessions(spark, history, catalog, output, RUN_DATE, min_plays=6)
    assert read_sessions(spark, output, RUN_DATE).count() == 0
    assert read_sessions(spark, output, NEXT_DATE).count() == 5
