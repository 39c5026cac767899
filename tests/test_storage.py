"""Tests for the storage layer: round trips, idempotent reruns and failure recovery."""

import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playlore import schemas
from playlore.session import run_concurrently
from playlore.storage.changelog import ChangeLog
from playlore.storage.delimited import read_delimited, write_delimited
from playlore.storage.files import write_text
from playlore.storage.history import append_listens, append_missing, read_listens
from playlore.storage.mark import read_watermark, write_mark
from playlore.storage.scratch import SHARED_FOLDER_SETTING, materialize, temporary
from playlore.storage.snapshots import read_snapshots, write_snapshot
from playlore.storage.versioned import VersionedTable
from tests.awkward import TITLES
from tests.support import read_data_files, create_dataframe, collect_row_counts

KEY_VALUE_SCHEMA = "key int, value bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value"))


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, F.col("key") % 2)
    table.append(
        "first", create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, 10), (2, 20), (3, 30)])
    )
    return table


def test_delimited_files_round_trip_arbitrary_text(spark, tmp_path):
    schema = "a string, b string, n int"
    texts = [*TITLES, None, "\\N", " both "]
    rows = [(a, b, 1) for a in texts for b in texts]
    write_delimited(create_dataframe(spark, schema, rows).write, str(tmp_path))
    assert collect_row_counts(
        read_delimited(spark, str(tmp_path), [str(tmp_path)], schema)
    ) == Counter(rows)


def test_watermark_is_stored_as_single_unpadded_date(spark, tmp_path):
    path = tmp_path / "state"
    assert read_watermark(spark, str(path)) == date(1970, 1, 1)
    for day in (date(2024, 1, 31), date(2024, 2, 7)):
        write_mark(spark, str(path), day)
        assert read_watermark(spark, str(path)) == day
    assert path.read_text() == "7-2-2024\n"


def test_snapshot_overwrites_only_its_date_partition(spark, tmp_path):
    for title, day in (("old", 1), ("outdated", 2), ("new", 2)):
        write_snapshot(
            create_dataframe(spark, "title string", [(title,)]),
            str(tmp_path),
            date(2024, 1, day),
        )
    stored = collect_row_counts(read_snapshots(spark, str(tmp_path)), "title", "day")
    assert stored == Counter([("old", 1), ("new", 2)])


def test_append_does_not_commit_task_output_left_by_killed_job(spark, tmp_path):
    plays = create_dataframe(spark, schemas.LISTENS, [("ann", "Abel", "Tide", 5)])
    append_listens(plays, str(tmp_path / "sample"))
    history_path = tmp_path / "history"
    shutil.copytree(
        tmp_path / "sample", history_path / "_temporary/0/task_1_0001_m_000000"
    )
    append_missing(plays, str(history_path))
    assert read_listens(spark, str(history_path)).count() == 1


def test_materialize_writes_to_shared_folder(spark):
    shared_uri = Path(spark.conf.get(SHARED_FOLDER_SETTING)).as_uri()
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(path.startswith(shared_uri) for path in paths)


def test_temporary_table_is_deleted_on_context_exit(spark):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    paths_before = set(shared_folder.iterdir())
    with temporary(spark.range(3)) as df:
        assert df.count() == 3
    assert set(shared_folder.iterdir()) == paths_before


def test_merge_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read([0]).inputFiles()
    table.merge(
        "second", create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, 1), (5, 50)]), add_up
    )
    assert dict(table.read().collect()) == {1: 11, 2: 20, 3: 30, 5: 50}
    assert table.read([0]).inputFiles() == unaffected_files


def test_batch_is_idempotent_across_writers(spark, tmp_path, table):
    files_before = read_data_files(tmp_path)
    reopened = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, F.col("key") % 2)
    reopened.merge(
        "first", create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, 10)]), add_up
    )
    assert read_data_files(tmp_path) == files_before


def test_failed_merge_leaves_table_readable_and_can_be_retried(spark, table):
    updates = create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, 1)])
    with pytest.raises(PySparkException, match="stopped"):
        table.merge(
            "second", updates, lambda df: df.where(F.raise_error("stopped").isNull())
        )
    assert dict(table.read().collect()) == {1: 10, 2: 20, 3: 30}
    table.merge("second", updates, add_up)
    assert dict(table.read().collect()) == {1: 11, 2: 20, 3: 30}


def test_replace_with_empty_dataframe_deletes_matching_keys(spark, table):
    table.replace(
        "second",
        create_dataframe(spark, "key int", [(2,), (3,)]),
        create_dataframe(spark, KEY_VALUE_SCHEMA, []),
    )
    assert dict(table.read().collect()) == {1: 10}


def test_append_compacts_fragmented_partition(spark, table, monkeypatch):
    monkeypatch.setattr("playlore.storage.versioned.MAX_FOLDERS", 2)
    for key in (4, 6):
        table.append(
            f"key-{key}", create_dataframe(spark, KEY_VALUE_SCHEMA, [(key, 0)])
        )
    assert dict(table.read([0]).collect()) == {2: 20, 4: 0, 6: 0}
    assert len(table.read([0]).inputFiles()) == 1


def test_writer_does_not_delete_files_from_earlier_runs(spark, tmp_path, table):
    (original_folder,) = tmp_path.glob("rows-*")
    reopened = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, F.col("key") % 2)
    for index in range(4):
        reopened.rewrite(
            f"rewrite-{index}", create_dataframe(spark, KEY_VALUE_SCHEMA, [(1, index)])
        )
    assert str(original_folder) in reopened.unused_folders()
    # Apart from the original folder, only the current and previous versions are retained.
    assert len(list(tmp_path.glob("rows-*"))) == 3


def test_stale_version_hint_does_not_hide_versions_or_batches(spark, table, tmp_path):
    table.append("second", create_dataframe(spark, KEY_VALUE_SCHEMA, [(4, 40)]))
    write_text(spark, str(tmp_path / "manifests/hint"), "0")
    assert table.read().count() == 4
    assert [table.has_applied(name) for name in ("first", "second", "third")] == [
        True,
        True,
        False,
    ]


def test_change_log_returns_latest_rows_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("playlore.storage.versioned.MAX_FOLDERS", 2)
    log = ChangeLog(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    for index, rows in enumerate([[(1, 9), (2, 9)], [(1, 5)], [(2, 1), (3, 1)]]):
        log.upsert(f"batch-{index}", create_dataframe(spark, KEY_VALUE_SCHEMA, rows))
        expected.update(rows)
        assert sorted(log.read().collect()) == sorted(expected.items())


def test_rejects_path_traversal_in_batch_name(spark, table):
    with pytest.raises(ValueError, match="batch name"):
        table.append("../outside", create_dataframe(spark, KEY_VALUE_SCHEMA, []))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
