"""Tests for the number of times the session store shuffles plays."""

from playlore.sessions.store import SessionStore
from playlore.sources.dataset import Dataset
from playlore.storage.versioned import VersionedTable
from tests.footprint.plans import get_shuffles
from tests.support import settings


def test_sessionizing_new_weeks_shuffles_plays_once(
    spark, awkward, tmp_path, monkeypatch
):
    shuffle_inputs = []
    original_write = VersionedTable._write

    def spy_write(table, df, directory):
        if "inner_breaks" in df.columns:
            shuffle_inputs.extend(columns for columns, _ in get_shuffles(df))
        original_write(table, df, directory)

    monkeypatch.setattr(VersionedTable, "_write", spy_write)
    dataset = Dataset(spark, awkward)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        SessionStore(spark, str(tmp_path)).merge(
            dataset.listens(), dataset.snapshot(), "first"
        )
    assert sum("title" in columns for columns in shuffle_inputs) == 1
