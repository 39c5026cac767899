"""Tests that incrementally updated tables match a full recompute."""

from datetime import date

from playlore.catalog.sql import CATALOG_UPSERT
from playlore.catalog.versions import CurrentCatalog
from playlore.charts.sql import EXACT_SONG_PLAYS
from playlore.charts.totals import SongTotals
from playlore.sources.dataset import Dataset
from tests.awkward import SNAPSHOT_DATES
from tests.support import assert_same_rows, run_duckdb_sql


def test_snapshot_upserts_are_order_independent_and_idempotent(
    spark, awkward, tmp_path
):
    dataset = Dataset(spark, awkward)
    catalog = CurrentCatalog(spark, str(tmp_path))
    for index in (2, 3, 0, 2, 1):
        catalog.upsert(dataset.snapshot(SNAPSHOT_DATES[index]), SNAPSHOT_DATES[index])
    assert_same_rows(catalog.read(), run_duckdb_sql(CATALOG_UPSERT, awkward))


def test_all_time_chart_from_totals_counts_redelivered_batch_once(
    spark, awkward, tmp_path
):
    dataset = Dataset(spark, awkward)
    cutoff = date(2024, 1, 1)
    batches = {
        "older": dataset.listens(until=cutoff),
        "newer": dataset.listens(since=cutoff),
    }
    for batch_id in ("older", "newer", "older"):
        SongTotals(spark, str(tmp_path)).merge(batches[batch_id], batch_id)
    chart = SongTotals(spark, str(tmp_path)).chart(5).select("artist", "title", "plays")
    top_songs_sql = (
        f"FROM ({EXACT_SONG_PLAYS}) ORDER BY plays DESC, artist, title LIMIT 5"
    )
    assert_same_rows(chart, run_duckdb_sql(top_songs_sql, awkward))
