"""Tests for pruning songs before counting listeners for the canonical charts."""

from playlore.charts import rankings
from playlore.schemas import LISTENS, TRACK_INFO
from playlore.sources.dataset import REPORT_DATE
from tests.support import create_dataframe, collect_row_counts


def test_listener_count_skips_songs_with_too_few_rows_to_chart(spark, monkeypatch):
    counted_titles = set()
    original_count_by_period = rankings.count_by_period

    def spy_count_by_period(plays, keys, run_date):
        if "username" in keys:
            counted_titles.update(
                title for (title,) in collect_row_counts(plays, "title_key")
            )
        return original_count_by_period(plays, keys, run_date)

    monkeypatch.setattr(rankings, "count_by_period", spy_count_by_period)
    rows = [(user, "Abel", f"loop {n % 4}", n) for user in "ab" for n in range(40)]
    rows += [(user, "Abel", "loved", 1) for user in "abc"] + [("a", "Abel", "rare", 1)]
    listens = create_dataframe(spark, LISTENS, rows)
    track_info = create_dataframe(spark, TRACK_INFO, [])
    chart = rankings.build_canonical_charts(listens, track_info, REPORT_DATE, size=1)
    assert collect_row_counts(chart) == {("all", 1, "abel", "loved", 3, 3, 1): 1}
    assert "rare" not in counted_titles
