"""Tests comparing approximate queries with exact results."""

from bisect import bisect_left, bisect_right

import pandas as pd
import pytest

from playlore.audience.queries import approx_similar_listeners
from playlore.audience.sql import EXACT_SIMILAR_LISTENERS
from playlore.charts.queries import approx_heavy_songs, approx_song_listeners
from playlore.charts.sql import EXACT_SONG_LISTENERS, EXACT_SONG_PLAYS
from playlore.genres.queries import approx_genre_audience
from playlore.genres.sql import EXACT_GENRE_AUDIENCE
from playlore.graph.queries import approx_crawl_reach
from playlore.graph.sql import EXACT_CRAWL_REACH
from playlore.sessions.queries import approx_session_quantiles
from playlore.sessions.sql import SORTED_SESSION_LENGTHS
from tests.support import run_duckdb_sql, get_test_data_folder


@pytest.fixture(params=["exported", "awkward"])
def folder(request, awkward):
    return awkward if request.param == "awkward" else get_test_data_folder("sf0.1")


def join_with_exact(
    approx_df, exact_sql: str, folder: str, join_keys: list[str]
) -> pd.DataFrame:
    """Outer join approximate and exact results, suffixing overlapping exact columns with ``_exact``."""
    exact_pdf = run_duckdb_sql(exact_sql, folder).to_pandas()
    approx_pdf = approx_df.toArrow().to_pandas()
    return approx_pdf.merge(
        exact_pdf, "outer", join_keys, suffixes=("", "_exact"), validate="1:1"
    )


def fraction_within_tolerance(
    joined_pdf: pd.DataFrame, column: str, rel_tol: float, abs_tol: int
) -> float:
    exact = joined_pdf[f"{column}_exact"]
    return (
        (joined_pdf[column] - exact).abs() <= (exact * rel_tol).clip(lower=abs_tol)
    ).mean()


def test_song_listeners(spark, folder):
    join_keys = ["period", "artist_key", "title_key"]
    joined_pdf = join_with_exact(
        approx_song_listeners(spark, folder), EXACT_SONG_LISTENERS, folder, join_keys
    )
    assert joined_pdf.plays.equals(joined_pdf.plays_exact)
    assert joined_pdf.listeners.between(1, joined_pdf.plays).all()
    assert fraction_within_tolerance(joined_pdf, "listeners", 0.05, 2) == 1


def test_genre_audiences(spark, folder):
    approx_df = approx_genre_audience(spark, folder)
    joined_pdf = join_with_exact(
        approx_df, EXACT_GENRE_AUDIENCE, folder, ["genre", "date"]
    )
    for window in ("daily", "weekly", "monthly"):
        assert fraction_within_tolerance(joined_pdf, window, 0.05, 2) == 1


def test_crawl_reach(spark, folder):
    joined_pdf = join_with_exact(
        approx_crawl_reach(spark, folder), EXACT_CRAWL_REACH, folder, ["username"]
    )
    assert joined_pdf.reach_1.equals(joined_pdf.reach_1_exact)
    assert (joined_pdf.reach_3[joined_pdf.reach_1 == 1] == 1).all()
    for column in ("reach_2", "reach_3"):
        assert fraction_within_tolerance(joined_pdf, column, 0.1, 2) >= 0.99
        assert fraction_within_tolerance(joined_pdf, column, 0.3, 5) == 1


def test_heavy_hitter_songs(spark, folder):
    approx_df = approx_heavy_songs(spark, folder)
    joined_pdf = join_with_exact(
        approx_df, EXACT_SONG_PLAYS, folder, ["artist", "title"]
    )
    total_plays = joined_pdf.plays.sum()
    is_reported = joined_pdf.estimate.notna()
    assert is_reported[joined_pdf.plays >= total_plays / 1_000].all()
    joined_pdf = joined_pdf[is_reported]
    assert len(joined_pdf) and (joined_pdf.total == total_plays).all()
    assert (joined_pdf.plays >= total_plays / 2_000).all()
    assert ((joined_pdf.estimate - joined_pdf.plays).abs() <= total_plays / 2_000).all()


def test_session_quantiles(spark, folder):
    exact_rows = run_duckdb_sql(SORTED_SESSION_LENGTHS, folder).to_pylist()
    lengths_by_week = {row["week_start"]: row["lengths"] for row in exact_rows}
    approx_rows = approx_session_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in approx_rows) == [
        (w, p) for w in sorted(lengths_by_week) for p in (50, 90, 99)
    ]
    for week, percentile, session_count, seconds in approx_rows:
        lengths = lengths_by_week[week]
        assert session_count == len(lengths) and seconds in lengths
        min_rank = bisect_left(lengths, seconds) + 1
        max_rank = bisect_right(lengths, seconds)
        tolerance = 0.005 * session_count + 1
        assert (
            min_rank - tolerance
            <= session_count * percentile / 100
            <= max_rank + tolerance
        )


def test_similar_listeners(spark, folder):
    approx_df = approx_similar_listeners(spark, folder)
    joined_pdf = join_with_exact(
        approx_df, EXACT_SIMILAR_LISTENERS, folder, ["user_a", "user_b"]
    )
    is_found = joined_pdf.shared.notna()
    assert is_found.mean() >= 0.95
    assert is_found[joined_pdf.similarity_exact == 1].all()
    found_pdf = joined_pdf[is_found]
    assert (found_pdf.shared == found_pdf.shared_exact).all()
    assert found_pdf.similarity.tolist() == pytest.approx(
        found_pdf.similarity_exact.tolist()
    )
