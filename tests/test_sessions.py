"""Tests for sessionization and the incremental session store, using handcrafted plays."""

from collections import defaultdict
from datetime import date

import pytest

from playlore import schemas
from playlore.sessions.publish import session_plays
from playlore.sessions.store import SessionStore
from tests.support import create_dataframe, collect_row_counts, second

# Every song lasts 100 seconds; a user's plays get the titles t1, t2 and so on.
START_TIMES_BY_USER = {
    "edges": [100, 210, 300, 411, 500, 600],
    "lone start": [0, 500, 600],
    "single": [0],
    "same second": [0, 100, 900, 900, 1_005],
}
# Monday at 00:00, so that sessions cross both a day and a week boundary.
MIDNIGHT = second("2024-01-29")


@pytest.fixture(scope="module")
def snapshot(spark):
    songs = [
        ("Abel", f"t{index}", "rock", 100, date(2024, 1, 31)) for index in range(1, 7)
    ]
    return create_dataframe(spark, schemas.TRACKS, songs)


def cut(spark, snapshot, **options) -> dict[str, dict[int, str]]:
    rows = [
        (user, "abel", f"T{index}", start)
        for user, start_times in START_TIMES_BY_USER.items()
        for index, start in enumerate(start_times, 1)
    ]
    plays = session_plays(
        create_dataframe(spark, schemas.LISTENS, rows * 2), snapshot, **options
    )
    sessions = defaultdict(lambda: defaultdict(str))
    for play in sorted(plays.collect(), key=lambda play: play.title):
        sessions[play.username][play.session] += play.title
    return sessions


def test_gap_or_overlap_over_ten_seconds_starts_new_session(spark, snapshot):
    assert cut(spark, snapshot) == {
        "edges": {1: "t1t2t3", 3: "t5t6"},
        "lone start": {2: "t2t3"},
        "same second": {1: "t1t2", 3: "t3t4t5"},
    }


def test_legacy_sessions_are_zero_indexed_and_drop_first_play(spark, snapshot):
    assert cut(spark, snapshot, legacy=True) == {
        "edges": {0: "t2t3", 2: "t5t6"},
        "lone start": {1: "t2t3"},
        "same second": {2: "t3t4t5"},
    }


def test_tolerance_and_min_plays_are_configurable(spark, snapshot):
    assert cut(spark, snapshot, tolerance=11, min_plays=4) == {
        "edges": {1: "t1t2t3t4t5t6"}
    }


def test_later_batches_extend_merge_split_and_renumber_sessions(
    spark, snapshot, tmp_path
):
    def merge_batch(batch_id: str, *plays: tuple[str, int]) -> list[tuple]:
        store = SessionStore(spark, str(tmp_path))
        rows = [(user, "Abel", "t1", MIDNIGHT + offset) for user, offset in plays]
        store.merge(create_dataframe(spark, schemas.LISTENS, rows), snapshot, batch_id)
        return sorted(
            (row.username, row.session, row.session_start - MIDNIGHT, row.plays)
            for row in store.read().collect()
        )

    bob_session = ("bob", 1, 0, 2)
    first_batch = [
        ("ann", -250),
        ("ann", -150),
        ("ann", 50),
        ("ann", 150),
        ("bob", 0),
        ("bob", 100),
    ]
    assert merge_batch("first", *first_batch) == [
        ("ann", 1, -250, 2),
        ("ann", 2, 50, 2),
        bob_session,
    ]
    assert merge_batch("joining", ("ann", -50), ("ann", 250)) == [
        ("ann", 1, -250, 6),
        bob_session,
    ]
    split_sessions = [("ann", 2, -250, 3), ("ann", 4, 50, 3), bob_session]
    assert merge_batch("splitting", ("ann", 0), ("ann", -MIDNIGHT)) == split_sessions
    assert merge_batch("first-again", *first_batch) == split_sessions


def test_merging_new_day_does_not_read_or_rewrite_earlier_weeks(
    spark, snapshot, tmp_path
):
    def merge_batch(batch_id: str, *offsets: int) -> None:
        rows = [
            (user, "Abel", "t1", MIDNIGHT + offset)
            for user in "abc"
            for offset in offsets
        ]
        store.merge(create_dataframe(spark, schemas.LISTENS, rows), snapshot, batch_id)

    store = SessionStore(spark, str(tmp_path))
    week_seconds = 7 * 86_400
    merge_batch("old", -3 * week_seconds, -3 * week_seconds + 100, -2 * week_seconds)
    weekly_files = {
        path: path.read_bytes() for path in tmp_path.glob("*/*/part=[0-9]*/*.parquet")
    }
    # Corrupt these files so that any attempt to read them fails.
    for path in weekly_files:
        path.write_text("not Parquet")
    merge_batch("sunday", -100)
    merge_batch("monday", 0, 5_000, 5_100)
    for path, content in weekly_files.items():
        assert path.read_text() == "not Parquet"
        path.write_bytes(content)

    sessions = [
        (1, MIDNIGHT - 3 * week_seconds),
        (3, MIDNIGHT - 100),
        (4, MIDNIGHT + 5_000),
    ]
    assert collect_row_counts(
        store.read(), "session", "session_start"
    ) == dict.fromkeys(sessions, 3)
