"""Tests that compare reports on small inputs with hand-computed results."""

from collections import Counter
from datetime import date, datetime

import pytest

from playlore.cli import discover_queries
from tests.support import collect_row_counts, second, write_tables

DEC_15, JAN_24, JAN_30, JAN_31 = date(2023, 12, 15), *(
    date(2024, 1, d) for d in (24, 30, 31)
)
MIDNIGHT = second("2024-01-31")
TRACKS = [
    ("Abel", "Tide", "rock", 100, DEC_15),
    ("ABEL", "Tide", "folk", 100, JAN_24),
    ("abel", "tide", "jazz", 90, JAN_24),
    ("Abel", "Tide", "no-genre", -1, JAN_30),
    ("Abel", "Tide", "rock", 100, JAN_31),
    ("Abel", "Gone", "pop", 50, JAN_24),
    ("Abel", "Long", "no-genre", 4_000, JAN_24),
    ("Abel", "LONG", "no-genre", 4_000, JAN_31),
    ("Abel", "New", "pop", 0, JAN_31),
]
# Ann's two plays overlap by 60 seconds and cross midnight; Bob's runs into the second hour.
OVERLAPPING_LISTENS = [
    ("ann", "Abel", "Tide", MIDNIGHT - 70),
    ("ann", "abel", "TIDE", MIDNIGHT - 70),
    ("ann", "Abel", "Tide", MIDNIGHT - 30),
    ("bob", "Abel", "Long", MIDNIGHT + 30),
    ("bob", "Abel", "New", MIDNIGHT),
]


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def test_chart_movers(report):
    titles_by_day = {1: "aab", 8: "abbc", 15: "b", 22: "cca"}
    listens = [
        ("ann", "x", t, second(f"2024-01-{d:02}"))
        for d in titles_by_day
        for t in titles_by_day[d]
    ]
    movers = report("chart_movers", listens=listens).selectExpr(
        "day(week_start)",
        "title",
        "previous_position",
        "peak",
        "weeks_on_chart",
        "movement",
    )
    assert sorted(collect_row_counts(movers).elements()) == [
        (1, "a", None, 1, 1, "new"),
        (1, "b", None, 2, 1, "new"),
        (8, "a", 1, 1, 2, "down"),
        (8, "b", 2, 1, 2, "up"),
        (8, "c", None, 3, 1, "new"),
        (15, "b", 1, 1, 3, "same"),
        (22, "a", None, 1, 3, "re-entry"),
        (22, "c", None, 1, 2, "re-entry"),
    ]


def test_catalog_history(report):
    assert sorted(
        collect_row_counts(report("catalog_history", tracks=TRACKS)).elements()
    ) == [
        ("abel", "gone", 1, "pop", 50, JAN_24, None),
        ("abel", "long", 1, "no-genre", 4_000, JAN_24, None),
        ("abel", "new", 1, "pop", 0, JAN_31, None),
        ("abel", "tide", 1, "rock", 100, DEC_15, JAN_24),
        ("abel", "tide", 2, "folk", 100, JAN_24, JAN_31),
        ("abel", "tide", 3, "rock", 100, JAN_31, None),
    ]


def test_catalog_changes(report):
    assert sorted(
        collect_row_counts(report("catalog_changes", tracks=TRACKS)).elements()
    ) == [
        ("abel", "gone", "removed", "pop", None, 50, None),
        ("abel", "new", "added", None, "pop", None, 0),
        ("abel", "tide", "changed", "folk", "rock", 100, 100),
    ]


def test_listens_catalog_as_of(report):
    listens = [
        ("ann", "abel", "TIDE", start)
        for start in (5, MIDNIGHT - 1, MIDNIGHT, MIDNIGHT)
    ]
    result = report("listens_catalog_as_of", listens=listens, tracks=TRACKS)
    assert collect_row_counts(
        result, "start_song", "snapshot_date", "genre"
    ) == Counter(
        [(5, None, None), (MIDNIGHT - 1, JAN_24, "folk"), (MIDNIGHT, JAN_31, "rock")]
    )


def test_catalog_coverage(report):
    result = report("catalog_coverage", listens=OVERLAPPING_LISTENS, tracks=TRACKS)
    assert sorted(collect_row_counts(result).elements()) == [
        (DEC_15, 1, 0, 3, 3, 3, 0.6),
        (JAN_24, 3, 0, 4, 3, 4, 0.8),
        (JAN_30, 1, 1, 3, 0, 0, 0.6),
        (JAN_31, 3, 0, 5, 4, 4, 1.0),
    ]


def test_song_fuzzy_match(report):
    # "Lone" has the same edit distance to "Gone" and "Long"; only "Long" is still in the catalogue.
    songs = [("Abel ", "Tide"), ("Abel", "Tied"), ("Abel", "Lone")]
    songs += [("Abel", "Tide (2)"), ("Cain", "Tid")]
    result = report(
        "song_fuzzy_match", listens=[("ann", *s, 5) for s in songs * 2], tracks=TRACKS
    )
    assert sorted(collect_row_counts(result).elements()) == [
        ("abel", "lone", "abel", "long", 1, 2),
        ("abel", "tied", "abel", "tide", 2, 2),
        ("abel ", "tide", "abel", "tide", 0, 2),
    ]


def test_fetch_completeness(report):
    successful_pages = [(1, "ann", 1, 3)] * 2 + [
        (1, "ann", 3, 4),
        (2, "bob", 1, 2),
        (3, "bob", 1, 0),
    ]
    pages = [(*page, datetime(2024, 2, 7), None, []) for page in successful_pages]
    pages.append((2, "bob", 2, None, datetime(2024, 2, 7), "timeout", None))
    assert sorted(
        collect_row_counts(report("fetch_completeness", history_pages=pages)).elements()
    ) == [
        (1, "ann", 4, 2, 2, 2, "incomplete", True),
        (2, "bob", 2, 1, 1, 2, "failed", False),
        (3, "bob", 0, 1, 0, None, "complete", False),
    ]


def test_concurrent_plays(report):
    result = report("concurrent_plays", listens=OVERLAPPING_LISTENS, tracks=TRACKS)
    assert sorted(collect_row_counts(result).elements()) == [
        (MIDNIGHT - 3_600, 2, 2, MIDNIGHT - 30),
        (MIDNIGHT, 1, 2, MIDNIGHT),
        (MIDNIGHT + 3_600, 0, 1, MIDNIGHT + 3_600),
    ]


def test_user_listening_time(report):
    assert collect_row_counts(
        report("user_listening_time", listens=OVERLAPPING_LISTENS, tracks=TRACKS)
    ) == Counter(
        [
            ("ann", JAN_30, 70, 100),
            ("ann", JAN_31, 70, 100),
            ("bob", JAN_31, 4_000, 4_000),
        ]
    )


def test_play_bursts(report):
    offsets = [-50, *range(-5, 4), 9, 10, 56]
    listens = [("ann", "Abel", "Tide", MIDNIGHT + offset) for offset in offsets * 2]
    bursts = report("play_bursts", listens=listens)
    assert collect_row_counts(bursts) == {("ann", JAN_31, 7, 2, 11, MIDNIGHT + 9): 1}


def test_friend_pagerank(report):
    # Ann's score a converges to the fixed point a = 0.075 + 0.425 * (1 - a).
    friends = [("ann", "bob"), ("ann", "bob"), ("bob", "bob"), ("bob", None)]
    scores = dict(report("friend_pagerank", friends=friends).collect())
    assert scores == pytest.approx({"ann": 20 / 57, "bob": 37 / 57})


def test_friend_triangles(report):
    friends = list(map(tuple, ["ab", "ba", "bc", "ca", "cd", "ce", "de", "ff"]))
    assert collect_row_counts(report("friend_triangles", friends=friends)) == Counter(
        [*((user, 2, 1, 1.0) for user in "abde"), ("c", 4, 2, 1 / 3), ("f", 0, 0, 0.0)]
    )


def test_artist_spread(report):
    first_play_times = {"a": 0, "b": 604_800, "c": 604_801, "d": 0}
    listens = [
        (user, "Abel", "Tide", first_play_times[user] + offset)
        for user in first_play_times
        for offset in (0, 9)
    ]
    result = report(
        "artist_spread", listens=listens, friends=[(user, "a") for user in "bcd"]
    )
    assert collect_row_counts(result) == {("abel", 4, 1, 0.25): 1}


def test_microsecond_timestamp_is_reported_without_failing_jobs(report):
    listens = [("ann", "Abel", "Tide", MIDNIGHT * factor) for factor in (1, 10**6)]
    quality = report("listens_quality", listens=listens)
    assert collect_row_counts(quality, "date", "row_count") == {
        (JAN_31, 1): 1,
        (None, 1): 1,
    }
    assert collect_row_counts(
        report("listens_compaction", listens=listens), "date"
    ) == {(JAN_31,): 1}
    entry = ("Abel", "New", datetime(2024, 1, 31), False)
    page = (1, "ann", 1, 1, datetime(2024, 2, 7), None, [entry])
    ingested = report("ingest_listens", listens=listens, history_pages=[page])
    assert collect_row_counts(ingested, "title") == {("New",): 1}
