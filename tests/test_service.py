"""Calling the music service from tasks. The service and all its answers are made up."""

import sys
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from playlore import schemas
from playlore.catalog.refresh import look_up_songs, look_up_missing_songs
from playlore.charts.songs import read_charts
from playlore.cli import main
from playlore.ingest.fetching import (
    get_failed_fetches,
    fetch_pages,
    extract_fetched_entries,
    create_fetches,
)
from playlore.ingest.providers import Provider
from playlore.plans.load import load_from_service, load_users
from playlore.sources.friends import live_friends
from playlore.sources.lookups import live_lookup
from playlore.sources.pages import FETCH_KEY, fetch_history_pages, recorded_pages
from playlore.sources.service import MusicService, ServiceEndpoint
from playlore.storage.history import read_history
from playlore.storage.mark import read_watermark, write_mark
from playlore.storage.owed import PendingWindows
from playlore.storage.snapshots import read_snapshot
from playlore.storage.warehouse import Warehouse
from tests.support import (
    SimulatedJobFailure,
    create_dataframe,
    collect_row_counts,
    stop,
)

SINCE, UNTIL = date(2024, 2, 6), date(2024, 2, 7)


@pytest.fixture
def calls(tmp_path):
    """The file in which the made-up service notes each request."""
    path = tmp_path / "calls"
    path.touch()
    return path


@pytest.fixture
def service(calls):
    lists = {
        "ann": ["bob", "mute", "ann"],
        "bob": ["ann", "broken"],
        "mute": [],
        "broken": ["far"],
    }
    lists["hub"] = [f"fan {number}" for number in range(450)]

    def note(*request):
        with calls.open("a") as log:
            log.write(" ".join(map(str, request)) + "\n")

    def friends(username, page_no, size):
        note("friends", username)
        page = lists[username][(page_no - 1) * size : page_no * size]
        return {"total_pages": -(-len(lists[username]) // size), "friends": page}

    def history(username, page_no, since, until, size):
        note("history", username, page_no)
        if (username, page_no) == ("broken", 2):
            raise TimeoutError("no answer in time")
        plays = {"ann": 450, "bob": 3, "broken": 300}.get(username, 0)
        last = datetime(1970, 1, 1) + timedelta(seconds=until - 1)
        entries = [
            {
                "artist": "Abel",
                "title": f"Song {n % 3}",
                "played_at": last - timedelta(minutes=n),
            }
            for n in range(plays)[(page_no - 1) * size : page_no * size]
        ]
        playing = {"artist": "Abel", "title": "Playing", "now_playing": True}
        return {"total_pages": -(-plays // size), "entries": [playing, *entries]}

    def songs(artist, title):
        note("song", title)
        if title == "Song 1":
            raise LookupError("not found")
        duration = "long" if title == "Garbled" else 60
        return {
            "canonical_artist": artist.upper(),
            "tags": ["rock", "pop"],
            "duration": duration,
        }

    return MusicService(
        friends=ServiceEndpoint(lambda: friends, connections=2),
        history=ServiceEndpoint(lambda: history, connections=2, attempts=2),
        songs=ServiceEndpoint(lambda: songs, connections=2),
    )


def count_requests(calls: Path, method: str) -> Counter:
    lines = calls.read_text().splitlines()
    return Counter(
        line.removeprefix(f"{method} ") for line in lines if line.startswith(method)
    )


def test_every_page_is_fetched_once_and_a_failure_stops_nobody_else(
    spark, service, calls
):
    users = create_dataframe(
        spark, "username string", [("ann",), ("mute",), ("broken",)]
    )
    pages = fetch_pages(
        create_fetches(users), fetch_history_pages(service.history, SINCE, UNTIL)
    )

    assert collect_row_counts(extract_fetched_entries(pages), "username") == {
        ("ann",): 450
    }
    assert list(
        collect_row_counts(get_failed_fetches(pages), "username", "page_no", "failure")
    ) == [("broken", 2, "TimeoutError: no answer in time")]
    once = ["ann 1", "ann 2", "ann 3", "mute 1", "broken 1"]
    assert count_requests(calls, "history") == Counter(once + ["broken 2"] * 2)


def test_a_long_history_is_read_whole_and_a_wild_page_count_is_given_up(spark):
    answered = datetime(2024, 2, 7)
    rows = [
        (1, "long", page_no, 1_500, answered, None, []) for page_no in range(1, 1_501)
    ]
    recorded = create_dataframe(
        spark, schemas.PAGES, [*rows, (2, "wild", 1, 2**31 - 1, answered, None, [])]
    )
    pages = fetch_pages(
        recorded.select(*FETCH_KEY).distinct(), recorded_pages(recorded)
    )
    assert collect_row_counts(pages, "username") == {("long",): 1_500, ("wild",): 1_000}
    assert list(collect_row_counts(get_failed_fetches(pages))) == [
        (2, "wild", 2, "no answer")
    ]


def test_a_failed_or_garbled_lookup_gives_the_default_row(spark, service):
    titles = ("Song 0", "Song 1", "Garbled")
    spellings = create_dataframe(
        spark, "artist string, title string", [("Abel", title) for title in titles]
    )
    songs = look_up_songs(spellings, live_lookup(service.songs))
    assert set(collect_row_counts(songs, "artist", "title", "genre", "duration")) == {
        ("ABEL", "Song 0", "rock", 60),
        ("Abel", "Song 1", "no-genre", -1),
        ("Abel", "Garbled", "no-genre", -1),
    }


def test_carried_songs_are_not_looked_up(spark, service, calls):
    titles = ("Carried", "Untimed", "New")
    spellings = create_dataframe(
        spark, "artist string, title string", [("Abel", title) for title in titles]
    )
    previous = [
        ("abel", "carried", "jazz", 90, SINCE),
        ("Abel", "Untimed", "jazz", 0, SINCE),
    ]
    previous = create_dataframe(spark, schemas.TRACKS, previous)
    assert (
        len(
            look_up_missing_songs(
                spellings, previous, live_lookup(service.songs)
            ).collect()
        )
        == 3
    )
    assert count_requests(calls, "song") == Counter(["Untimed", "New"])


@pytest.mark.parametrize(("max_users", "fetched"), [(None, 4), (2, 2)])
def test_a_whole_load_from_the_service(
    spark, service, calls, tmp_path, max_users, fetched
):
    warehouse = Warehouse(str(tmp_path / "root"))
    for _ in range(2):
        load_from_service(
            spark, service, warehouse.root, UNTIL, "ann", max_users=max_users
        )

    plays = collect_row_counts(read_history(spark, warehouse.history), "username")
    assert plays == {("ann",): 450, ("bob",): 3}
    assert read_snapshot(spark, warehouse.catalog, UNTIL).count() == 3
    assert count_requests(calls, "friends") == Counter(["ann", "bob", "mute"])
    assert (
        sum(request.endswith(" 1") for request in count_requests(calls, "history"))
        == fetched
    )
    assert count_requests(calls, "song") == Counter(["Song 0", "Song 1", "Song 2"])


@pytest.mark.parametrize(("max_pages", "found"), [(None, 450), (1, 200)])
def test_friend_lists_are_read_whole_unless_limited(spark, service, max_pages, found):
    source = live_friends(service.friends, max_pages=max_pages)
    listed = collect_row_counts(
        source(create_dataframe(spark, "src string", [("hub",), ("mute",)]))
    )
    assert listed == Counter(("hub", f"fan {number}") for number in range(found))


def test_the_days_of_a_failed_fetch_are_fetched_by_a_later_load(
    spark, service, tmp_path
):
    def histories(failing):
        def one_play_a_day(username, page_no, since, until, size):
            if username == failing:
                raise TimeoutError
            seconds = () if username == "mute" else range(since, until, 86_400)
            times = (
                datetime(1970, 1, 1) + timedelta(seconds=second) for second in seconds
            )
            entries = [
                {"artist": "Abel", "title": "Tide", "played_at": time} for time in times
            ]
            return {"total_pages": min(len(entries), 1), "entries": entries}

        history = ServiceEndpoint(lambda: one_play_a_day, connections=1)
        return Provider.live(replace(service, history=history)).histories

    warehouse = Warehouse(str(tmp_path / "root"))
    windows = PendingWindows(spark, warehouse.open_windows)
    users = create_dataframe(spark, "username string", [("ann",), ("bob",), ("mute",)])
    first_day = SINCE - timedelta(1)
    write_mark(spark, warehouse.mark, first_day)

    load_users(users, histories(failing="bob"), warehouse, SINCE)
    assert read_watermark(spark, warehouse.mark) == SINCE
    assert windows.read().collect() == [("bob", first_day, SINCE)]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(PendingWindows, "close", stop)
        load_users(users, histories(failing=None), warehouse, UNTIL)
    load_users(users, histories(failing=None), warehouse, UNTIL)
    assert windows.read().collect() == []
    stored = collect_row_counts(
        read_history(spark, warehouse.history), "username", "date"
    )
    assert stored == Counter(
        (user, day) for user in ("ann", "bob") for day in (first_day, SINCE)
    )


def test_one_command_crawls_fetches_and_publishes(
    spark, service, tmp_path, monkeypatch
):
    monkeypatch.setitem(
        sys.modules, "my_client", SimpleNamespace(connect=lambda: service)
    )
    warehouse = Warehouse(str(tmp_path / "root"))
    options = (
        f"--run-date {UNTIL} --service my_client:connect --start-user ann --depth 1"
    )
    main(["daily", warehouse.root, *options.split()])
    daily = read_charts(spark, warehouse.attributes).where("period = 'daily'")
    assert collect_row_counts(daily, "title", "count") == Counter(
        (f"Song {n}", 151) for n in range(3)
    )


def test_an_unreadable_friend_list_stops_the_load(spark, service, tmp_path):
    with pytest.raises(PythonException, match="cannot read the friends of 'nobody'"):
        load_from_service(spark, service, str(tmp_path / "root"), UNTIL, "nobody")
    assert not (tmp_path / "root").exists()
