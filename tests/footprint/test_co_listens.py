"""Tests for filtering plays before comparing them between friends."""

import pytest

from playlore.schemas import FRIENDS, LISTENS
from playlore.streaming import listening
from tests.support import create_dataframe, collect_row_counts


@pytest.mark.parametrize("hashes_per_row", [5_000, 20])
def test_plays_shared_only_with_non_friends_are_not_compared(
    spark, tmp_path, monkeypatch, hashes_per_row
):
    compared_plays = []
    original_shared_items = listening.shared_items

    def spy_shared_items(edges, plays, item):
        compared_plays.extend(collect_row_counts(plays, "username", "title_key"))
        return original_shared_items(edges, plays, item)

    monkeypatch.setattr(listening, "shared_items", spy_shared_items)
    monkeypatch.setattr(
        "playlore.operators.overlap._HASHES_PER_ROW", hashes_per_row, raising=False
    )
    rows = [
        (user, "Abel", f"t{n}", n * 100)
        for user in ("ann", "stranger")
        for n in range(50)
    ]
    rows += [("ann", "Abel", "Tide", 82_800), ("bob", "ABEL", "tide", 86_400)] * 2
    job = listening.FriendCoListens(
        str(tmp_path), create_dataframe(spark, FRIENDS, [("bob", "ann")])
    )
    job.apply(job.prepare(create_dataframe(spark, LISTENS, rows)), "first")
    assert collect_row_counts(job.read()) == {
        ("ann", "bob", "abel", "tide", 82_800, 86_400): 1
    }
    assert sorted(compared_plays) == [("ann", "tide"), ("bob", "tide")]
