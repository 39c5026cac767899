"""Tests for pruning candidate listener pairs before computing exact similarity."""

import pytest

from playlore.audience import similarity
from playlore.schemas import LISTENS
from tests.support import create_dataframe, collect_row_counts


@pytest.mark.parametrize("crowd", [256, 1])
def test_sharing_only_popular_artists_generates_no_candidate_pairs(
    spark, monkeypatch, crowd
):
    candidate_counts = []
    original_shared_items = similarity.shared_items

    def spy_shared_items(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_shared_items(pairs, *args)

    monkeypatch.setattr(similarity, "shared_items", spy_shared_items)
    monkeypatch.setattr(similarity, "_CROWD", crowd, raising=False)
    popular_artists = [f"star {n}" for n in range(6)]
    user_artists = {
        f"u{user}": popular_artists + [f"own {user} {n}" for n in range(4)]
        for user in range(100)
    }
    user_artists["twin"] = user_artists["u0"] + ["one more"]
    rows = [
        (user, artist, "Tide", 1)
        for user in user_artists
        for artist in user_artists[user]
    ]
    pairs = similarity.find_similar_listeners(create_dataframe(spark, LISTENS, rows))
    assert collect_row_counts(pairs) == {("twin", "u0", 10, 10 / 11): 1}
    assert candidate_counts == [1]
