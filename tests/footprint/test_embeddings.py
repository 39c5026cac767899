"""Tests for the columns shuffled when training song embeddings."""

import numpy as np

from playlore.models.embeddings import embed_songs
from playlore.schemas import LISTENS
from tests.footprint.plans import capture_materializations, get_shuffles
from tests.support import create_dataframe


def test_song_names_are_shuffled_with_plays_only_once(spark, as_if_large, monkeypatch):
    materialized_dfs = capture_materializations(monkeypatch)
    rows = [
        (user, user, f"t{n % 2}", n * 100) for user in ("ann", "bob") for n in range(10)
    ]
    result = embed_songs(create_dataframe(spark, LISTENS, rows * 2))
    shuffle_inputs = [
        columns
        for columns, _ in get_shuffles(*materialized_dfs)
        if "start_song" in columns
    ]
    assert (
        sum(bool(columns & {"title", "title_key"}) for columns in shuffle_inputs) == 1
    )

    songs = sorted(result.collect())
    assert [song.plays for song in songs] == [5] * 4
    assert np.allclose([np.linalg.norm(song.embedding) for song in songs], 1)
