"""Tests for the columns shuffled when joining plays to the catalogue."""

from playlore.sessions.cutting import timed_plays
from playlore.sources.dataset import Dataset
from tests.footprint.plans import get_shuffles


def test_catalog_join_shuffles_plays_without_song_names(spark, awkward, as_if_large):
    dataset = Dataset(spark, awkward)
    plays = timed_plays(dataset.listens(), dataset.snapshot())
    (shuffled_columns,) = [
        columns for columns, _ in get_shuffles(plays) if "username" in columns
    ]
    assert not shuffled_columns & {"artist", "title", "artist_key", "title_key"}
