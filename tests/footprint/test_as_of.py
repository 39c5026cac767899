"""Tests for the columns shuffled in the as-of join between plays and the catalogue."""

from playlore.catalog.queries import listens_catalog_as_of
from tests.footprint.plans import get_shuffles


def test_no_shuffle_includes_both_title_and_title_key(spark, awkward, as_if_large):
    shuffle_inputs = [
        columns for columns, _ in get_shuffles(listens_catalog_as_of(spark, awkward))
    ]
    assert shuffle_inputs and not any(
        {"title", "title_key"} <= columns for columns in shuffle_inputs
    )
