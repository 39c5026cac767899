"""Tests for the shuffle used to count distinct history rows."""

from playlore.functions.songs import PLAY_KEY
from playlore.ingest.audits import compute_daily_growth
from playlore.storage.history import read_history
from tests.footprint.plans import plan_of, get_shuffles


def test_plays_are_not_hash_aggregated_before_shuffle(spark, awkward):
    growth = compute_daily_growth(read_history(spark, f"{awkward}/listens.parquet"))
    assert get_shuffles(growth)[0][0] == {*PLAY_KEY, "date", "loaded_on"}
    assert plan_of(growth).index(") Exchange") < plan_of(growth).index(
        ") HashAggregate"
    )
