"""Tests for the join strategy used to propagate PageRank scores."""

from playlore.graph.standing import pagerank
from playlore.schemas import FRIENDS
from tests.footprint.plans import plan_of, capture_materializations
from tests.support import create_dataframe


def test_scores_are_never_broadcast(spark, monkeypatch):
    materialized_dfs = capture_materializations(monkeypatch)
    friends = create_dataframe(
        spark, FRIENDS, [("ann", "bob"), ("bob", "cat"), ("cat", "ann")]
    )
    scores = pagerank(friends, iterations=3)
    plans = [
        plan for plan in map(plan_of, [*materialized_dfs, scores]) if "received" in plan
    ]
    assert len(plans) == 4 and not any("Broadcast" in plan for plan in plans)
