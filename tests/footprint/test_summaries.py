"""Tests for the number of plays per task when summarising sessions."""

from playlore.operators.timeline import plan_slices
from playlore.sessions.statistics import summarise_sessions
from tests.footprint.plans import get_shuffles


def plays(spark, num_rows: int, user_expr: str):
    columns = (
        f"string({user_expr}) AS username",
        "'Abel' AS artist",
        "string(id % 9) AS title",
    )
    return spark.range(num_rows).selectExpr(*columns, "id AS start_song")


def test_partition_count_scales_with_play_count(spark):
    snapshot = plays(spark, 9, "0").selectExpr(
        "artist", "title", "'rock' genre", "30L duration"
    )
    summaries = summarise_sessions(plays(spark, 2_000_000, "id % 997"), snapshot)
    assert any(
        partitioning.startswith("hashpartitioning(username, 8)")
        for _, partitioning in get_shuffles(summaries)
    )


def test_user_over_task_row_limit_is_skewed_regardless_of_partition_size(spark):
    assert sorted(plan_slices(plays(spark, 2_000_000, "id % 4")).users) == list("0123")
