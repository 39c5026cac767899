"""Tests for the number of rows sorted per task during history compaction."""

from playlore.ingest.compaction import deduplicate_plays
from tests.footprint.plans import plan_of, get_shuffles


def test_repartitions_into_small_partitions_before_sorting(spark):
    name_exprs = (
        f"string(id % 997) AS {name}" for name in ("username", "artist", "title")
    )
    history = spark.range(16_000_000).selectExpr(
        *name_exprs, "id start_song", "date(NULL) loaded_on"
    )
    deduplicated = deduplicate_plays(history)
    ((_, partitioning),) = get_shuffles(deduplicated)
    assert ", 8), REPARTITION_BY_NUM" in partitioning
    assert plan_of(deduplicated).index(") Exchange") < plan_of(deduplicated).index(
        ") Sort"
    )
