"""Physical plan and data skew properties that determine whether a job scales to large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlore.catalog.matching import join_catalog
from playlore.charts.songs import build_period_charts
from playlore.operators.timeline import HEAVY_ROWS_SETTING
from playlore.sessions.cutting import build_play_timeline, with_sessions
from playlore.sessions.publish import session_plays
from playlore.sources.dataset import REPORT_DATE, Dataset
from playlore.storage.history import append_listens, read_listens
from tests.support import settings

NUM_PLAYS = 60_000


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark):
    """Yield skewed plays and their catalogue: one user and one song each have a third of them."""
    row_id = F.col("id")
    listens = spark.range(0, NUM_PLAYS, 1, 12).select(
        F.when(row_id % 3 == 0, "heavy")
        .otherwise((row_id % 997).cast("string"))
        .alias("username"),
        F.lit("Abel").alias("artist"),
        F.when(row_id % 3 == 1, 0)
        .otherwise(row_id % 499)
        .cast("string")
        .alias("title"),
        (row_id * 10).alias("start_song"),
    )
    snapshot = spark.range(499).selectExpr(
        "'Abel' AS artist", "string(id) AS title", "'rock' AS genre", "30L AS duration"
    )
    cluster_like_conf = {
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        HEAVY_ROWS_SETTING: 1_000,
    }
    with settings(spark, cluster_like_conf):
        yield listens, snapshot


def get_max_partition_size(df: DataFrame) -> int:
    sizes = df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max(F.hash("*")))
    return max(size for _, size, _ in sizes.collect())


def test_skewed_song_is_spread_across_partitions(lopsided):
    assert get_max_partition_size(join_catalog(*lopsided, "genre")) < NUM_PLAYS / 10


def test_skewed_song_is_spread_across_partitions_with_spark_defaults(spark, lopsided):
    defaults = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 5,
        "spark.sql.shuffle.partitions": 200,
    }
    with settings(spark, defaults):
        assert get_max_partition_size(join_catalog(*lopsided, "genre")) < NUM_PLAYS / 10


def test_skewed_user_is_spread_across_partitions(lopsided):
    assert (
        get_max_partition_size(with_sessions(build_play_timeline(*lopsided)).rows())
        < NUM_PLAYS / 10
    )


def test_slicing_skewed_user_does_not_rescan_plays(lopsided, plan_of):
    assert plan_of(session_plays(*lopsided)).count(f"Range (0, {NUM_PLAYS},") == 1


def test_period_charts_scan_once_and_apply_limit_before_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(build_period_charts(Dataset(spark, awkward).listens(), REPORT_DATE))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<artist:string,title:string,start_song:bigint>" in plan
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_sessionization_shuffles_plays_by_user_once(spark, awkward, plan_of):
    dataset = Dataset(spark, awkward)
    plan = plan_of(session_plays(dataset.listens(), dataset.snapshot()))
    assert plan.count("Exchange hashpartitioning(username") == 1
    assert "SinglePartition" not in plan


def test_read_listens_prunes_partitions_outside_date_range(spark, awkward, tmp_path):
    append_listens(Dataset(spark, awkward).listens(), str(tmp_path))
    # Corrupt these files so that any attempt to read them fails.
    for path in tmp_path.glob("year=2023/*/*/*.parquet"):
        path.write_text("not Parquet")
    since = date(2024, 1, 24)
    until = date(2024, 1, 31)
    expected = Dataset(spark, awkward).listens(since, until).count()
    assert read_listens(spark, str(tmp_path), since, until).count() == expected > 0
