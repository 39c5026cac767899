"""Tests comparing skew-resistant operators with brute-force Python implementations."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlore.audience.similarity import find_similar_artists
from playlore.operators.cooccurrence import candidate_pairs, find_frequent_pairs
from playlore.operators.inner_products import top_n_inner_products
from playlore.operators.overlap import shared_items
from playlore.operators.ranges import with_range_bucket
from playlore.operators.ranking import top_n_per_group, with_row_index
from playlore.operators.repetition import explode_into_blocks
from playlore.operators.timeline import (
    HEAVY_ROWS_SETTING,
    SlicePlan,
    Timeline,
    plan_slices,
)
from tests.support import create_dataframe, collect_row_counts, settings

EVENTS_SCHEMA = "username string, start_song bigint, name string"


@pytest.mark.parametrize(
    "slices",
    [
        SlicePlan(),
        SlicePlan(["a"], range(150)),
        SlicePlan(["a", "b", "absent"], [7, 8, 90, 999]),
    ],
)
def test_timeline_matches_plain_window_for_any_slice_plan(spark, slices):
    rng = random.Random(1)
    events = [
        (rng.choice("aaabc"), rng.randrange(150), rng.choice("xyyyz"))
        for _ in range(400)
    ]
    timeline = (
        Timeline.of(
            create_dataframe(spark, EVENTS_SCHEMA, events),
            ["start_song", "name"],
            slices,
        )
        .with_position("position")
        .with_running_totals(run=(F.col("name") == "z").cast("long"))
        .with_run_size("size", "run")
    )

    expected = []
    for user in "abc":
        user_events = sorted({event for event in events if event[0] == user})
        run_ids = [
            sum(name == "z" and start <= event[1] for _, start, name in user_events)
            for event in user_events
        ]
        for index, (event, run_id) in enumerate(zip(user_events, run_ids)):
            previous = user_events[index - 1][1:] if index else (None, None)
            expected.append(
                (*event, *previous, index + 1, run_id, run_ids.count(run_id))
            )
    assert collect_row_counts(timeline.rows()) == Counter(expected)


def test_slice_size_and_count_are_bounded_with_bulk_upload_and_duplicates(spark):
    start_times = [
        *range(0, 10**7, 2_000),
        *(5_000_000 + i // 50 for i in range(5_000)),
    ]
    events = [("heavy", start, "x") for start in start_times + [77] * 5_000] + [
        ("light", 5, "x")
    ] * 500
    with settings(spark, {HEAVY_ROWS_SETTING: 1_000}):
        skewed_users, boundaries = plan_slices(
            create_dataframe(spark, EVENTS_SCHEMA, events)
        )
    assert skewed_users == ["heavy"]
    assert len(boundaries) < 200
    assert (
        max(Counter(bisect_right(boundaries, start) for start in start_times).values())
        < 500
    )


@pytest.mark.parametrize(("partitions", "heavy"), [(3, ["0"]), (200, ["0", "1"])])
def test_default_skew_threshold_depends_on_rows_per_partition(spark, partitions, heavy):
    events_df = spark.range(550_000).toDF("start_song")
    events_df = events_df.withColumn(
        "username", F.expr("string(start_song DIV 400000)")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert sorted(plan_slices(events_df).users) == heavy


@pytest.mark.parametrize("size", [3, 1_200])
def test_top_n_per_group(spark, size):
    df = spark.range(0, 5_000, 1, 4).withColumn("odd", F.col("id") % 2)
    top_n_df = top_n_per_group(df, ["odd"], ["id"], size)
    assert collect_row_counts(top_n_df) == Counter(
        (n, n % 2, n // 2 + 1) for n in range(2 * size)
    )


def test_row_indexes_are_contiguous_across_range_partitions(spark):
    numbers = random.Random(2).sample(range(10_000), 500)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        indexed_df = with_row_index(
            create_dataframe(spark, "n int", [(n,) for n in numbers]), ["n"], "index"
        )
    assert collect_row_counts(indexed_df) == Counter(
        (n, i, 500) for i, n in enumerate(sorted(numbers), 1)
    )


@pytest.mark.parametrize("cuts", [[], [3], [7, -1, 2, 2]])
def test_range_bucket_lower_bound_is_inclusive(spark, cuts):
    bucketed_df = with_range_bucket(spark.range(-3, 10), "range", "id", cuts)
    assert dict(bucketed_df.collect()) == {
        n: bisect_right(sorted({*cuts}), n) for n in range(-3, 10)
    }


def test_blocks_cover_each_number_once(spark):
    blocks_df = explode_into_blocks(
        create_dataframe(spark, "n int", [(1,), (10,), (21,)]), "n", 10
    )
    assert sorted(collect_row_counts(blocks_df)) == [
        (1, 1, 1),
        (10, 1, 10),
        (21, 1, 10),
        (21, 11, 20),
        (21, 21, 21),
    ]


def test_candidate_pairs_emits_each_pair_once_across_tiles(spark):
    members_df = spark.range(600).withColumn("block", F.lit(0))
    pairs_table = candidate_pairs(members_df, ["block"], "id").toArrow()
    actual_pairs = zip(
        pairs_table["first"].to_pylist(), pairs_table["second"].to_pylist()
    )
    assert sorted(actual_pairs) == list(combinations(range(600), 2))


@pytest.mark.parametrize("min_shared", [1, 4])
def test_frequent_pairs_count_large_and_small_baskets(spark, min_shared):
    rng = random.Random(3)
    baskets = [range(60)] + [
        rng.sample(range(60), rng.randint(1, 12)) for _ in range(150)
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(pair for items in baskets for pair in permutations(items, 2))

    pairs_df = find_frequent_pairs(
        create_dataframe(spark, "basket int, item int", rows), ["basket"], min_shared
    )
    assert collect_row_counts(
        pairs_df, "item", "other", "shared", "item_baskets", "other_baskets"
    ) == Counter(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_shared
    )


def test_users_with_many_artists_generate_few_candidate_pairs(spark, monkeypatch):
    candidate_counts = []

    def candidate_pairs_spy(*args):
        pairs_df = candidate_pairs(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(
        "playlore.operators.cooccurrence.candidate_pairs", candidate_pairs_spy
    )
    # 100 users play the same 500 artists, and one more user plays only the first two.
    listens_df = spark.range(100 * 500 + 2).selectExpr(
        "string(id div 500) AS username",
        "format_string('%03d', id % 500) AS artist",
        "'Tide' AS title",
        "id AS start_song",
    )
    similar_by_artist = defaultdict(list)
    for row in sorted(find_similar_artists(listens_df, size=2).collect()):
        similar_by_artist[row.artist_key].append((row.other_key, row.shared))
    assert len(similar_by_artist) == 500 and sum(candidate_counts) <= 100
    assert similar_by_artist["001"] == [("000", 101), ("002", 100)]
    assert similar_by_artist["002"] == [("003", 100), ("004", 100)]
    assert similar_by_artist["499"] == [("002", 100), ("003", 100)]


def test_top_n_inner_products_is_exact_with_norm_pruning(spark):
    rng = np.random.default_rng(7)
    query_vectors = rng.normal(size=(30, 4))
    item_vectors = rng.normal(size=(90, 4)) * rng.lognormal(size=(90, 1))
    is_excluded = rng.random((30, 90)) < np.linspace(0, 1, 30)[:, None]
    result_df = top_n_inner_products(
        create_dataframe(
            spark,
            "asker int, vector array<double>",
            list(enumerate(query_vectors.tolist())),
        ),
        create_dataframe(
            spark,
            "item int, vector array<double>",
            list(enumerate(item_vectors.tolist())),
        ),
        create_dataframe(
            spark,
            "asker int, item int",
            list(map(tuple, np.argwhere(is_excluded).tolist())),
        ),
        n=3,
        block_size=8,
    )
    top_items = np.argsort(
        np.where(is_excluded, np.inf, -query_vectors @ item_vectors.T)
    )[:, :3]
    expected = [
        (n, rank + 1, item)
        for (n, rank), item in np.ndenumerate(top_items)
        if not is_excluded[n, item]
    ]
    assert collect_row_counts(result_df, "asker", "position", "item") == Counter(
        expected
    )


def test_shared_items_assigns_each_value_to_correct_user(spark):
    rng = random.Random(4)
    items_by_user = defaultdict(dict)
    for user, size in {"a": 40, "b": 5, "c": 20, "d": 20}.items():
        items_by_user[user] = {
            item: rng.randrange(1_000) for item in rng.sample(range(50), size)
        }
    pairs = list(permutations("abcde", 2))
    user_item_rows = [
        (user, *entry)
        for user, items in items_by_user.items()
        for entry in items.items()
    ]

    shared_df = shared_items(
        create_dataframe(spark, "user_a string, user_b string", pairs),
        create_dataframe(spark, "username string, item int, value int", user_item_rows),
        ["item"],
    )
    assert collect_row_counts(shared_df) == Counter(
        (a, b, item, items_by_user[a][item], items_by_user[b][item])
        for a, b in pairs
        for item in items_by_user[a].keys() & items_by_user[b].keys()
    )
