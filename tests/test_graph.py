"""Tests for graph jobs on difficult topologies: long chains, hubs and separate cliques."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from playlore import schemas
from playlore.functions.sql import GRAPH_CTE
from playlore.graph import queries, sql
from playlore.graph.crawl import crawl, select_crawl_population
from playlore.graph.groups import detect_communities
from playlore.sources.dataset import START_USER
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_row_counts,
    run_duckdb_sql,
    get_test_data_folder,
    write_tables,
)


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    """Write a chain of 300 users from the start user, with some shortcuts and back edges."""
    rng = random.Random(6)
    users = [
        START_USER,
        *(f"user{user_id}" for user_id in rng.sample(range(1_000), 300)),
    ]
    edges = list(pairwise(users))
    edges += [(users[n], users[n + rng.choice([-5, 2, 3])]) for n in range(5, 295, 7)]
    return write_tables(tmp_path_factory.mktemp("chain"), friends=edges)


def test_crawl_traverses_long_chain(spark, chain):
    assert_same_rows(
        queries.friend_hops(spark, chain), run_duckdb_sql(sql.FRIEND_HOPS, chain)
    )


def test_long_chain_is_single_connected_component(spark, chain):
    components_df = queries.friend_components(spark, chain)
    assert collect_row_counts(components_df, "component", "size") == {
        (START_USER, 301): 301
    }


def test_crawl_limits_are_configurable(spark):
    edges = [
        ("s", "b"),
        ("s", "a"),
        ("s", "c"),
        ("c", "hidden"),
        ("a", "x"),
        ("x", "y"),
    ]
    friends_df = create_dataframe(spark, schemas.FRIENDS, edges)
    population_df = select_crawl_population(
        friends_df, "s", depth=9, list_limit=2, max_users=4
    )
    assert sorted(collect_row_counts(population_df)) == [
        ("a", 1, 5),
        ("b", 1, 5),
        ("s", 0, 5),
        ("x", 2, 5),
    ]
    assert list(collect_row_counts(crawl(friends_df, "s", depth=0))) == [("s", 0, None)]


def test_detect_communities_separates_cliques_joined_by_one_edge(spark):
    cliques = [[f"{prefix}{i}" for i in range(8)] for prefix in "abc"]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [("a3", "b5"), ("alone", "alone"), ("nobody", None)]
    assert collect_row_counts(
        detect_communities(create_dataframe(spark, schemas.FRIENDS, edges))
    ) == Counter(
        (user, clique[0], len(clique))
        for clique in (*cliques, ["alone"], ["nobody"])
        for user in clique
    )


def test_communities_have_high_modularity(spark):
    folder = get_test_data_folder("sf0.01")
    modularity_sql = f"""
    WITH {GRAPH_CTE},
    ends AS (
        SELECT a.community, a.community = b.community AS is_inside, count(*) OVER () AS total
        FROM neighbours JOIN result AS a ON a.username = src JOIN result AS b ON b.username = dst)
    SELECT sum(part) FROM (
        SELECT count(*) FILTER (is_inside) / total - (count(*) / total) ** 2 AS part
        FROM ends GROUP BY community, total)"""
    communities_df = queries.friend_communities(spark, folder)
    assert (
        run_duckdb_sql(modularity_sql, folder, result=communities_df)[0][0].as_py()
        >= 0.35
    )
