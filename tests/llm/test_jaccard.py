"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlore.llm.components import find_component_roots
from playlore.llm.divide_skip import InvertedIndex
from playlore.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_dataframe, collect_row_counts


def shingles(text, width):
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[i : i + width]) for i in starts)


def find_similar_pairs(sets, threshold):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def cluster_brute_force(texts, width=5, threshold=Fraction(4, 5)):
    sets = [shingles(text, width) for text in texts]
    labels, degrees = list(range(len(sets))), Counter()
    for pair in find_similar_pairs(sets, threshold):
        degrees.update(pair)
        low, high = sorted(labels[node] for node in pair)
        labels = [low if label == high else label for label in labels]
    return [(len(sets[n]), labels[n], degrees[n]) for n in range(len(sets))]


@pytest.fixture(scope="module")
def corpus():
    words = generate_text(1, 400).split()
    footer = generate_text(2, 60)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        *(
            replace_random_words(generate_text(3, 150), seed, seed % 5)
            for seed in range(60)
        ),
        # A chain where only neighbours match, and pairs with similarity at and just below 0.8.
        *(" ".join(words[i : i + 100]) for i in range(0, 300, 10)),
        *(" ".join(generate_text(4, 104).split()[:size]) for size in (104, 84)),
        *(" ".join(generate_text(5, 104).split()[:size]) for size in (104, 83)),
        *(
            f"{generate_text(10 + body_size, body_size)} {footer}"
            for body_size in range(1, 30)
        ),
        *(generate_text(seed, 80) for seed in range(100, 120)),
        "la " * 50,
        "LA " * 9,
    ]


def test_groups_match_brute_force(spark, corpus, as_if_large):
    groups = find_near_duplicate_groups(documents(spark, corpus))
    assert collect_by_doc_id(
        groups, "n_shingles", "component_id", "n_links"
    ) == cluster_brute_force(corpus)


def test_small_shards_split_large_group_without_losing_edges(spark, corpus):
    join = JaccardJoin.of(documents(spark, corpus), 3, 0.6, shard_postings=500)
    shard_sizes = join.index.visits().where("indexed").groupBy("shard").count()
    assert shard_sizes.count() > 4 and shard_sizes.where("count >= 45").isEmpty()

    actual = sorted(
        collect_row_counts(
            join.groups(), "doc_key", "n_shingles", "leader.doc_key", "n_links"
        )
    )
    assert [row[1:] for row in actual] == cluster_brute_force(corpus, 3, Fraction(3, 5))

    sets = list({shingles(text, 3) for text in corpus})
    pairs = find_similar_pairs(sets, Fraction(3, 5))
    expected = Counter(
        (len(sets[a] & sets[b]) / len(sets[a] | sets[b]),) for a, b in pairs
    )
    assert collect_row_counts(join.links(), "similarity") == expected


def test_shard_probes_are_batched_without_losing_edges(spark, corpus, monkeypatch):
    monkeypatch.setattr("playlore.llm.shard_search.PARTY_SETS", 8)
    join = JaccardJoin.of(documents(spark, corpus))
    batch_sizes = (
        join.index.visits().where("NOT indexed").groupBy("shard", "party").count()
    )
    assert batch_sizes.count() > 4 and batch_sizes.where("count > 20").isEmpty()

    actual = sorted(
        collect_row_counts(
            join.groups(), "doc_key", "n_shingles", "leader.doc_key", "n_links"
        )
    )
    assert [row[1:] for row in actual] == cluster_brute_force(corpus)


def test_connected_cluster_skips_internal_probes_but_finds_external_matches(
    spark, corpus
):
    words = generate_text(6, 400).split()
    cluster = [
        replace_random_words(" ".join(words[:200]), seed, 1) for seed in range(400)
    ]
    # A chain of overlapping texts in which only those nearest the cluster match any of its members.
    chain = [" ".join(words[i : i + 200]) for i in range(195, 0, -15)]
    texts = [*chain, *cluster, *corpus]
    join = JaccardJoin.of(documents(spark, texts), shard_postings=2_000)

    def count_probes(shard_assignments):
        return shard_assignments.where("NOT indexed").count()

    cross_cluster = join.index.visits_between(join.index.crowd_roots())
    assert (
        count_probes(cross_cluster)
        < 2 * len(texts)
        < count_probes(join.index.visits()) / 4
    )

    root_ids = [root_id for _, root_id, _ in cluster_brute_force(texts)]
    expected = [
        (doc_id,) for doc_id, root_id in enumerate(root_ids) if doc_id != root_id
    ]
    assert root_ids[len(chain)] == 0
    assert collect_row_counts(join.followers(), "doc_key") == Counter(expected)


def test_duplicate_rows_null_ids_long_texts_and_conflicting_columns(spark):
    long_text = generate_text(1, 60_000)
    short_text = generate_text(2, 30)
    unique_text = generate_text(3, 30)
    rows = [
        (9, long_text),
        (9, long_text),
        (7, replace_random_words(long_text, 1, 500)),
        (None, long_text),
    ]
    rows += [(7, short_text), (8, short_text), (None, unique_text), (None, None)]
    docs = with_conflicting_columns(
        create_dataframe(spark, DOCS_SCHEMA, rows), "component_id", "n_links"
    )

    groups = find_near_duplicate_groups(docs).cache()
    assert_conflicting_columns_preserved(groups)
    assert collect_row_counts(groups, "doc_id", "component_id", "n_links") == Counter(
        [(9, 7, 3), (None, None, 0)] * 2
        + [(7, 7, 3), (None, 7, 3), (7, 7, 1), (8, 7, 1)]
    )

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_row_counts(deduplicated, "doc_id", "text") == Counter(
        [rows[2], rows[4], *rows[6:]]
    )


def test_dropping_few_near_duplicates_does_not_shuffle_texts(spark, capsys):
    deduplicated = drop_near_duplicates(
        documents(
            spark,
            [
                generate_text(1, 90),
                replace_random_words(generate_text(1, 90), 1, 1),
                None,
            ],
        )
    )
    deduplicated.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_by_doc_id(deduplicated, "doc_id") == [0, 2]


def test_empty_table_has_no_groups(spark):
    assert (
        find_near_duplicate_groups(create_dataframe(spark, DOCS_SCHEMA, [])).collect()
        == []
    )


def test_connected_components_of_long_chain_and_star(spark):
    nodes = np.random.default_rng(0).permutation(300).tolist()
    chain = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    star = [(900, leaf) for leaf in range(500, 800)]
    roots = find_component_roots(
        create_dataframe(spark, "node long, root long", chain + star)
    )
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 500) for n in (*range(501, 800), 900)
    ]
    assert collect_row_counts(roots) == Counter(expected)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 11), min_size=1), st.integers(1, 4)),
        min_size=1,
    ),
    st.integers(0, 6),
    st.lists(st.integers(1, 14), min_size=1, max_size=12).map(sorted),
)
def test_divide_skip_matches_brute_force_counts(
    posting_lists, first_doc_id, thresholds
):
    postings = [
        (term, doc_id)
        for term, (doc_ids, _) in enumerate(posting_lists)
        for doc_id in doc_ids
    ]
    index = InvertedIndex(*np.array(postings).T)
    weights = {term: weight for term, (_, weight) in enumerate(posting_lists)} | {-1: 3}
    actual = dict(zip(*index.search(weights, first_doc_id, np.array(thresholds))))
    overlaps = [
        sum(weight for doc_ids, weight in posting_lists if doc_id in doc_ids)
        for doc_id in range(20)
    ]
    assert actual == {
        n: overlaps[n]
        for n, threshold in enumerate(thresholds, first_doc_id)
        if overlaps[n] >= threshold
    }
