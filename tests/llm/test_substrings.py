"""Tests for substring deduplication, compared against a brute-force sliding window reference."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlore.llm.rlz import duplicate_spans
from playlore.llm.substrings import remove_repeated_passages, without_repeated_passages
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


def find_duplicate_positions(tokenized_texts, width):
    seen = set()
    for words in tokenized_texts:
        positions = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                positions.update(range(start, start + width))
            seen.add(window)
        yield positions


def build_corpus():
    rng = random.Random(1)
    passage = generate_text(0, 700).split()
    return [
        *EDGE_CASE_TEXTS,
        " ".join(passage),
        *(
            f"{generate_text(n, n)} {' '.join(passage[500 : 500 + n])} end"
            for n in (19, 20, 21, 60)
        ),
        *(replace_random_words(" ".join(passage), seed, 12) for seed in range(4)),
        *(" ".join(rng.choices("ab", [9, 1], k=300)) for _ in range(6)),
        "\n".join(passage).upper(),
        "echo " * 1500,
        f"{generate_text(7, 600)}\n" * 2,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(("width", "block_windows"), [(20, 512), (4, 7)])
def test_removes_only_words_in_previously_seen_windows(
    spark, as_if_large, width, block_windows
):
    texts = build_corpus()
    result_df = remove_repeated_passages(documents(spark, texts), width, block_windows)
    rows = collect_by_doc_id(
        result_df, "n_words", "n_removed", "duplicate_spans", "kept_text"
    )
    tokenized_texts = list(map(words_of, texts))
    for words, removed_positions, row in zip(
        tokenized_texts,
        find_duplicate_positions(tokenized_texts, width),
        rows,
        strict=True,
    ):
        assert row[:2] == (len(words), len(removed_positions))
        assert [pos for span in row[2] for pos in range(*span)] == sorted(
            removed_positions
        )
        assert words_of(row[3]) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


def test_handles_multiple_buckets_per_task(spark, monkeypatch):
    monkeypatch.setattr("playlore.llm.postings.BUCKET_TEXT_BYTES", 2_000)
    monkeypatch.setattr("playlore.llm.postings.BUCKET_TASKS", 4)
    texts = build_corpus()
    expected = [
        len(positions)
        for positions in find_duplicate_positions(map(words_of, texts), 20)
    ]
    assert (
        collect_by_doc_id(
            remove_repeated_passages(documents(spark, texts)), "n_removed"
        )
        == expected
    )


def test_handles_whitespace_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, " a b c\n", " a b c\n"),
        (1, " a b c\n", " a b c\n"),
        (2, "Top\n\na b\tc rest  of it\na b c\n", "Top\n\nrest  of it"),
        (3, "a b c", ""),
        (None, "a b c last", "last"),
        (None, None, None),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, DOCS_SCHEMA, [row[:2] for row in rows]), "n_removed"
    )
    result_df = without_repeated_passages(docs_df, min_words=3).cache()
    assert result_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(result_df)
    expected = Counter(
        (doc_id, expected_text, "n_removed") for doc_id, _, expected_text in rows
    )
    assert collect_row_counts(result_df, "doc_id", "text", "n_removed") == expected


def test_detects_duplicate_at_end_of_long_text(spark):
    suffix = generate_text(1, 20)
    result_df = remove_repeated_passages(
        documents(spark, [suffix, f"{generate_text(2, 400_000)} {suffix}"])
    )
    assert collect_by_doc_id(result_df, "duplicate_spans") == [[], [(400_000, 400_020)]]


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_passages(create_dataframe(spark, DOCS_SCHEMA, [])).collect()
        == []
    )


def test_detects_duplicate_across_rlz_factor_boundary():
    references = [b"a b c d".split(), b"c d e".split()]
    assert list(duplicate_spans(b"a b c d e f".split(), references, 3)) == [(0, 5)]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from([b"a", b"b", b"c"])), min_size=1),
    st.integers(1, 5),
)
def test_duplicate_spans_cover_exactly_the_repeated_windows(blocks, width):
    spans = duplicate_spans(blocks[-1], blocks[:-1], width)
    assert {pos for span in spans for pos in range(*span)} == [
        *find_duplicate_positions(blocks, width)
    ][-1]
