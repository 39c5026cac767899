"""Tests for quality rules against reference counts, and the classifier against held-out labels."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlore.llm.measurements import measure
from playlore.llm.pu_learning import estimate_prior, fit_non_negative_pu
from playlore.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    with_measurements,
)
from playlore.llm.quality_rules import (
    RULE_BITS,
    LENIENT_POLICY,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
    ablate_rules,
    apply_policy,
    evaluate_quality_rules,
    filter_by_policy,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_dataframe, collect_row_counts

# Text corruption functions, keyed by the single standard policy rule that each one violates.
TEXT_CORRUPTIONS = {
    "too_short": lambda text: " ".join(text.split()[:49]),
    "repeated_phrases": lambda text: " ".join(text.split()[:12] * 9),
    "symbols": lambda text: text.replace(" ", "## "),
    "word_length": lambda text: " ".join(word * 3 for word in text.split()),
    "capitals": str.upper,
    "exclamations": lambda text: text.replace(" ", "! "),
    "undecodable": lambda text: text.replace("a", "\ufffd"),
}


def plain_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(st.text("aé#< \n\n\r\x1c\u00a0🙂", max_size=60))
def test_measurements_match_reference_counts(text):
    assert measure(text)[:5] == plain_counts(text)


def test_each_corruption_violates_only_its_own_rule(spark):
    texts = [
        generate_text(0, 50),
        *(corrupt(generate_text(1, 120)) for corrupt in TEXT_CORRUPTIONS.values()),
    ]
    evaluated_df = evaluate_quality_rules(documents(spark, texts)).cache()
    assert collect_by_doc_id(apply_policy(evaluated_df), "violated") == [
        "",
        *TEXT_CORRUPTIONS,
    ]
    lenient_rows = collect_by_doc_id(
        apply_policy(evaluated_df, LENIENT_POLICY), "kept", "policy_version"
    )
    assert lenient_rows == [
        (name not in LENIENT_POLICY.rules, "1") for name in ("", *TEXT_CORRUPTIONS)
    ]


def test_ablation_matches_applying_modified_policy(spark):
    corruptions = [str, *TEXT_CORRUPTIONS.values(), lambda text: text.replace(".", "")]
    texts = [
        outer(inner(generate_text(2, 120)))
        for outer in corruptions
        for inner in corruptions
    ]
    evaluated_df = evaluate_quality_rules(documents(spark, texts)).cache()
    rows = collect_by_doc_id(evaluated_df, "failure_bits", "n_words")
    expected = Counter()
    for name, bit in RULE_BITS.items():
        mask = Policy("changed", tuple(set(STANDARD_POLICY.rules) ^ {name})).mask
        flipped_word_counts = [
            n_words
            for bits, n_words in rows
            if (bits & STANDARD_POLICY.mask > 0) != (bits & mask > 0)
        ]
        n_failed = sum(bits & bit > 0 for bits, _ in rows)
        expected[
            name,
            name in STANDARD_POLICY.rules,
            n_failed,
            len(flipped_word_counts),
            sum(flipped_word_counts),
        ] = 1
    assert collect_row_counts(ablate_rules(evaluated_df)) == expected
    assert ablate_rules(evaluated_df, by=["doc_id"]).count() == len(texts) * len(
        RULE_BITS
    )


def test_rules_handle_edge_case_rows(spark):
    long_text = generate_text(3, 120_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (20, generate_text(4, 60)),
        (20, generate_text(4, 60)),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, DOCS_SCHEMA, rows), "kept", "n_words", "failure_bits"
    )
    evaluated_df = evaluate_quality_rules(docs_df).cache()
    assert_conflicting_columns_preserved(apply_policy(evaluated_df))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert collect_by_doc_id(evaluated_df.where("doc_id < 20"), *count_columns) == list(
        map(plain_counts, EDGE_CASE_TEXTS)
    )
    strict_df = apply_policy(evaluated_df, STRICT_POLICY).where("doc_id IS NULL")
    assert collect_row_counts(strict_df, "violated") == {("too_long",): 1}
    assert collect_row_counts(filter_by_policy(docs_df)) == collect_row_counts(
        docs_df.where("doc_id IS NULL OR doc_id = 20")
    )
    assert ablate_rules(evaluate_quality_rules(docs_df.limit(0))).collect() == []


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="too_dull"):
        Policy("9", ("too_short", "too_dull"))


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_learns_prior_and_decision_boundary_from_overlapping_classes(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(6000) < prior
    features = rng.normal(0, 0.1, (6000, 3)) + np.outer(is_positive, [0.3, -0.3, 0])
    pu_labels = is_positive * (rng.random(6000) < 0.4) * 1.0
    estimated_prior = estimate_prior(features, pu_labels, np.ones(6000))
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    weights = fit_non_negative_pu(features, pu_labels, np.ones(6000), estimated_prior)
    predicted = features @ weights[:-1] + weights[-1] > 0
    assert np.mean((predicted == is_positive)[pu_labels == 0]) > 0.95


def test_detects_low_quality_documents_without_negative_labels(spark):
    corruptions = [
        TEXT_CORRUPTIONS[name] for name in ("repeated_phrases", "symbols", "capitals")
    ]
    texts = [
        generate_text(n, 60 + n) if n % 4 else corruptions[n % 3](generate_text(n, 90))
        for n in range(400)
    ]
    docs_df = documents(spark, texts)
    positives_df = docs_df.where("doc_id % 4 > 0 AND doc_id % 5 > 1")
    model = fit_quality_model(with_measurements(docs_df), positives_df)
    assert model.prior == pytest.approx(0.75, abs=0.05)
    held_out_scores = collect_by_doc_id(
        score_quality(docs_df.where("doc_id % 5 <= 1"), model), "doc_id", "score"
    )
    assert all((score > 0.5) == (doc_id % 4 > 0) for doc_id, score in held_out_scores)


def test_scoring_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, generate_text(1, 80))] * 2,
        (None, generate_text(2, 100_000)),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, DOCS_SCHEMA, rows), "score", "n_words"
    )
    model = fit_quality_model(
        with_measurements(docs_df), docs_df.where("doc_id = 20 OR doc_id IS NULL")
    )
    scored_df = score_quality(docs_df, model).cache()
    assert_conflicting_columns_preserved(scored_df)
    assert scored_df.where(
        "score BETWEEN 0 AND 1 AND n_words = 'n_words'"
    ).count() == len(rows)
    assert (
        len(set(collect_by_doc_id(scored_df.where("doc_id IN (0, 1)"), "score"))) == 1
    )

    untrained_model = fit_quality_model(with_measurements(docs_df.limit(0)), docs_df)
    assert set(
        collect_row_counts(score_quality(docs_df, untrained_model), "score")
    ) == {(0.5,)}
