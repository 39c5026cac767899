"""Licence detection using only built-in Spark functions, so no Python runs on the executors.

A logistic regression over word n-grams predicts each paragraph's licence family, or ``unknown``. A
prediction is confirmed if the paragraph also contains most of one of that family's templates.
"""

import json
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlore.llm.documents import sanitize_text, with_struct_fields
from playlore.llm.licence_texts import (
    TEMPLATES,
    UNKNOWN_FAMILY,
    build_labelled_paragraphs,
)
from playlore.llm.softmax import SparseSoftmax

MAX_EXAMPLES = 20_000
MAX_NGRAMS = 2_000
MIN_CONTAINMENT = 0.7

_NGRAMS_PER_MAP = 8
# Common words that carry no signal for licence classification.
_STOP_WORDS = (
    "a an and are as at be for from in is it of on or that the this to was with".split()
)
# A paragraph ends at a line break that follows sentence-ending punctuation, or at a blank line.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)\s*"


@dataclass(frozen=True)
class LicenceModel:
    classifier: SparseSoftmax
    threshold: (
        float  # calibrated probability below which a paragraph is classified as unknown
    )
    templates: dict[str, list[list[str]]]  # n-grams of each template, keyed by family


def load_builtin_examples(spark: SparkSession) -> DataFrame:
    """Return labelled paragraphs (``family``, ``text``) built from licence names and notices."""
    rows = [
        {"family": family, "text": text} for family, text in build_labelled_paragraphs()
    ]
    examples = _nested_literal(rows, "array<struct<family string, text string>>")
    return spark.range(1, numPartitions=1).select(F.inline(examples))


def fit_licence_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    false_positive_rate: float = 0.01,
) -> LicenceModel:
    """Train on up to ``max_examples`` labelled paragraphs (``family``, ``text``), sampled by hash.

    Paragraphs without a licence are labelled ``unknown``; rows with nulls are ignored. A 20%
    holdout set is used to calibrate the probabilities and to raise the threshold from 0.5 until
    at most ``false_positive_rate`` of its unknown paragraphs are assigned a family.
    """
    features = _extract_ngrams(_extract_content_words(F.col("text")))
    rows = (
        examples.select("family", "text")
        .dropna()
        .orderBy(F.xxhash64("text", "family"))
        .limit(max_examples)
        .select(features, "family")
        .collect()
    )
    holdout = rows[4::5]
    training = [row for i, row in enumerate(rows) if i % 5 != 4]
    families = [
        UNKNOWN_FAMILY,
        *sorted({family for _, family in rows} - {UNKNOWN_FAMILY}),
    ]
    classifier = SparseSoftmax.fit(training, families, MAX_NGRAMS).calibrated(holdout)
    negative_probs = classifier.predict(
        [ngrams for ngrams, family in holdout if family == UNKNOWN_FAMILY]
    )
    negative_scores = negative_probs[:, 1:].max(axis=1, initial=0)
    threshold = max(
        float(
            np.quantile([*negative_scores, 0], 1 - false_positive_rate, method="higher")
        ),
        0.5,
    )
    return LicenceModel(
        classifier, threshold, _build_template_ngrams(examples.sparkSession)
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """Add ``licence_findings``, ``licences`` and ``licence`` to each row, without a shuffle.

    Each finding holds a zero-based ``paragraph`` index, the predicted ``family`` and its
    ``probability``, the ``containment`` score of the closest template, and a ``confirmed`` flag
    set when that score reaches ``min_containment``. ``licences`` lists the confirmed families,
    sorted by name. ``licence`` is the most probable of them, with ties going to the earliest
    paragraph, or ``unknown`` if there is none, as for null or empty text. Each row is scanned
    independently and in full.
    """
    vocabulary = [ngram for ngram in model.classifier.features if " " not in ngram]

    def tokenize_paragraph(text: Column, index: Column) -> Column:
        vocab_words = F.transform(
            _extract_content_words(text),
            lambda word: F.when(word.isin(vocabulary), word),
        )
        return F.struct(
            index.alias("number"), text.alias("text"), vocab_words.alias("known")
        )

    def classify(paragraph: Column) -> Column:
        return paragraph.withField(
            "best", _predict(_extract_ngrams(paragraph["known"]), model.classifier)
        )

    def has_predicted_licence(paragraph: Column) -> Column:
        prediction = paragraph["best"]
        return (prediction["family"] != UNKNOWN_FAMILY) & (
            prediction["probability"] > model.threshold
        )

    def build_finding(paragraph: Column) -> Column:
        prediction = paragraph["best"]
        return _evaluate_once(
            _containment_score(paragraph["text"], prediction["family"], model),
            lambda containment: F.struct(
                paragraph["number"].alias("paragraph"),
                prediction["family"].alias("family"),
                prediction["probability"].alias("probability"),
                containment.alias("containment"),
                (containment >= min_containment).alias("confirmed"),
            ),
        )

    paragraphs = F.transform(
        F.split(sanitize_text(), _PARAGRAPH_BREAK), tokenize_paragraph
    )
    # Skip paragraphs with no in-vocabulary words, as they have no features to classify.
    candidates = F.filter(
        paragraphs, lambda paragraph: F.exists(paragraph["known"], F.isnotnull)
    )
    findings = F.transform(
        F.filter(F.transform(candidates, classify), has_predicted_licence),
        build_finding,
    )
    return with_struct_fields(docs, _evaluate_once(findings, _summary))


def _summary(findings: Column) -> Column:
    confirmed = F.filter(findings, lambda finding: finding["confirmed"])
    sort_keys = F.transform(
        confirmed,
        lambda f: F.struct(
            -f["probability"], f["paragraph"], f["family"].alias("name")
        ),
    )
    return F.struct(
        F.coalesce(F.array_min(sort_keys)["name"], F.lit(UNKNOWN_FAMILY)).alias(
            "licence"
        ),
        F.array_sort(F.array_distinct(confirmed["family"])).alias("licences"),
        findings.alias("licence_findings"),
    )


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}0-9]+"), 0)


def _extract_content_words(text: Column) -> Column:
    return F.filter(_tokenize(text), lambda word: ~word.isin(_STOP_WORDS))


def _extract_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words, lambda word, i: F.concat(F.get(words, i), F.lit(" "), word)
    )


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams, excluding any that contain a null word."""
    return _evaluate_once(
        words,
        lambda w: F.array_union(
            F.array_compact(w), F.array_compact(_extract_bigrams(w))
        ),
    )


def _predict(ngrams: Column, classifier: SparseSoftmax) -> Column:
    """Return a struct of the most probable ``family`` and its ``probability``."""
    # Map lookups in Spark are linear scans, so hash the weights into many small maps.
    buckets: list[dict] = [
        {} for _ in range(len(classifier.features) // _NGRAMS_PER_MAP + 1)
    ]
    for ngram, weights in zip(
        classifier.features, classifier.weights.round(3).tolist()
    ):
        buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
    weight_table = _nested_literal(buckets, "array<map<string, array<double>>>")
    weight_rows = F.transform(
        ngrams,
        lambda g: F.get(weight_table, (F.crc32(g) % len(buckets)).cast("int"))[g],
    )
    logits = F.aggregate(
        F.array_compact(weight_rows),
        _nested_literal(classifier.intercepts.tolist(), "array<double>"),
        lambda acc, row: F.zip_with(acc, row, lambda total, weight: total + weight),
    )

    def select_top_class(class_logits: Column) -> Column:
        max_logit = F.array_max(class_logits)
        position = F.array_position(class_logits, max_logit).cast("int")
        sum_exp = F.aggregate(
            class_logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
        )
        family = F.element_at(
            _nested_literal(classifier.classes, "array<string>"), position
        )
        return F.struct(family.alias("family"), (1 / sum_exp).alias("probability"))

    return _evaluate_once(logits, select_top_class)


def _build_template_ngrams(spark: SparkSession) -> dict[str, list[list[str]]]:
    """Return each template's bigrams, keyed by family. One-word templates use their unigram."""

    def to_ngrams(template: Column) -> Column:
        words = _tokenize(template)
        return F.when(
            F.size(words) > 1, F.array_distinct(_extract_bigrams(words))
        ).otherwise(words)

    template_texts = _nested_literal(TEMPLATES, "map<string, array<string>>")
    template_ngrams = F.transform_values(
        template_texts, lambda _, templates: F.transform(templates, to_ngrams)
    )
    return spark.range(1, numPartitions=1).select(template_ngrams).first()[0]


def _containment_score(text: Column, family: Column, model: LicenceModel) -> Column:
    """Return the highest fraction of any template's n-grams found in the text.

    The score is 0 if the family has no templates.
    """
    templates = _nested_literal(model.templates, "map<string, array<array<string>>>")[
        family
    ]

    def score_templates(ngrams: Column) -> Column:
        return F.transform(
            templates, lambda t: F.size(F.array_intersect(t, ngrams)) / F.size(t)
        )

    return F.coalesce(
        F.array_max(_evaluate_once(_extract_ngrams(_tokenize(text)), score_templates)),
        F.lit(0.0),
    )


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses only once."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), func)[0]
