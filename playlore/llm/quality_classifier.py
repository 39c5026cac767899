"""A quality classifier trained only on trusted documents and unlabelled web text.

It needs no negative labels and no sampling: Spark aggregates all documents into the cells of a
fixed feature grid, and the model is fitted to the per-cell counts and means.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlore.llm.documents import sanitize_text, with_struct_fields
from playlore.llm.measurements import compute_text_metrics
from playlore.llm.pu_learning import estimate_prior, fit_non_negative_pu
from playlore.operators.joins import skew_join


class Feature(NamedTuple):
    """The square root of a ratio of two text metrics, capped at 1, with bin edges in ``cuts``."""

    part: str
    whole: str
    cuts: tuple[float, ...]

    def value(self) -> Column:
        return F.sqrt(
            F.least(F.expr(self.part) / F.greatest(self.whole, F.lit(1)), F.lit(1.0))
        )


# The grid has 2 * 3**9 cells, which bounds the number of rows collected to the driver.
FEATURES = {
    "shortness": Feature("1", "n_words", (0.15,)),
    "repeated_phrases": Feature("n_repeat_words", "n_words", (0.3, 0.7)),
    "repeated_words": Feature("n_words - n_distinct_words", "n_words", (0.5, 0.75)),
    "repeated_lines": Feature("n_dup_lines", "n_lines", (0.2, 0.65)),
    "unfinished_lines": Feature("n_lines - n_sentence_lines", "n_lines", (0.3, 0.8)),
    "symbols": Feature("n_symbols", "n_words", (0.2, 0.5)),
    "exclamations": Feature("n_exclamations", "n_words", (0.2, 0.5)),
    "capitals": Feature("n_capitals", "n_letters", (0.3, 0.7)),
    "digits": Feature("n_digits", "word_chars", (0.2, 0.5)),
    "non_letters": Feature("word_chars - n_letters", "word_chars", (0.3, 0.5)),
}


@dataclass(frozen=True)
class QualityModel:
    weights: dict[str, float]
    intercept: float
    prior: (
        float | None
    )  # fraction of good documents in the corpus; None if the model is untrained

    def score(self) -> Column:
        """Return a score from 0 to 1, higher for better text. Requires the text metric columns."""
        terms = (
            weight * FEATURES[name].value() for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def with_measurements(docs: DataFrame) -> DataFrame:
    """Add the text metrics needed for fitting and scoring. Null text is treated as empty."""
    return with_struct_fields(docs, compute_text_metrics(sanitize_text()))


def fit_quality_model(
    corpus: DataFrame, trusted: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit a model to a corpus with text metrics, using each ``doc_id`` in ``trusted`` as a positive.

    The whole corpus is the unlabelled sample. The ``prior`` is estimated if not provided.
    Duplicate corpus rows each count, while ``trusted`` is deduplicated. Null ids are never
    trusted. If there are no trusted documents, the model scores everything 0.5.
    """
    feature_cols = [feature.value() for feature in FEATURES.values()]
    cell = F.array(
        *(
            _bucketize(value, feature.cuts)
            for value, feature in zip(feature_cols, FEATURES.values())
        )
    )
    binned_docs = corpus.select(
        "doc_id", cell.alias("cell"), F.array(*feature_cols).alias("values")
    )
    labels = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    # Decimal sums are independent of row order, which keeps the model deterministic.
    means = (
        F.avg(F.col("values")[i].cast("decimal(7, 6)"))
        for i in range(len(feature_cols))
    )
    cell_rows = (
        skew_join(binned_docs, labels, "doc_id", "left")
        .groupBy("cell")
        .agg(F.count("trusted"), F.count("*"), *means)
        .collect()
    )
    cell_stats = np.array([row[1:] for row in sorted(cell_rows)], float).reshape(
        -1, 2 + len(feature_cols)
    )
    positive_counts = cell_stats[:, 0]
    unlabelled_counts = cell_stats[:, 1]
    features = cell_stats[:, 2:]
    if not positive_counts.any():
        return QualityModel({}, 0.0, None)
    if prior is None:
        prior = estimate_prior(features, positive_counts, unlabelled_counts)
    *weights, intercept = fit_non_negative_pu(
        features, positive_counts, unlabelled_counts, prior
    ).tolist()
    return QualityModel(dict(zip(FEATURES, weights)), intercept, prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column based only on each row's text. Null text is treated as empty."""
    metrics = with_measurements(docs.select(F.struct("*").alias("row"), "text"))
    return metrics.select(
        F.col("row").withField("score", model.score()).alias("row")
    ).select("row.*")


def _bucketize(value: Column, bin_edges: tuple[float, ...]) -> Column:
    return sum((value > edge).cast("int") for edge in bin_edges)
