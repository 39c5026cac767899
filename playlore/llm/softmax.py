"""Multinomial logistic regression over sparse binary features, for a bounded set of examples."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

Example = tuple[Sequence[str], str]  # (distinct features, class label)

_STEPS = 200
_LEARNING_RATE = 0.5
_PENALTY = 0.05


@dataclass(frozen=True)
class SparseSoftmax:
    features: list[str]
    classes: list[str]
    weights: np.ndarray  # shape (n_features, n_classes)
    intercepts: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[Example], classes: list[str], max_features: int
    ) -> Self:
        """Minimise L2-penalised log loss with AdaGrad on the most frequent repeated features."""
        counts = Counter(feature for features, _ in examples for feature in features)
        features = [
            feature for feature, count in counts.most_common(max_features) if count > 1
        ]
        rows, columns = _nonzero_indices(
            [feature_set for feature_set, _ in examples], features
        )
        targets = _one_hot(examples, classes)
        weights = np.zeros((len(features), len(classes)))
        intercepts = np.zeros(len(classes))
        accumulators = [np.zeros_like(weights), np.zeros_like(intercepts)]
        for _ in range(_STEPS):
            errors = (
                _softmax(
                    _sum_by_group(rows, weights[columns], len(examples)) + intercepts
                )
                - targets
            )
            weight_gradient = (
                _sum_by_group(columns, errors[rows], len(features)) + _PENALTY * weights
            )
            gradients = weight_gradient, errors.sum(axis=0)
            for params, gradient, accumulator in zip(
                (weights, intercepts), gradients, accumulators
            ):
                accumulator += gradient**2
                params -= _LEARNING_RATE * gradient / (np.sqrt(accumulator) + 1)
        return cls(features, classes, weights, intercepts)

    def calibrated(self, holdout: Sequence[Example]) -> Self:
        """Return the model calibrated on a holdout set by temperature scaling (Guo et al., 2017).

        Targets are smoothed as in Platt scaling, so a perfectly classified holdout set does not
        push probabilities to 0 or 1.
        """
        if not holdout:
            return self
        logits = self._logits([features for features, _ in holdout])
        smoothing = 1 / (len(holdout) + 2)
        targets = (1 - smoothing) * _one_hot(holdout, self.classes) + smoothing / len(
            self.classes
        )
        scale = max(
            np.geomspace(0.25, 4, 41),
            key=lambda factor: (
                targets * np.log(_softmax(factor * logits) + 1e-300)
            ).sum(),
        )
        return replace(
            self, weights=scale * self.weights, intercepts=scale * self.intercepts
        )

    def predict(self, feature_sets: Sequence[Sequence[str]]) -> np.ndarray:
        """Return the class probabilities for each feature set."""
        return _softmax(self._logits(feature_sets))

    def _logits(self, feature_sets: Sequence[Sequence[str]]) -> np.ndarray:
        rows, columns = _nonzero_indices(feature_sets, self.features)
        return (
            _sum_by_group(rows, self.weights[columns], len(feature_sets))
            + self.intercepts
        )


def _nonzero_indices(
    feature_sets: Sequence[Sequence[str]], features: list[str]
) -> np.ndarray:
    """Return the row and column indices of the design matrix's nonzero entries."""
    vocab = {feature: index for index, feature in enumerate(features)}
    indices = [
        (row, vocab[f])
        for row, sample in enumerate(feature_sets)
        for f in sample
        if f in vocab
    ]
    return np.array(indices, np.int64).reshape(-1, 2).T


def _one_hot(examples: Sequence[Example], classes: list[str]) -> np.ndarray:
    return np.eye(len(classes))[[classes.index(label) for _, label in examples]]


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(groups, column, num_groups) for column in values.T]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
