"""Positive-unlabelled (PU) learning of a linear classifier on weighted feature vectors."""

from collections.abc import Callable

import numpy as np

_STEPS = 1500
_LEARNING_RATE = 0.05
_DECAY = 1e-5


def estimate_prior(
    features: np.ndarray, positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the positive class prior using best-bin estimation (Garg et al., 2021).

    ``positive_counts`` and ``unlabelled_counts`` give the number of examples per feature vector.
    The vectors are ranked by a positive-versus-unlabelled classifier. The top-ranked examples are
    assumed to be all positive, so the ratio of the unlabelled and positive fractions above a cutoff
    estimates the prior. The cutoff that minimises the upper confidence bound on this ratio is used.
    """
    design_matrix = _with_intercept(features)
    positive_mass = positive_counts / positive_counts.sum()
    unlabelled_mass = unlabelled_counts / unlabelled_counts.sum()
    weights = _minimise_with_adam(
        design_matrix,
        lambda probs: probs * unlabelled_mass - (1 - probs) * positive_mass,
    )
    order = np.argsort(-(design_matrix @ weights), kind="stable")
    positive_tail = np.cumsum(positive_mass[order])
    unlabelled_tail = np.cumsum(unlabelled_mass[order])
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (positive_counts, unlabelled_counts)
    )
    best_cutoff = np.argmax(positive_tail / (unlabelled_tail + error_bound))
    return float(min(unlabelled_tail[best_cutoff] / positive_tail[best_cutoff], 1))


def fit_non_negative_pu(
    features: np.ndarray,
    positive_counts: np.ndarray,
    unlabelled_counts: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Minimise the non-negative PU risk (Kiryo et al., 2017) with the sigmoid loss.

    The unbiased estimate of the negative-class risk is the risk on the unlabelled data minus the
    contribution of its positives. An estimate below zero indicates overfitting, so that step
    performs gradient ascent on it instead. Returns the weights followed by the intercept.
    """
    positive_mass = prior * positive_counts / positive_counts.sum()
    unlabelled_mass = unlabelled_counts / unlabelled_counts.sum()

    def compute_logit_gradients(probs: np.ndarray) -> np.ndarray:
        sigmoid_grad = probs * (1 - probs)
        negative_mass = unlabelled_mass - positive_mass
        return sigmoid_grad * (
            negative_mass - positive_mass
            if negative_mass @ probs >= 0
            else -negative_mass
        )

    return _minimise_with_adam(_with_intercept(features), compute_logit_gradients)


def _with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _minimise_with_adam(
    design_matrix: np.ndarray, gradient_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run full-batch Adam. ``gradient_fn`` maps probabilities to the risk gradient per logit."""
    weights, first_moment, second_moment = np.zeros((3, design_matrix.shape[1]))
    for step in range(1, _STEPS + 1):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = gradient_fn(probs) @ design_matrix + _DECAY * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        gradient_rms = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        weights -= (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * first_moment
            / (1 - 0.9**step)
            / gradient_rms
        )
    return weights
