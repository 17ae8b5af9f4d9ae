"""Weak supervision: train a classifier from noisy labeling functions, without hand-labelled data.

Both the label model and the classifier need only the count of each feature combination. Spark
aggregates these counts; the result has at most ``2 ** features`` rows regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np

PRIOR_ROWS = 20
PRIOR_POSITIVE_RATE = 0.2
PRIOR_FIRES_RIGHTLY = 0.5
PRIOR_FIRES_WRONGLY = 0.05
MIN_RATE = 0.01

_ITERATIONS = 200
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Reliabilities:
    """The positive class rate, and each labeling function's firing rate on each class."""

    share: float
    on_true: np.ndarray
    on_false: np.ndarray

    def log_odds(self) -> np.ndarray:
        """Return the positive class log-odds as a bias and one weight per labeling function."""
        abstain_log_ratios = np.log1p(-self.on_true) - np.log1p(-self.on_false)
        bias = np.log(self.share / (1 - self.share)) + abstain_log_ratios.sum()
        return np.append(
            bias, np.log(self.on_true / self.on_false) - abstain_log_ratios
        )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def estimate_reliabilities(
    fired: np.ndarray,
    votes_positive: np.ndarray,
    known_positive: np.ndarray,
    counts: np.ndarray,
) -> tuple[Reliabilities, np.ndarray]:
    """Fit a Dawid-Skene (1979) label model by EM; return it with each row's positive probability.

    ``fired`` has a row per combination and a column per labeling function; ``votes_positive`` marks
    the functions that vote positive. Two kinds of row anchor the classes: ``known_positive`` rows
    are positive, and other rows without a positive vote are negative. Rates are clipped to
    ``[MIN_RATE, 1 - MIN_RATE]`` so that no labeling function is treated as perfectly accurate.
    """

    def smooth_rate(hits, total, prior_rate):
        rate = (hits + PRIOR_ROWS * prior_rate) / (total + PRIOR_ROWS)
        return np.clip(rate, MIN_RATE, 1 - MIN_RATE)

    model = prior = Reliabilities(
        PRIOR_POSITIVE_RATE,
        np.where(votes_positive, PRIOR_FIRES_RIGHTLY, PRIOR_FIRES_WRONGLY),
        np.where(votes_positive, PRIOR_FIRES_WRONGLY, PRIOR_FIRES_RIGHTLY),
    )
    has_positive_vote = fired[:, votes_positive].any(axis=1)
    for _ in range(_ITERATIONS):
        weights = model.log_odds()
        posterior = np.where(
            known_positive,
            1.0,
            has_positive_vote * _logistic(weights[0] + fired @ weights[1:]),
        )
        positives = counts * posterior
        negatives = counts * (1 - posterior)
        model = Reliabilities(
            float(smooth_rate(positives.sum(), counts.sum(), prior.share)),
            smooth_rate(positives @ fired, positives.sum(), prior.on_true),
            smooth_rate(negatives @ fired, negatives.sum(), prior.on_false),
        )
        if np.abs(model.log_odds() - weights).max() < _TOLERANCE:
            break
    return model, posterior


def fit_classifier(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression on soft labels by damped Newton steps; return bias and weights.

    An L2 penalty shrinks towards ``prior_weights``, which sets the weights of unseen features.
    """
    design = np.column_stack([np.ones(len(features)), features])
    weights = prior_weights.copy()
    for _ in range(_ITERATIONS):
        predicted = _logistic(design @ weights)
        gradient = (
            design.T @ (counts * (predicted - soft_labels)) + weights - prior_weights
        )
        hessian = (design.T * counts * predicted * (1 - predicted)) @ design + np.eye(
            len(prior_weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
