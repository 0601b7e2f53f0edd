"""Logistic regression for calibrating raw model scores into probabilities."""

from collections.abc import Sequence

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-9


def predict_probabilities(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return the logistic regression probability for each row; `coefficients[0]` is the intercept."""
    logits = coefficients[0] + (features * coefficients[1:]).sum(axis=1)
    return np.exp(-np.logaddexp(0, -logits))


def calibrate(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    prior: Sequence[float],
    l2_reg: float = 0.1,
) -> np.ndarray:
    """Fit the coefficients for `predict_probabilities` to 0/1 `labels` using the damped Newton method.

    L2 regularisation towards `prior` keeps the coefficients finite on separable data. Returns `prior`
    if there are no rows.
    """
    fitted = prior = np.array(prior, float)
    if not len(labels):
        return prior
    design, weights = (
        np.column_stack([np.ones(len(labels)), features]),
        weights / weights.mean(),
    )

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        penalty = l2_reg / 2 * ((coefficients - prior) ** 2).sum()
        return weights @ (np.logaddexp(0, logits) - labels * logits) + penalty

    for _ in range(_MAX_ITERATIONS):
        predicted = predict_probabilities(features, fitted)
        gradient = design.T @ (weights * (predicted - labels)) + l2_reg * (
            fitted - prior
        )
        hessian = (
            design.T * weights * predicted * (1 - predicted)
        ) @ design + l2_reg * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(fitted - step) > loss(fitted):
            step /= 2
        fitted = fitted - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return fitted
