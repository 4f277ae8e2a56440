"""Logistic regression on a bounded sample, used to train and calibrate the classifiers."""

import numpy as np

_MAX_STEPS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Return the features as float64 with an intercept column of ones appended."""
    return np.column_stack([features, np.ones(len(features))])


def invert_symmetric(matrix: np.ndarray) -> np.ndarray:
    """Invert by eigendecomposition, since OpenBLAS's threaded LU can hang after a fork."""
    return np.linalg.pinv(matrix, hermitian=True)


def loss_derivatives(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and Hessian of the total log-loss. Both are additive across partitions."""
    probs = sigmoid(features @ weights)
    scaled = features * np.sqrt(probs * (1 - probs))[:, None]
    return features.T @ (probs - labels), scaled.T @ scaled


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    precision: np.ndarray,
    prior_mean: np.ndarray,
) -> np.ndarray:
    """Fit MAP weights under a Gaussian prior, using Newton's method with step halving."""

    def objective(weights: np.ndarray) -> float:
        margins = features @ weights
        deviation = weights - prior_mean
        loss = np.logaddexp(0.0, margins) - labels * margins
        return loss.sum() + deviation @ precision @ deviation / 2

    weights = prior_mean
    current_loss = objective(weights)
    for _ in range(_MAX_STEPS):
        gradient, hessian = loss_derivatives(features, labels, weights)
        step = invert_symmetric(hessian + precision) @ (
            gradient + precision @ (weights - prior_mean)
        )
        while (new_loss := objective(weights - step)) > current_loss:
            step = step / 2
        weights, improvement, current_loss = (
            weights - step,
            current_loss - new_loss,
            new_loss,
        )
        if improvement < 1e-6:
            break
    return weights


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and offset that map margins to log-odds.

    Uninformative or negatively correlated margins fall back to slope 0 and the prior log-odds.
    """
    slope, offset = fit_logistic(
        with_intercept(margins), labels, np.diag([1.0, 0.01]), np.zeros(2)
    )
    return (float(slope), float(offset)) if slope > 0 else (0.0, prior_log_odds(labels))


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed prior log-odds of the positive class."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
