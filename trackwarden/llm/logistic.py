"""Logistic regression for converting scores to probabilities."""

from collections.abc import Sequence

import numpy as np

from trackwarden.llm.lbfgs import minimize


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    penalty: float,
    prior: Sequence[float],
) -> list[float]:
    """Fit weights to `positives` out of `totals` observations per row, with an L2 `penalty` centred on `prior`."""

    def objective(delta: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ (delta + prior)
        loss = totals @ np.logaddexp(0, log_odds) - positives @ log_odds
        gradient = features.T @ (totals * sigmoid(log_odds) - positives)
        return loss + penalty * (delta @ delta) / 2, gradient + penalty * delta

    return (minimize(objective, len(prior), iterations=100) + prior).tolist()
