"""The logistic function and Platt scaling for score calibration."""

import numpy as np


def logistic(logits: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(-logits))`` without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of labels on margins and return its slope and intercept.

    Following Platt (1999), labels are smoothed by one pseudo-count so that separable or
    single-class data has a finite solution. With no examples, every margin maps to 0.5.
    """
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights, ridge = np.zeros(2), 1e-3
    for _ in range(50):
        predicted = logistic(inputs @ weights)
        gradient = inputs.T @ (predicted - targets) + ridge * weights
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max() / 2, 1)
    return float(weights[0]), float(weights[1])
