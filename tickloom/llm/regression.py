"""Logistic regression for bounded training sets that fit in memory on one machine."""

import numpy as np

_MAX_NEWTON_ITERATIONS = 30
_ROWS_PER_BATCH = 2048


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> tuple[float, np.ndarray]:
    """Fit weighted ``targets`` in [0, 1] by Newton's method; return the intercept and coefficients."""
    params = np.zeros(features.shape[1] + 1)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        gradient = l2_penalty * params
        hessian = l2_penalty * np.eye(len(params))
        for start in range(0, len(features), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            design_matrix = np.insert(features[batch], 0, 1, axis=1).astype(float)
            probs = logistic(design_matrix @ params)
            gradient += design_matrix.T @ (
                sample_weights[batch] * (probs - targets[batch])
            )
            design_matrix *= np.sqrt(sample_weights[batch] * probs * (1 - probs))[
                :, None
            ]
            hessian += design_matrix.T @ design_matrix
        step = np.linalg.solve(hessian, gradient)
        params -= step
        if gradient @ step < 1e-3:
            break
    return float(params[0]), params[1:]
