"""A support vector machine on Nyström features, trained on an in-memory sample."""

import warnings

import numpy as np

_MAX_STEPS = 100
_RIDGE = 0.01
_MIN_EIGENVALUE = 1e-4


def compute_whitening_matrix(landmark_kernel: np.ndarray) -> np.ndarray:
    """Compute the matrix that maps landmark kernel values to Nyström features."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    keep_mask = eigenvalues > _MIN_EIGENVALUE
    return (eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask])).astype(
        np.float32
    )


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias under squared hinge loss using Newton's method (Chapelle, 2007)."""
    design_matrix = np.column_stack([features, np.ones(len(features), features.dtype)])
    signs = np.where(is_positive, 1, -1).astype(design_matrix.dtype)
    ridge = np.eye(design_matrix.shape[1]) / cost

    def loss(weights: np.ndarray) -> float:
        slack = np.maximum(1 - signs * (design_matrix @ weights), 0)
        return weights @ weights / cost + slack @ slack

    weights = np.zeros(design_matrix.shape[1], design_matrix.dtype)
    for _ in range(_MAX_STEPS):
        violates_margin = signs * (design_matrix @ weights) < 1
        support = design_matrix[violates_margin]
        newton_weights = np.linalg.solve(
            support.T @ support + ridge, support.T @ signs[violates_margin]
        )
        step, prev_loss = newton_weights.astype(design_matrix.dtype) - weights, loss(
            weights
        )
        weights = min((weights + step / 2**halvings for halvings in range(8)), key=loss)
        if loss(weights) > prev_loss * (1 - 1e-4):
            break
    else:
        _warn_not_converged("support vector machine")
    return weights[:-1], float(weights[-1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit Platt scaling weights that map rows of margins to log-odds (Platt, 1999)."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    weights = np.zeros(margins.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(margins @ weights)
        hessian = margins.T * (probs * (1 - probs)) @ margins + _RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, margins.T @ (targets - probs) - _RIDGE * weights
        )
        weights += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-8:
            break
    else:
        _warn_not_converged("calibration")
    return weights


def _warn_not_converged(model_name: str) -> None:
    message = f"the {model_name} has not settled after {_MAX_STEPS} steps; its last weights are used"
    warnings.warn(message, RuntimeWarning, stacklevel=3)
