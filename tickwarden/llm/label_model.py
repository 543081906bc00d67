"""Weak supervision models, trained on conflicting labeling functions without ground truth.

Both models take distinct rows weighted by their counts, so a small aggregate table represents the whole corpus.
"""

import numpy as np

# Prior accuracy of a labeling function, and the weight of that prior as a fraction of the function's vote count.
_PRIOR_RELIABILITY, _PRIOR_WEIGHT = 0.8, 0.1


def fit_reliabilities(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a label model to votes of 1, -1 or 0 by expectation-maximization, assuming independent errors.

    Returns each labeling function's accuracy when it doesn't abstain, and each row's probability of being positive.
    """
    vote_counts = counts @ (votes != 0)
    pseudo_counts = _PRIOR_WEIGHT * vote_counts + 1
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(iterations):
        positive_probs = _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        expected_correct = (counts * positive_probs) @ (votes == 1) + (
            counts * (1 - positive_probs)
        ) @ (votes == -1)
        # Clamp at 0.5 so that an unreliable labeling function is ignored rather than inverted.
        reliabilities = np.maximum(
            (expected_correct + pseudo_counts * _PRIOR_RELIABILITY)
            / (vote_counts + pseudo_counts),
            0.5,
        )
    return reliabilities, positive_probs


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    l2_penalty: float = 1e-4,
) -> np.ndarray:
    """Fit a logistic regression to soft targets with Newton's method and return its weights."""
    sample_weights = counts / max(counts.sum(), 1)
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - targets)) + l2_penalty * weights
        )
        hessian = (
            features.T * sample_weights * predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
