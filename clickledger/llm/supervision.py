"""Weak supervision: learn from the votes of noisy labelers without ground-truth labels.

Both the label model and the classifier are fit on distinct vote and feature patterns weighted by
row count, so they cover the whole corpus with an input whose size is independent of corpus size.
"""

import numpy as np

# Prior on each labeler's accuracy, and the weight of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20

# L2 regularization strength for the classifier.
L2_PENALTY = 0.1

TOLERANCE = 1e-7
MAX_ITERATIONS = 100_000


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate the accuracy of each labeler's votes using expectation-maximization.

    ``votes`` has one column per labeler with values 1, -1 or 0 (abstain). This is the one-coin
    model of Dawid and Skene (1979) with a uniform class prior. Patterns with fewer than two votes
    are excluded because they carry no information about accuracy and only slow convergence.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    total_votes = counts @ np.abs(votes) + PRIOR_VOTES
    estimate = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(MAX_ITERATIONS):
        probs = posterior(votes, estimate)
        correct = (counts * probs) @ (votes > 0) + (counts * (1 - probs)) @ (votes < 0)
        previous = estimate
        estimate = (correct + PRIOR_RELIABILITY * PRIOR_VOTES) / total_votes
        estimate = np.maximum(estimate, 0.5)
        if np.abs(estimate - previous).max() < TOLERANCE:
            return estimate
    raise RuntimeError("the reliabilities did not converge")


def posterior(votes: np.ndarray, reliability: np.ndarray) -> np.ndarray:
    """Return the posterior probability of a true span for each vote pattern."""
    return _sigmoid(votes @ np.log(reliability / (1 - reliability)))


def fit_classifier(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft ``targets`` using the damped Newton method."""
    weights = np.zeros(features.shape[1])
    for _ in range(MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + L2_PENALTY * weights
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if gradient @ step < TOLERANCE:
            return weights
    raise RuntimeError("the span classifier did not converge")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
