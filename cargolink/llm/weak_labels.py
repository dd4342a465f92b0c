"""Weak supervision: learn from noisy labeler votes without ground-truth labels.

Both models are fitted on a table of distinct patterns and their counts. These are sufficient
statistics for the corpus, and the table's size is bounded by the number of possible patterns.
"""

import numpy as np

# Prior on labeler accuracy, as pseudo-counts: 16 correct votes out of 20.
PRIOR_RIGHT, PRIOR_VOTES = 16.0, 20.0
MAX_ITERATIONS = 500
TOLERANCE = 1e-8


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    ``votes`` has one row per pattern and one column per labeler, with values 1, -1 or 0 (abstain).
    Labelers are assumed to make independent errors (Dawid and Skene, 1979) and to be no worse than
    chance, which rules out the label-flipped solution.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES)
    vote_counts = counts @ (votes != 0)
    for _ in range(MAX_ITERATIONS):
        p_positive = compute_soft_labels(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * p_positive + (votes < 0) * (1 - p_positive)
        )
        previous = reliabilities
        reliabilities = np.maximum(
            (expected_correct + PRIOR_RIGHT) / (vote_counts + PRIOR_VOTES), 0.5
        )
        if np.abs(reliabilities - previous).max() < TOLERANCE:
            break
    return reliabilities


def compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return each pattern's positive-class probability, or 0 if all labelers abstained."""
    return _sigmoid(votes @ log_odds(reliabilities)) * votes.any(axis=1)


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to log-odds, used to weight votes by labeler reliability."""
    return np.log(probabilities / (1 - probabilities))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on soft labels, with a unit Gaussian prior centred on ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + np.square(weights - prior).sum() / 2

    weights = prior
    for _ in range(MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + weights - prior
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
