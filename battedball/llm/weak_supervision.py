"""Weak supervision from the votes of noisy labeling functions (Ratner et al., 2016).

A vote is 1, -1 or 0 (abstain). The label model assumes that labeling functions are conditionally
independent, each with its own accuracy (its reliability), and that the class prior is uniform.
"""

from dataclasses import dataclass

import numpy as np

PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 50
RELIABILITY_RANGE = (0.55, 0.99)
NO_VOTE_LOG_ODDS = -3.0
FEATURE_BUCKETS = 2**18


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, n_iter: int = 200
) -> np.ndarray:
    """Estimate each labeling function's reliability with expectation-maximisation.

    ``votes`` holds the distinct vote patterns and ``counts`` their frequencies. Rows with a single
    vote carry no information about reliability and are excluded. The prior adds ``PRIOR_VOTES``
    pseudo-counts, which keeps a function that rarely overlaps others near ``PRIOR_RELIABILITY``.
    """
    weights = counts * (np.abs(votes).sum(axis=1) > 1)
    vote_counts = weights @ np.abs(votes)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(n_iter):
        expected_labels = 2 * _sigmoid(votes @ _log_odds(reliabilities)) - 1
        correct_counts = (vote_counts + (weights * expected_labels) @ votes) / 2
        estimates = (correct_counts + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            vote_counts + PRIOR_VOTES
        )
        reliabilities = estimates.clip(*RELIABILITY_RANGE)
    return reliabilities


@dataclass(frozen=True)
class VoteClassifier:
    """Logistic regression on the votes and on a fixed number of hashed features per example."""

    reliabilities: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def probability(self, votes: np.ndarray, features: np.ndarray) -> np.ndarray:
        vote_logits = np.where(
            votes.any(axis=1), votes @ self.vote_weights, NO_VOTE_LOG_ODDS
        )
        return _sigmoid(vote_logits + self.feature_weights[features].sum(axis=1))


def fit_classifier(
    votes: np.ndarray,
    features: np.ndarray,
    reliabilities: np.ndarray,
    l2_penalty: float = 2.0,
    n_iter: int = 100,
) -> VoteClassifier:
    """Fit a classifier to the weighted vote's soft labels, initialised with the vote's weights.

    Each example is duplicated with its votes masked. This forces the features to predict the
    label, so the classifier generalises to examples on which every labeling function abstains.
    """
    init_weights = _log_odds(reliabilities)
    model = VoteClassifier(reliabilities, init_weights, np.zeros(FEATURE_BUCKETS))
    targets = np.tile(model.probability(votes, features), 2)
    votes, features = np.vstack([votes, 0 * votes]).astype(float), np.vstack(
        [features, features]
    )

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(), values.repeat(features.shape[1]), FEATURE_BUCKETS
        )

    # Dividing the gradient by an upper bound on the curvature ensures each step lowers the loss.
    bound = (np.abs(votes).sum(axis=1) + features.shape[1]) / 4
    vote_curvature = bound @ np.abs(votes) + l2_penalty
    feature_curvature = sum_by_feature(bound) + l2_penalty
    for _ in range(n_iter):
        errors = model.probability(votes, features) - targets
        vote_gradient = errors @ votes + l2_penalty * (
            model.vote_weights - init_weights
        )
        feature_gradient = sum_by_feature(errors) + l2_penalty * model.feature_weights
        model = VoteClassifier(
            reliabilities,
            model.vote_weights - vote_gradient / vote_curvature,
            model.feature_weights - feature_gradient / feature_curvature,
        )
    return model


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
