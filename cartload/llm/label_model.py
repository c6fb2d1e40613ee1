"""Estimation of labeller reliability without ground-truth labels.

Uses the model of Dawid and Skene (1979): labellers vote or abstain independently given a row's true
class (good or bad), each according to its own confusion matrix. Expectation-maximisation finds the
confusion matrices that best explain the observed votes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BAD, GOOD, ABSTAIN = 0, 1, 2

_MAX_STEPS = 200
_TOLERANCE = 1e-6
# Pseudo-counts by class and vote. They encode the prior that labellers are better than chance,
# which prevents label switching and regularises the estimates on a small corpus.
_PRIOR_VOTES = np.array([[1.0, 0.1, 1.0], [0.01, 1.0, 1.0]])


@dataclass(frozen=True)
class LabelModel:
    """Class priors ``shares[class]`` and confusion matrices ``habits[labeller, class, vote]``."""

    shares: np.ndarray
    habits: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each row is good, given one vote per labeller."""
        log_likelihood_ratios = np.log(self.habits[:, GOOD] / self.habits[:, BAD])
        log_odds = log_likelihood_ratios[
            np.arange(len(log_likelihood_ratios)), votes
        ].sum(axis=1)
        return (
            1 + np.tanh((log_odds + np.log(self.shares[GOOD] / self.shares[BAD])) / 2)
        ) / 2

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint_probs = self.habits[:, :, :ABSTAIN] * self.shares[:, None]
        return joint_probs.trace(axis1=1, axis2=2) / joint_probs.sum(axis=(1, 2))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model to the distinct vote patterns and their row counts.

    Initially, a row is treated as bad if at least two labellers vote bad, and as uncertain if
    exactly one does.
    """
    one_hot_votes = np.eye(3)[patterns]
    p_good = np.maximum(1 - (patterns == BAD).sum(axis=1) / 2, 0)
    for _ in range(_MAX_STEPS):
        class_counts = np.stack([1 - p_good, p_good]) * counts
        vote_counts = (
            np.einsum("cp,plv->lcv", class_counts, one_hot_votes) + _PRIOR_VOTES
        )
        class_priors = (class_counts.sum(axis=1) + 1) / (counts.sum() + 2)
        model = LabelModel(
            class_priors, vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        p_good, prev_p_good = model.posterior(patterns), p_good
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return model
