"""A generative label model that learns the accuracies and dependencies of noisy labelling functions (LFs).

    P(label, votes) = P(label) * product over LFs of P(vote | label, vote of the LF's parent)

The parents form a Chow-Liu forest over the LFs that are conditionally dependent given the label, so
correlated evidence is not double-counted. The structure and probabilities are fitted jointly by
expectation-maximisation. Ground-truth labels are optional, and any that are provided are held fixed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNKNOWN_LABEL = -1
EM_STEPS = 60
# Pseudo-count, in documents, for the prior that an LF fires at its overall rate.
SMOOTHING = 1.0


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``firing[label, parent's vote, lf]`` is the probability that an LF fires; a root's parent is -1.
    ``accuracies`` holds the probability that each LF is correct when it fires, and ``correlations``
    holds the within-class correlations between LFs.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(
        self, votes: np.ndarray, known_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the probability of label 1 for each row of votes, or the row's known label if it has one."""
        probs = self.firing[
            :,
            np.where(self.parents < 0, 0, votes[:, self.parents]),
            np.arange(votes.shape[1]),
        ]
        p_clean, p_toxic = np.where(votes, probs, 1 - probs).prod(axis=2) * [
            [1 - self.prior],
            [self.prior],
        ]
        posterior = p_toxic / (p_clean + p_toxic)
        return (
            posterior
            if known_labels is None
            else np.where(known_labels == UNKNOWN_LABEL, posterior, known_labels)
        )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    known_labels: np.ndarray,
    lf_labels: np.ndarray,
) -> LabelModel:
    """Fit the model to distinct vote patterns, given their document counts and labels (0, 1 or ``UNKNOWN_LABEL``)."""
    margin = votes @ (2 * lf_labels - 1)
    posterior = np.where(
        known_labels == UNKNOWN_LABEL,
        1 / (1 + np.exp(2.5 - 2.5 * margin)),
        known_labels,
    )
    for _ in range(EM_STEPS):
        model = _m_step(votes, np.array([1 - posterior, posterior]) * counts, lf_labels)
        posterior = model.posterior(votes, known_labels)
    return model


def _m_step(
    votes: np.ndarray, expected_counts: np.ndarray, lf_labels: np.ndarray
) -> LabelModel:
    """Re-estimate the model from the expected document count of each label and vote pattern."""
    lf_indices = np.arange(votes.shape[1])
    totals = expected_counts.sum(axis=1)
    outcomes = np.array([1 - votes, votes], float)
    # joint[label, a, b, i, j] counts the documents in which LF i votes a and LF j votes b.
    joint = np.array(
        [
            [[(a.T * weights) @ b for b in outcomes] for a in outcomes]
            for weights in expected_counts
        ]
    )
    fire_counts = expected_counts @ votes
    overall_rates = (fire_counts.sum(axis=0) + 0.5) / (totals.sum() + 1)

    parents = _maximum_spanning_forest(
        _pairwise_likelihood_gains(joint), penalty=np.log(totals.sum() + 2)
    )
    parent_joint = joint[..., parents, lf_indices]
    conditional_counts = np.where(
        parents < 0, fire_counts[:, None], parent_joint[:, :, 1]
    )
    conditional_totals = np.where(
        parents < 0, totals[:, None, None], parent_joint.sum(axis=2)
    )

    covariance = joint[:, 1, 1].sum(axis=0) - fire_counts.T @ (
        fire_counts / np.maximum(totals, 1e-12)[:, None]
    )
    std = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return LabelModel(
        prior=(totals[1] + 0.1) / (totals.sum() + 1),
        parents=parents,
        firing=(conditional_counts + SMOOTHING * overall_rates)
        / (conditional_totals + SMOOTHING),
        accuracies=(fire_counts[lf_labels, lf_indices] + 0.5)
        / (fire_counts.sum(axis=0) + 1),
        correlations=covariance / np.outer(std, std),
    )


def _pairwise_likelihood_gains(joint: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain from adding an edge between each pair of LFs."""
    marginal_products = joint.sum(axis=2, keepdims=True) * joint.sum(
        axis=1, keepdims=True
    )
    independent_joint = marginal_products / np.maximum(
        joint.sum(axis=(1, 2), keepdims=True), 1e-12
    )
    return (joint * np.log((joint + 1e-12) / (independent_joint + 1e-12))).sum(
        axis=(0, 1, 2)
    )


def _maximum_spanning_forest(gains: np.ndarray, penalty: float) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of the edges whose gain exceeds ``penalty``."""
    parents = np.full(len(gains), -1)
    best_gain = np.full(len(gains), penalty)
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_gain[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gain)
        parents[improved], best_gain[improved] = node, gains[node, improved]
    return parents
