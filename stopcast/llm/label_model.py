"""A generative model that combines noisy labelling function (LF) votes into label probabilities.

Every vote is conditioned on the latent label. LFs with correlated errors are linked in a dependency
tree, where each is also conditioned on its parent's vote, so near-duplicate LFs are not counted as
independent evidence. Accuracies and the tree are estimated by expectation-maximisation using only
the row count of each vote pattern. Labelled rows anchor the estimate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prior probability that an LF fires when the true label matches its vote, and when it does not.
_PRIOR_RATES = 0.3, 0.01
_PRIOR_ROWS = 2.0


def _conditional_mutual_information(
    votes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the pairwise mutual information of LFs given the label, scaled by the row count."""
    mutual_info = np.zeros((votes.shape[1],) * 2)
    for row_weights in weights.T:
        for left in (votes, 1 - votes):
            for right in (votes, 1 - votes):
                joint = (left.T * row_weights) @ right
                expected = np.outer(row_weights @ left, row_weights @ right) / max(
                    row_weights.sum(), 1e-12
                )
                mutual_info += joint * np.log((joint + 1e-12) / (expected + 1e-12))
    return mutual_info


def _find_max_spanning_forest(edge_weights: np.ndarray, threshold: float) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of edges above ``threshold``, or -1."""
    parents = np.full(len(edge_weights), -1)
    best_weights = np.full(len(edge_weights), threshold)
    unvisited = np.ones(len(edge_weights), bool)
    while unvisited.any():
        node = np.where(unvisited, best_weights, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (edge_weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, edge_weights[node][improved]
    return parents


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``rates[label, parent_vote, lf]`` is the probability that an LF fires."""

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of binary votes."""
        votes = votes.astype(int)
        fire_probs = self.rates[
            :, _get_parent_votes(votes, self.parents), np.arange(votes.shape[1])
        ]
        log_lik_0, log_lik_1 = np.log(np.where(votes, fire_probs, 1 - fire_probs)).sum(
            axis=2
        )
        log_odds = (
            np.log(self.prevalence / (1 - self.prevalence)) + log_lik_1 - log_lik_0
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    @classmethod
    def _maximise(cls, votes, weights, parents, voted_labels) -> LabelModel:
        prior = np.where(np.arange(2)[:, None] == voted_labels, *_PRIOR_RATES)
        parent_votes = _get_parent_votes(votes, parents)
        rates = np.empty((2, 2, votes.shape[1]))
        for parent_vote, mask in enumerate([1 - parent_votes, parent_votes]):
            fire_counts = weights.T @ (votes * mask)
            row_counts = weights.T @ mask
            if parent_vote:
                # Pool the prior across labels: firing with a parent is uninformative by default.
                prior = (fire_counts.sum(axis=0) + 1) / (row_counts.sum(axis=0) + 2)
            rates[:, parent_vote] = (fire_counts + _PRIOR_ROWS * prior) / (
                row_counts + _PRIOR_ROWS
            )
        fire_counts = weights.T @ votes
        correct_counts = fire_counts[voted_labels, np.arange(votes.shape[1])]
        prevalence = (weights[:, 1].sum() + 0.1) / (weights.sum() + 1)
        return cls(
            prevalence,
            parents,
            rates,
            (correct_counts + 1) / (fire_counts.sum(axis=0) + 2),
        )

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        voted_labels: np.ndarray,
        steps: int = 50,
    ) -> LabelModel:
        """Fit the model to distinct vote patterns, each with a count and a label (NaN if unknown).

        ``voted_labels`` holds the label each LF votes for when it fires. The first phase assumes
        that LFs are conditionally independent. Dependencies that pass the Bayesian information
        criterion under that fit then form the tree used in the second phase. ``accuracies`` holds
        the probability that each LF is correct when it fires.
        """
        votes = votes.astype(float)
        is_labelled = ~np.isnan(labels)
        posteriors = np.where(votes @ voted_labels > 0, 0.9, 0.01)
        parents = np.full(votes.shape[1], -1)
        for step in range(2 * steps):
            soft_labels = np.where(is_labelled, labels, posteriors)
            weights = counts[:, None] * np.column_stack([1 - soft_labels, soft_labels])
            if step == steps:
                parents = _find_max_spanning_forest(
                    _conditional_mutual_information(votes, weights),
                    np.log(counts.sum() + 2),
                )
            model = cls._maximise(votes, weights, parents, voted_labels)
            posteriors = model.posterior(votes)
        return model
