"""Generative label model of labeling function (voter) outputs given a latent class.

Given the class, each voter depends on at most one parent voter, so correlated voters are not double counted.
Expectation-maximization learns the vote rates jointly with this dependency forest (Chow and Liu, 1968). It uses only
the document count per distinct vote bitmask, which is a sufficient statistic for a corpus of any size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np

#: Additive smoothing for vote and abstention counts, so no rate is exactly 0 or 1.
_PSEUDO_COUNT = 0.5
#: Within-class correlations weaker than this are excluded from the dependency forest.
_MIN_CORRELATION = 0.25
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    #: Prior probability that a document is toxic.
    prior: float
    #: Index of each voter's parent, or -1 if it has none.
    parents: np.ndarray
    #: Vote probabilities, indexed by class (1 is toxic), whether the parent votes, and voter.
    rates: np.ndarray
    #: Accuracy of each voter when it does not abstain.
    accuracies: np.ndarray
    #: Pairwise voter correlations after controlling for the class.
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        vote_masks: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        is_positive: Sequence[bool],
    ) -> Self:
        """Fit the model to vote bitmasks and their document counts. ``labels`` are 0, 1 or NaN for unlabeled."""
        is_positive = np.array(is_positive, bool)
        votes = _unpack_votes(vote_masks, len(is_positive))
        init_posterior = (1 - 0.5 ** votes[:, is_positive].sum(axis=1)) * 0.5 ** votes[
            :, ~is_positive
        ].sum(axis=1)
        posterior = np.where(np.isnan(labels), init_posterior, labels)
        for _ in range(_MAX_ITERATIONS):
            model = cls._most_likely(
                votes,
                np.stack([counts * (1 - posterior), counts * posterior]),
                is_positive,
            )
            prev_posterior = posterior
            posterior = np.where(np.isnan(labels), model.posterior(vote_masks), labels)
            if counts @ np.abs(posterior - prev_posterior) <= _TOLERANCE * counts.sum():
                break
        return model

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each vote bitmask."""
        votes = _unpack_votes(vote_masks, len(self.parents))
        voter_indices = np.arange(len(self.parents))
        rates = self.rates[:, _parent_votes(votes, self.parents), voter_indices]
        clean_loglik, toxic_loglik = np.log(np.where(votes, rates, 1 - rates)).sum(
            axis=2
        )
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + toxic_loglik - clean_loglik
        )

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weights: np.ndarray, is_positive: np.ndarray
    ) -> Self:
        """Run the M-step. ``weights`` holds the expected clean and toxic document counts for each vote pattern."""
        totals = weights.sum(axis=1)
        n_votes = weights @ votes
        scatter = (votes.T * weights.sum(axis=0)) @ votes - (
            n_votes.T / np.maximum(totals, 1e-9)
        ) @ n_votes
        scale = np.sqrt(np.abs(np.diag(scatter)) + _PSEUDO_COUNT)
        correlations = scatter / np.outer(scale, scale)
        parents = _maximum_spanning_forest(np.abs(correlations))

        # Smooth both classes toward the same rate, so a voter that always abstains contributes no evidence.
        base_rates = (n_votes.sum(axis=0) + _PSEUDO_COUNT) / (
            totals.sum() + 2 * _PSEUDO_COUNT
        )
        parent_votes = _parent_votes(votes, parents)
        rates = np.empty((2, 2, len(parents)))
        for label, state in product((0, 1), repeat=2):
            n_voted = weights[label] @ ((parent_votes == state) * votes)
            n_docs = weights[label] @ (parent_votes == state)
            rates[label, state] = (n_voted + 2 * _PSEUDO_COUNT * base_rates) / (
                n_docs + 2 * _PSEUDO_COUNT
            )
        accuracies = (np.where(is_positive, n_votes[1], n_votes[0]) + _PSEUDO_COUNT) / (
            n_votes.sum(axis=0) + 2 * _PSEUDO_COUNT
        )
        prior = (totals[1] + _PSEUDO_COUNT) / (totals.sum() + 2 * _PSEUDO_COUNT)
        return cls(float(prior), parents, rates, accuracies, correlations)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _unpack_votes(vote_masks: np.ndarray, voters: int) -> np.ndarray:
    return vote_masks[:, None] >> np.arange(voters) & 1


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _maximum_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest of edges above the threshold (Prim's algorithm)."""
    parents = np.full(len(edge_weights), -1)
    best_weights = np.full(len(edge_weights), _MIN_CORRELATION)
    is_unvisited = np.ones(len(edge_weights), bool)
    while is_unvisited.any():
        node = np.argmax(np.where(is_unvisited, best_weights, -1))
        is_unvisited[node] = False
        needs_update = is_unvisited & (edge_weights[node] > best_weights)
        parents[needs_update], best_weights[needs_update] = (
            node,
            edge_weights[node, needs_update],
        )
    return parents
