"""Generative label model that combines weak supervision votes into probabilistic labels.

The true class is latent. Given the class, each labeling function (LF) depends on at most one other,
following a forest of the strongest correlations (Chow and Liu, 1968), so redundant LFs are not
double-counted. The forest and all probabilities are fitted by expectation maximization, following
Ratner et al., "Data programming" (2016). The input is one count per vote pattern, so its size
depends on the LFs and not on the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 50
_SMOOTHING = 0.25
_FEW_LABELS = 20
_INITIAL_VOTE_WEIGHT = 0.3
_MIN_DEPENDENCE = 0.1
"""Mutual information threshold for an edge, as a fraction of an LF's entropy.

Allowing weaker edges could let an LF act as a proxy for the latent class.
"""


@dataclass(frozen=True)
class LabelModel:
    prior: float
    """Prior probability of class 1."""
    parents: np.ndarray
    """Index of each LF's parent. An independent LF is its own parent."""
    joint: np.ndarray
    """Entry [class, i, j, a, b] is P(LF i = a, LF j = b | class), where 0 is abstain and 1 is vote."""

    @staticmethod
    def fit(
        votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, signs: np.ndarray
    ) -> LabelModel:
        """Fit the model to binary ``votes`` patterns, each with a count and a label (NaN if unknown).

        ``signs`` is +1 for LFs that indicate class 1, otherwise -1. Known labels anchor the classes;
        when there are few, initialization assumes that two net votes mean class 1. Correlation alone
        could explain any agreement, so each additional net vote also adds a bias toward class 1.
        """
        is_labeled = ~np.isnan(labels)
        probs = np.where(is_labeled, labels, np.where(votes @ signs >= 2, 0.9, 0.02))
        heuristic_weight = min(_FEW_LABELS / max(counts[is_labeled].sum(), 1), 1.0) ** 2
        model = LabelModel._most_likely(
            votes, counts * np.where(is_labeled, 1.0, heuristic_weight), probs
        )
        bias = (
            heuristic_weight * _INITIAL_VOTE_WEIGHT * np.maximum(votes @ signs - 2, 0)
        )
        for _ in range(_MAX_ITERATIONS):
            prev_probs = probs
            probs = np.where(is_labeled, labels, model.posterior(votes, bias))
            model = LabelModel._most_likely(votes, counts, probs)
            if np.abs(probs - prev_probs).max(initial=0) < 1e-4:
                break
        return model

    def posterior(
        self, votes: np.ndarray, bias: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return the probability of class 1 for each row of votes, adding ``bias`` to the log odds."""
        lf_indices = np.arange(len(self.parents))
        tables = self.joint[:, self.parents, lf_indices]
        is_root = self.parents == lf_indices
        tables[:, is_root] = tables[:, is_root].sum(axis=2, keepdims=True)
        log_probs = np.log(tables / tables.sum(axis=3, keepdims=True))
        log_ratio = (log_probs[1] - log_probs[0])[
            lf_indices, votes[:, self.parents], votes
        ].sum(axis=1)
        return np.exp(
            -np.logaddexp(0, np.log((1 - self.prior) / self.prior) - log_ratio - bias)
        )

    def accuracies(self) -> np.ndarray:
        """Return, for each LF, the probability of class 1 given that it votes."""
        vote_probs = np.einsum("cii->ci", self.joint[..., 1, 1]) * [
            [1 - self.prior],
            [self.prior],
        ]
        return vote_probs[1] / vote_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise LF correlations after controlling for the class."""
        both_vote = self.joint[..., 1, 1]
        class_cov = both_vote - (both_vote + self.joint[..., 1, 0]) * (
            both_vote + self.joint[..., 0, 1]
        )
        covariance = (1 - self.prior) * class_cov[0] + self.prior * class_cov[1]
        std = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
        return np.clip(covariance / np.outer(std, std), -1, 1)

    @staticmethod
    def _most_likely(
        votes: np.ndarray, counts: np.ndarray, probs: np.ndarray
    ) -> LabelModel:
        n_lfs = votes.shape[1]
        class_counts = np.array([counts * (1 - probs), counts * probs])
        one_hot = np.hstack([1.0 - votes, votes])
        pair_counts = (
            np.array([(one_hot.T * weights) @ one_hot for weights in class_counts])
            + _SMOOTHING
        )
        joint = pair_counts.reshape(2, 2, n_lfs, 2, n_lfs).transpose(0, 2, 4, 1, 3)
        joint = joint / joint.sum(axis=(3, 4), keepdims=True)
        prior = (class_counts[1].sum() + _SMOOTHING) / (
            class_counts.sum() + 2 * _SMOOTHING
        )

        marginal_product = joint.sum(axis=3, keepdims=True) * joint.sum(
            axis=4, keepdims=True
        )
        mutual_info = (joint * np.log(joint / marginal_product)).sum(axis=(3, 4))
        parents = _build_dependency_tree(
            (1 - prior) * mutual_info[0] + prior * mutual_info[1]
        )
        return LabelModel(float(prior), parents, joint)


def _build_dependency_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in a maximum spanning tree, or the LF itself if that edge is weak."""
    parents = np.arange(len(mutual_info))
    entropy = mutual_info.diagonal()
    in_tree = parents == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        in_tree[child] = True
        if mutual_info[parent, child] > _MIN_DEPENDENCE * min(
            entropy[parent], entropy[child]
        ):
            parents[child] = parent
    return parents
