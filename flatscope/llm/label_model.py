"""A generative label model that combines noisy labeling functions (LFs) into probabilistic labels.

Each LF is unipolar: it either votes for one fixed label or abstains. Given the latent label, an LF
depends on at most one other, following the tree that maximizes mutual information (a Chow-Liu
tree). This avoids double-counting correlated LFs.
"""

from typing import NamedTuple

import numpy as np

# Pseudocount for additive smoothing, which keeps estimated probabilities away from 0 and 1.
_SMOOTHING = 1.0


class LabelModel(NamedTuple):
    """A fitted label model, where ``rates[label, lf, parent_vote]`` is the probability that an LF votes.

    ``accuracies`` holds each LF's accuracy when it does not abstain, and ``correlations`` holds the
    pairwise correlations between LFs, conditioned on the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a binary (documents, LFs) matrix."""
        rates = self.rates[:, np.arange(len(self.parents)), votes[:, self.parents]]
        log_joint = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2) + np.log(
            [[1 - self.prior], [self.prior]]
        )
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    known_labels: np.ndarray,
    polarities: np.ndarray,
    steps: int = 30,
) -> LabelModel:
    """Fit the model with expectation-maximization, initialized by majority vote.

    ``votes`` holds the distinct vote patterns and ``counts`` their frequencies. Non-NaN entries of
    ``known_labels`` fix the label of their row. Such rows are optional, but they keep the latent label
    from drifting to some other property that the LFs share.
    """
    posterior = (votes @ np.where(polarities, 1, -1) > 0).astype(float)
    for _ in range(steps):
        posterior = np.where(np.isnan(known_labels), posterior, known_labels)
        model = _maximization_step(
            votes, np.stack([1 - posterior, posterior]) * counts, polarities
        )
        posterior = model.posterior(votes)
    return model


def _maximization_step(
    votes: np.ndarray, weights: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Estimate the model parameters from the votes and each row's weight under either label (the M-step)."""
    lf_ids = np.arange(votes.shape[1])
    priors = (weights.sum(axis=1) + _SMOOTHING / 2) / (weights.sum() + _SMOOTHING)
    states = [1.0 - votes, 1.0 * votes]
    # joint[label, a, b, i, j]: the probability that LF i is in state a and LF j in state b, given the label.
    joint = np.array(
        [[[(a.T * weight) @ b for b in states] for a in states] for weight in weights]
    )
    joint += _SMOOTHING / 4 * priors.reshape(2, 1, 1, 1, 1)
    joint /= joint.sum(axis=(1, 2), keepdims=True)
    marginal_i = joint.sum(axis=2, keepdims=True)
    marginal_j = joint.sum(axis=1, keepdims=True)
    parents = _maximum_spanning_tree(
        np.einsum(
            "l,labij->ij", priors, joint * np.log(joint / (marginal_i * marginal_j))
        )
    )

    vote_probs = marginal_i[:, 1, 0, lf_ids, lf_ids]
    rates = (joint / marginal_j)[:, 1][:, :, lf_ids, parents].transpose(0, 2, 1)
    rates[:, 0] = vote_probs[:, :1]
    label_vote_joint = priors[:, None] * vote_probs
    covariance = np.einsum(
        "l,lij->ij",
        priors,
        joint[:, 1, 1] - vote_probs[:, :, None] * vote_probs[:, None, :],
    )
    std = np.sqrt(priors @ (vote_probs * (1 - vote_probs)))
    accuracies = label_vote_joint[polarities, lf_ids] / label_vote_joint.sum(axis=0)
    return LabelModel(
        float(priors[1]), parents, rates, accuracies, covariance / np.outer(std, std)
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree. Node 0 is the root and its own parent."""
    parents = np.zeros(len(edge_weights), int)
    visited = np.arange(len(edge_weights)) == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents
