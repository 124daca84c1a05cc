"""A generative label model for noisy, correlated voters and a latent binary label.

Given the label, each voter depends on at most one other, so correlated voters are not double
counted. The dependencies form the forest that maximises conditional mutual information (Chow and
Liu, 1968). The forest and vote rates are fitted by expectation maximisation (EM) on counts of vote
patterns (bitmasks with one bit per voter), optionally with some known labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNKNOWN_LABEL = -1

# Prior probability that a voter votes for a text with label 0 and label 1, respectively.
PRIOR_RATES = np.array([0.001, 0.1])
PRIOR_WEIGHT = 2.0

# When some labels are known, cap the total unlabelled weight at this fraction of the labelled
# weight or at 20 texts, whichever is larger. Otherwise the unlabelled data could bias the classes
# towards an unrelated split, such as by language.
UNLABELLED_SHARE = 0.25
UNLABELLED_FLOOR = 20

_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    `rates[label, voter, parent_vote]` is the probability of a vote. A root is its own parent.
    `accuracies` holds the probability that a vote from each voter is correct (its precision), and
    `correlations` holds the pairwise within-class correlations between voters.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, vote_patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        log_p0, log_p1 = self.log_joint(vote_patterns)
        return logistic(log_p1 - log_p0)

    def log_joint(self, vote_patterns: np.ndarray) -> np.ndarray:
        """Return the joint log-probability of each label (0, 1) and each vote pattern."""
        votes = _unpack_votes(vote_patterns, len(self.parents))
        rates = self.rates[:, np.arange(len(self.parents)), votes[:, self.parents]]
        log_conditional = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return log_conditional + np.log([[1 - self.prior], [self.prior]])


def fit_label_model(
    vote_patterns: np.ndarray, labels: np.ndarray, counts: np.ndarray, n_voters: int
) -> LabelModel:
    """Fit the model to text `counts` grouped by vote pattern and label (0, 1 or `UNKNOWN_LABEL`)."""
    is_labelled = labels != UNKNOWN_LABEL
    weights = counts.astype(float)
    if is_labelled.any() and not is_labelled.all():
        max_unlabelled_weight = max(
            UNLABELLED_SHARE * weights[is_labelled].sum(), UNLABELLED_FLOOR
        )
        weights[~is_labelled] *= min(
            1.0, max_unlabelled_weight / weights[~is_labelled].sum()
        )
    votes = _unpack_votes(vote_patterns, n_voters)
    # Bayesian information criterion (BIC): the log-likelihood gain required to add a dependency.
    penalty = np.log(weights.sum() + 2)

    def run_em(
        posteriors: np.ndarray, parents: np.ndarray
    ) -> tuple[LabelModel, np.ndarray]:
        while True:
            model = _estimate_parameters(
                _pair_counts(votes, posteriors, weights), parents
            )
            previous = posteriors
            posteriors = np.where(is_labelled, labels, model.posterior(vote_patterns))
            if np.abs(posteriors - previous) @ weights <= _TOLERANCE * weights.sum():
                return model, posteriors

    def log_likelihood(model: LabelModel) -> float:
        log_p0, log_p1 = model.log_joint(vote_patterns)
        log_marginal = np.logaddexp(log_p0, log_p1)
        return weights @ np.select(
            [labels == 0, labels == 1], [log_p0, log_p1], log_marginal
        )

    posteriors = np.where(is_labelled, labels, 1 - 0.95 * 0.3 ** votes.sum(axis=1))
    seen_forests = set()
    while (
        parents := _learn_dependency_forest(
            _pair_counts(votes, posteriors, weights), penalty
        )
    ) not in seen_forests:
        seen_forests.add(parents)
        model, posteriors = run_em(posteriors, np.array(parents))

    # A dependency biases the posteriors in its favour, so it must also beat a refit without it.
    voters = np.arange(n_voters)
    for voter in voters[model.parents != voters]:
        pruned_fit = run_em(posteriors, np.where(voters == voter, voter, model.parents))
        if log_likelihood(pruned_fit[0]) + penalty >= log_likelihood(model):
            model, posteriors = pruned_fit
    return model


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _unpack_votes(vote_patterns: np.ndarray, n_voters: int) -> np.ndarray:
    return (vote_patterns[:, None] >> np.arange(n_voters) & 1).astype(np.int8)


def _pair_counts(
    votes: np.ndarray, posteriors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return expected text counts, indexed by `[label, voter, vote, other_voter, other_vote]`."""
    n_voters = votes.shape[1]
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * n_voters)
    pair_counts = [
        (one_hot.T * (weights * label_probs)) @ one_hot
        for label_probs in (1 - posteriors, posteriors)
    ]
    return np.reshape(pair_counts, (2, n_voters, 2, n_voters, 2))


def _estimate_parameters(pair_counts: np.ndarray, parents: np.ndarray) -> LabelModel:
    voters = np.arange(len(parents))
    marginal_counts = pair_counts[:, :, :, 0].sum(axis=3)
    label_counts = marginal_counts[:, 0].sum(axis=1)
    vote_counts = marginal_counts[:, :, 1]
    marginal_rates = (vote_counts + PRIOR_WEIGHT * PRIOR_RATES[:, None]) / (
        label_counts[:, None] + PRIOR_WEIGHT
    )

    counts_by_parent = np.stack([counts[voters, :, parents] for counts in pair_counts])
    smoothed_counts = (
        counts_by_parent[:, :, 1] + PRIOR_WEIGHT * marginal_rates[:, :, None]
    )
    rates = smoothed_counts / (counts_by_parent.sum(axis=2) + PRIOR_WEIGHT)
    rates[:, parents == voters] = marginal_rates[:, parents == voters, None]

    prior = (label_counts[1] + 0.1) / (label_counts.sum() + 1)
    independent_counts = (
        vote_counts[:, :, None]
        * vote_counts[:, None, :]
        / np.maximum(label_counts, 1e-12)[:, None, None]
    )
    covariances = (pair_counts[:, :, 1, :, 1] - independent_counts).sum(axis=0)
    std_devs = np.sqrt(np.maximum(np.diag(covariances), 1e-12))
    return LabelModel(
        prior=float(prior),
        parents=parents,
        rates=np.clip(rates, 1e-12, 1 - 1e-12),
        accuracies=prior
        * marginal_rates[1]
        / (prior * marginal_rates[1] + (1 - prior) * marginal_rates[0]),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _learn_dependency_forest(
    pair_counts: np.ndarray, penalty: float
) -> tuple[int, ...]:
    """Return each voter's parent, using Prim's algorithm on pairs whose gain exceeds `penalty`."""
    label_counts = pair_counts[:, 0, :, 0].sum(axis=(1, 2)).reshape(2, 1, 1, 1, 1)
    marginal_products = pair_counts.sum(axis=4, keepdims=True) * pair_counts.sum(
        axis=2, keepdims=True
    )
    ratios = np.divide(
        pair_counts * label_counts,
        marginal_products,
        out=np.ones_like(pair_counts),
        where=pair_counts > 1e-12,
    )
    gains = (pair_counts * np.log(ratios)).sum(axis=(0, 2, 4)) - penalty

    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    is_unvisited = np.ones(len(gains), bool)
    while is_unvisited.any():
        voter = np.where(is_unvisited, best_gains, -1).argmax()
        is_unvisited[voter] = False
        is_better = is_unvisited & (gains[voter] > best_gains)
        parents[is_better], best_gains[is_better] = voter, gains[voter, is_better]
    return tuple(parents.tolist())
