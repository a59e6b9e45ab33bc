"""A generative model of the votes, conditioned on a mostly unobserved label.

To avoid double-counting correlated voters, each vote depends on the label and on one other vote.
The dependencies form a tree of the strongest correlations (Chow and Liu, 1968). The tree and its
probability tables are fitted by expectation maximisation (EM). EM needs only the document count per
combination of votes, which Spark aggregates, so the size of the collected table is bounded by the
number of voters rather than the number of documents.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLEAN, ABSTAIN, TOXIC = range(3)
# The first EM iterations assume independent voters. With only a rough initialisation, the tree
# would attribute their agreement to dependencies between voters instead of to the label.
_INDEPENDENT_PASSES, _PASSES = 15, 30
# Weight of a labelled document relative to an unlabelled one. The tree is only an approximation,
# and upweighting stops the unlabelled majority from shifting the classes away from the gold labels.
_LABEL_WEIGHT = 20
# Pseudocount added for each label and pair of votes to avoid zero probabilities.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class LabelModel:
    """A Chow-Liu tree over the voters, with their pairwise joint probabilities.

    `joint` is indexed by `[label, voter_i, vote_i, voter_j, vote_j]`. A voter with no dependency is
    its own parent.
    """

    joint: np.ndarray
    parents: tuple[int, ...]

    @classmethod
    def fit(cls, votes_df: DataFrame, n_voters: int) -> "LabelModel":
        """Fit to all rows of `votes_df`, using `votes` and `toxic` (0, 1 or null if unlabelled)."""
        table = votes_df.groupBy("votes", "toxic").count().toArrow()
        votes = (
            table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, n_voters)
        )
        labels = table["toxic"].to_numpy().astype(float)
        counts = table["count"].to_numpy()
        counts = counts * np.where(np.isnan(labels), 1, _LABEL_WEIGHT)
        n_toxic_votes = (votes == TOXIC).sum(axis=1)
        p_toxic = n_toxic_votes / n_toxic_votes.max(initial=1)
        for iteration in range(_PASSES):
            p_toxic = np.where(np.isnan(labels), p_toxic, labels)
            model = cls._independent(votes, np.stack([1 - p_toxic, p_toxic]) * counts)
            if iteration >= _INDEPENDENT_PASSES:
                model = cls(model.joint, _maximum_spanning_tree(model.correlations))
            p_toxic = model.posterior_of(votes)
        return model

    @classmethod
    def _independent(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        n_voters = votes.shape[1]
        one_hot = np.eye(3)[votes].reshape(len(votes), 3 * n_voters)
        pair_counts = (
            np.stack([one_hot.T * weight @ one_hot for weight in weights]) + _SMOOTHING
        )
        joint = pair_counts.reshape(2, n_voters, 3, n_voters, 3)
        return cls(joint / joint[:, 0, :, 0].sum(), tuple(range(n_voters)))

    @property
    def prior(self) -> np.ndarray:
        """The prior probability of each label."""
        return self.joint[:, 0, :, 0].sum(axis=(1, 2))

    @property
    def _single(self) -> np.ndarray:
        return self.joint[:, :, :, 0].sum(axis=3)

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each voter, excluding abstentions."""
        marginals = self._single
        p_correct = marginals[0, :, CLEAN] + marginals[1, :, TOXIC]
        return p_correct / (p_correct + marginals[1, :, CLEAN] + marginals[0, :, TOXIC])

    @property
    def correlations(self) -> np.ndarray:
        """The conditional mutual information of each pair of voters, given the label."""
        independent_joint = np.einsum(
            "yia,yjb,y->yiajb", self._single, self._single, 1 / self.prior
        )
        return (self.joint * np.log(self.joint / independent_joint)).sum(axis=(0, 2, 4))

    def _log_odds(self) -> np.ndarray:
        """Return log-odds terms by `[voter, parent_vote, vote]`. Voter 0 includes the prior."""
        tables = np.stack(
            [
                self.joint[:, parent, :, voter]
                for voter, parent in enumerate(self.parents)
            ]
        )
        for voter, parent in enumerate(self.parents):
            if parent == voter:
                tables[voter] = self._single[:, voter, None]
        tables /= tables.sum(axis=3, keepdims=True)
        tables[0] *= self.prior[:, None, None]
        return np.log(tables[:, 1] / tables[:, 0])

    def posterior_of(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic label for each row of votes."""
        terms = self._log_odds()[
            np.arange(votes.shape[1]), votes[:, self.parents], votes
        ]
        return 1 / (1 + np.exp(-terms.sum(axis=1)))

    def posterior(self, votes: Column) -> Column:
        """Return the equivalent of `posterior_of` as a Spark column expression."""
        terms = [
            F.lit(table.ravel().tolist())[3 * votes[parent] + votes[voter]]
            for voter, (parent, table) in enumerate(zip(self.parents, self._log_odds()))
        ]
        return 1 / (1 + F.exp(-sum(terms)))


def _maximum_spanning_tree(weights: np.ndarray) -> tuple[int, ...]:
    """Return each node's parent in a maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = [0] * len(weights)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights.round(12), -np.inf)
        parent, child = divmod(int(cut_weights.argmax()), len(weights))
        parents[child], in_tree[child] = parent, True
    return tuple(parents)
