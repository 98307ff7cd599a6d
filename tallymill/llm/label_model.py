"""Weak supervision: learn from noisy labelers without ground-truth labels.

Expectation-maximisation (Dawid and Skene, 1979) estimates each labeler's class-conditional vote
probabilities from the agreement between labelers. It needs only the count of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallymill.models.optimise import sigmoid

ABSTAIN, NO, YES = 0, 1, 2
# The prior assumes that each labeler has this accuracy and abstains equally often on both classes.
PRIOR_ACCURACY = 0.97
# The prior's weight per class is a fixed pseudo-count plus a fraction of the expected class count.
# Without the fraction, EM would fit a class absent from a large corpus to spurious correlations.
PRIOR_ITEMS = 20.0
PRIOR_SHARE = 0.1
MAX_STEPS = 200
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Positive-class prevalence and vote probabilities, as ``voting[class, labeler, vote]``."""

    prevalence: float
    voting: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, prevalence: float
    ) -> LabelModel:
        """Fit on patterns of ``votes`` (one column per labeler), given a prior ``prevalence``."""
        one_hot = votes[:, :, None] == [ABSTAIN, NO, YES]
        coverage = (counts @ (votes != ABSTAIN) + 1) / (counts.sum() + 2)
        p_correct = coverage * PRIOR_ACCURACY
        p_error = coverage * (1 - PRIOR_ACCURACY)
        prior = np.array(
            [[1 - coverage, p_correct, p_error], [1 - coverage, p_error, p_correct]]
        ).mT
        model = cls(prevalence, prior)
        for _ in range(MAX_STEPS):
            p_positive = model.posterior(votes)
            soft_counts = np.array([1 - p_positive, p_positive]) * counts
            prior_weight = PRIOR_ITEMS + PRIOR_SHARE * soft_counts.sum(axis=1)
            vote_counts = (
                np.einsum("cp,plv->clv", soft_counts, one_hot)
                + prior_weight[:, None, None] * prior
            )
            new_prevalence = (
                soft_counts[1].sum() + prior_weight.sum() * prevalence
            ) / (soft_counts.sum() + prior_weight.sum())
            model = cls(
                new_prevalence, vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
            if np.allclose(model.posterior(votes), p_positive, rtol=0, atol=TOLERANCE):
                break
        return model

    def evidence(self) -> np.ndarray:
        """Return the log-likelihood ratio per labeler and vote, a measure of its reliability."""
        return np.log(self.voting[1] / self.voting[0])

    def prior_odds(self) -> float:
        """Return the prior log odds of the positive class."""
        return float(np.log(self.prevalence / (1 - self.prevalence)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each pattern of ``votes``."""
        log_likelihood_ratio = self.evidence()[np.arange(votes.shape[1]), votes].sum(
            axis=1
        )
        return sigmoid(self.prior_odds() + log_likelihood_ratio)
