"""Weak supervision: aggregate votes from noisy labellers without ground truth.

Labellers vote +1 or -1, or abstain with 0, and are assumed conditionally independent given the
true class. Expectation-maximisation estimates their per-class accuracy from their agreement
alone (Dawid and Skene, 1979). It only needs the count of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

from faregauge.llm.common.logistic import sigmoid

# Prior pseudo-counts of total and correct votes for each labeller.
_PRIOR_VOTES, _PRIOR_RIGHT = 1.0, 0.8
# Items with at least this many negative votes are initialised as negative.
_DECISIVE_NEGATIVE_VOTES = 2
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior and each labeller's per-class accuracy, excluding abstentions."""

    positive_share: float
    accuracy_on_positives: np.ndarray
    accuracy_on_negatives: np.ndarray

    def prior_log_odds(self) -> float:
        return float(np.log(self.positive_share / (1 - self.positive_share)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        positive_weights = np.log(
            self.accuracy_on_positives / (1 - self.accuracy_on_negatives)
        )
        negative_weights = np.log(
            (1 - self.accuracy_on_positives) / self.accuracy_on_negatives
        )
        return sigmoid(
            self.prior_log_odds()
            + (votes > 0) @ positive_weights
            + (votes < 0) @ negative_weights
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a label model to the patterns in ``votes``, one per row, weighted by ``counts``.

    Negatives have subtypes that only a few labellers detect. Majority-vote initialisation would
    miss those subtypes, so the initial labels give negative votes more weight.
    """
    posterior = ((votes < 0).sum(axis=1) < _DECISIVE_NEGATIVE_VOTES).astype(float)
    for _ in range(_MAX_ITERATIONS):
        positives = counts * posterior
        negatives = counts * (1 - posterior)
        model = LabelModel(
            (positives.sum() + _PRIOR_RIGHT) / (counts.sum() + _PRIOR_VOTES),
            (positives @ (votes > 0) + _PRIOR_RIGHT)
            / (positives @ (votes != 0) + _PRIOR_VOTES),
            (negatives @ (votes < 0) + _PRIOR_RIGHT)
            / (negatives @ (votes != 0) + _PRIOR_VOTES),
        )
        previous_posterior = posterior
        posterior = model.posterior(votes)
        if np.allclose(posterior, previous_posterior, rtol=0, atol=_TOLERANCE):
            break
    return model
