"""Label model that estimates each labeller's accuracy from agreement alone (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

BAD, ABSTAIN, GOOD = -1, 0, 1

# Prior accuracy of every labeller, and the prior's weight as a pseudo-count of votes. It breaks the symmetry between
# the two classes and prevents overconfidence in labellers that rarely vote.
_PRIOR_ACCURACY = 0.75
_PRIOR_VOTES = 4

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good items, and each labeller's accuracy on good and bad items, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good item and each labeller's log-likelihood ratios for good and bad votes."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        prior_log_odds = float(np.log(self.good_share / (1 - self.good_share)))
        return (
            prior_log_odds,
            np.log(sensitivity / (1 - specificity)),
            np.log((1 - sensitivity) / specificity),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the item is good for each row of ``votes``."""
        prior_log_odds, good_llr, bad_llr = self.log_odds()
        return np.exp(
            -np.logaddexp(
                0,
                -(
                    prior_log_odds
                    + (votes == GOOD) @ good_llr
                    + (votes == BAD) @ bad_llr
                ),
            )
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximisation over the distinct rows of ``votes``, weighted by ``counts``."""
    voted_good = votes == GOOD
    voted_bad = votes == BAD

    def estimate_accuracy(weights: np.ndarray, is_correct: np.ndarray) -> np.ndarray:
        return (weights @ is_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            weights @ (voted_good | voted_bad) + _PRIOR_VOTES
        )

    # Only a few labellers detect each defect, so initialise by penalising every bad vote instead of by majority vote.
    posteriors = 0.25 ** voted_bad.sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        good_counts = counts * posteriors
        bad_counts = counts * (1 - posteriors)
        model = LabelModel(
            (good_counts.sum() + 1) / (counts.sum() + 2),
            estimate_accuracy(good_counts, voted_good),
            estimate_accuracy(bad_counts, voted_bad),
        )
        previous_posteriors = posteriors
        posteriors = model.posterior(votes)
        if np.abs(posteriors - previous_posteriors).max(initial=0) < _TOLERANCE:
            break
    return model
