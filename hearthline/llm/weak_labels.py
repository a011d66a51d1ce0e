"""A weak supervision label model that estimates the accuracy of heuristics without ground-truth labels.

Each labeling function votes a row good or bad, or abstains. Expectation-maximisation, following Dawid and Skene
(1979), estimates each function's per-class accuracy from the agreement between functions. Rows with identical votes
are interchangeable to the model, so Spark aggregates any number of rows to one count per vote pattern.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, expr, lit, when

from hearthline.runtime import collect_config_rows

# Pseudo-counts of correct and incorrect votes per function. They break class symmetry and stabilize small corpora.
_PRIOR_RIGHT, _PRIOR_WRONG = 3.0, 1.0
_MAX_STEPS = 500
_TOLERANCE = 1e-9


class LabelingFunction(NamedTuple):
    """A heuristic that votes -1 if the SQL condition ``bad`` holds, else 1 if ``good`` holds, else 0 (abstain)."""

    name: str
    good: str
    bad: str


def apply_labeling_functions(labeling_functions: Sequence[LabelingFunction]) -> Column:
    """Return an array column with one vote per labeling function."""
    return array(
        *(
            when(expr(lf.bad), -1).when(expr(lf.good), 1).otherwise(0)
            for lf in labeling_functions
        )
    )


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a row is good, and each labeling function's accuracy on good and on bad rows."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of a good row and each function's log-likelihood ratios for votes -1, 0 and 1."""
        acc_good = self.accuracy_on_good
        acc_bad = self.accuracy_on_bad
        ratios = np.column_stack(
            [(1 - acc_good) / acc_bad, np.ones_like(acc_good), acc_good / (1 - acc_bad)]
        )
        return float(np.log(self.good_share / (1 - self.good_share))), np.log(ratios)

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        prior, log_ratios = self.log_odds()
        logit = sum(
            (
                lit(weights)[votes[index] + 1]
                for index, weights in enumerate(log_ratios)
            ),
            lit(prior),
        )
        return 1 / (1 + exp(-logit))


def fit_label_model(votes_df: DataFrame, n_functions: int) -> LabelModel:
    """Fit the model to the ``votes`` column. Empty input returns the prior, where all labeling functions are equal."""
    patterns = sorted(
        collect_config_rows(votes_df.groupBy("votes").count(), "patterns of votes")
    )
    votes = np.array([pattern for pattern, _ in patterns], int).reshape(-1, n_functions)
    counts = np.array([count for _, count in patterns], float)

    def estimate_accuracy(weights: np.ndarray, correct_vote: int) -> np.ndarray:
        n_correct = weights @ (votes == correct_vote)
        n_votes = weights @ (votes != 0)
        return (n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_RIGHT + _PRIOR_WRONG)

    # A bad row tends to fail only a few checks, so each negative vote halves the initial probability of being good.
    p_good = 0.5 ** (votes == -1).sum(axis=1)
    for _ in range(_MAX_STEPS):
        good_share = (counts @ p_good + 1) / (counts.sum() + 2)
        model = LabelModel(
            good_share,
            estimate_accuracy(counts * p_good, 1),
            estimate_accuracy(counts * (1 - p_good), -1),
        )
        prior, log_ratios = model.log_odds()
        p_good, prev_p_good = (
            sigmoid(prior + log_ratios[np.arange(n_functions), votes + 1].sum(axis=1)),
            p_good,
        )
        if np.allclose(p_good, prev_p_good, rtol=0, atol=_TOLERANCE):
            break
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
