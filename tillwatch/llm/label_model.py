"""Weak supervision label model that estimates each heuristic's accuracy from their agreement, without ground truth.

Each labeller (labelling function) votes good or bad, or abstains, and has its own accuracy (Dawid and Skene, 1979;
Ratner et al., "Data Programming", 2016). The model can't distinguish documents with the same votes, so Spark counts
the vote patterns over the whole corpus, and expectation-maximisation runs on those counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, when

# With three possible votes each, this many labellers produce at most about half a million patterns.
MAX_LABELLERS = 12

# Priors for labeller accuracy and the fraction of good documents, and their weight as a pseudo-count.
_ASSUMED_ACCURACY = 0.8
_ASSUMED_GOOD_SHARE = 0.7
_ASSUMED_OBSERVATIONS = 10

_MAX_ITERATIONS = 500
_FALSE_CONDITION = "false"


@dataclass(frozen=True)
class Labeller:
    """A labelling function defined by the SQL conditions `bad` and `good`. `bad` takes precedence if both match."""

    name: str
    bad: str = _FALSE_CONDITION
    good: str = _FALSE_CONDITION


def build_votes(labellers: Sequence[Labeller]) -> Column:
    """Build an array column with each labeller's vote: 1 for good, -1 for bad and 0 for abstain."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be between 1 and {MAX_LABELLERS} labellers")
    return array(
        *(
            when(expr(labeller.bad), -1).when(expr(labeller.good), 1).otherwise(0)
            for labeller in labellers
        )
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


@dataclass(frozen=True)
class LabelModel:
    """Each labeller's estimated accuracy, and the fraction of good documents among the `rows` used for fitting."""

    accuracies: np.ndarray
    one_sided: np.ndarray
    good_share: float
    rows: int

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return, for each row of votes, the probability that the document is good.

        The accuracy of a one-sided labeller already accounts for the class prior. Applying the prior again would
        make the model treat the labellers that detect a rare type of bad document as all being wrong together.
        """
        prior = np.where(
            votes[:, self.one_sided].any(axis=1), 0, _log_odds(self.good_share)
        )
        return sigmoid(prior + votes @ _log_odds(self.accuracies))


def fit_label_model(df: DataFrame, labellers: Sequence[Labeller]) -> LabelModel:
    """Estimate labeller accuracies from the votes on all rows of `df`. Accuracies are floored at chance (0.5)."""
    patterns = df.groupBy(build_votes(labellers).alias("votes")).count().toArrow()
    votes = (
        patterns["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(labellers))
    )
    order = np.lexsort(votes.T)
    votes = votes[order]
    counts = patterns["count"].to_numpy()[order]

    def smooth_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + prior * _ASSUMED_OBSERVATIONS) / (
            trials + _ASSUMED_OBSERVATIONS
        )

    one_sided = np.array(
        [_FALSE_CONDITION in (labeller.bad, labeller.good) for labeller in labellers]
    )
    model = LabelModel(
        np.full(len(labellers), _ASSUMED_ACCURACY),
        one_sided,
        _ASSUMED_GOOD_SHARE,
        int(counts.sum()),
    )
    for _ in range(_MAX_ITERATIONS):
        expected_good = counts * model.posterior(votes)
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        accuracies = np.maximum(
            smooth_rate(expected_correct, counts @ (votes != 0), _ASSUMED_ACCURACY), 0.5
        )
        good_share = smooth_rate(expected_good.sum(), model.rows, _ASSUMED_GOOD_SHARE)
        prev_model = model
        model = replace(model, accuracies=accuracies, good_share=good_share)
        if np.allclose(prev_model.accuracies, accuracies, rtol=0, atol=1e-9):
            break
    return model
