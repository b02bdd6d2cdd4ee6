"""Weak supervision: estimate the accuracy of labelling rules from their agreement alone.

Each row has a latent class, good or bad. Each rule abstains or votes for that class with its own
accuracy, independently of the others (the one-coin model of Dawid and Skene, 1979).
Expectation-maximisation runs as Spark aggregations over vote pattern counts, so it uses all rows
while the cost per iteration is independent of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsieve.llm.corpus import sigmoid
from feedsieve.session import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Every estimate is initialised to the prior and smoothed towards it with a small pseudo-count.
_PRIOR, _PRIOR_ROWS = 0.75, 8
# Rules are assumed to be better than chance, which identifies the good class. The upper bound stops
# any single rule from overriding all the others.
_LEAST_ACCURACY, _MOST_ACCURACY = 0.55, 0.99


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good rows and the accuracy of each rule."""

    good_share: float
    accuracies: Mapping[str, float]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a row is good, given its votes in `accuracies` order."""
        weights = F.lit(
            [_log_odds(p) for p in (self.good_share, *self.accuracies.values())]
        )
        evidence = F.zip_with(
            F.array_prepend(votes, GOOD), weights, lambda vote, w: vote * w
        )
        return sigmoid(F.aggregate(evidence, F.lit(0.0), lambda acc, x: acc + x))


def fit_label_model(
    df: DataFrame, rules: Sequence[str], max_iter: int = 50, tolerance: float = 1e-4
) -> LabelModel:
    """Fit the model to the `votes` column, an array with one vote for each of `rules`.

    A rule that always abstains keeps its prior accuracy, as do all rules if the input is empty.
    """
    patterns = materialize(df.groupBy("votes").count(), "vote-patterns")
    votes = F.col("votes")
    count = F.col("count")
    p_good = F.col("good")

    def estimate_rate(prob: Column, condition: Column) -> Column:
        sums = [
            F.coalesce(F.sum(F.when(condition, x)), F.lit(0))
            for x in (count * prob, count)
        ]
        return F.round((sums[0] + _PRIOR * _PRIOR_ROWS) / (sums[1] + _PRIOR_ROWS), 6)

    estimates = [
        F.greatest(estimate_rate(p_good, F.lit(True)), F.lit(1 - _MOST_ACCURACY))
    ]
    for vote in (votes[i] for i in range(len(rules))):
        accuracy = estimate_rate(
            F.when(vote == GOOD, p_good).otherwise(1 - p_good), vote != ABSTAIN
        )
        estimates.append(F.greatest(accuracy, F.lit(_LEAST_ACCURACY)))
    m_step = F.array(
        *[F.least(estimate, F.lit(_MOST_ACCURACY)) for estimate in estimates]
    )

    model = LabelModel(_PRIOR, dict.fromkeys(rules, _PRIOR))
    for _ in range(max_iter):
        old_params = [model.good_share, *model.accuracies.values()]
        new_params = (
            patterns.withColumn("good", model.posterior(votes)).agg(m_step).first()[0]
        )
        model = LabelModel(new_params[0], dict(zip(rules, new_params[1:])))
        if math.dist(old_params, new_params) < tolerance:
            break
    return model


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
