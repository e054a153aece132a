"""Interpretable, ordered threshold rules that Spark can evaluate as a single CASE expression.

Rules are learned by sequential covering (Fürnkranz and Widmer 1994; Cohen 1995): grow a rule on two thirds of the
examples, prune it on the rest, remove the examples it covers, and repeat.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

_COMPARISONS = {"<=": operator.le, ">": operator.gt}
_NUM_SPLIT_ATTEMPTS = 3


@dataclass(frozen=True)
class Condition:
    statistic: str
    comparison: str
    threshold: float

    def holds(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        return _COMPARISONS[self.comparison](features[self.statistic], self.threshold)

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold}"


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. Each rule is a conjunction of conditions."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def first_match(self) -> Column:
        """Return a column with the text of the first matching rule, or null if no rule matches."""
        columns = {
            condition.statistic: col(condition.statistic)
            for rule in self.rules
            for condition in rule
        }
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(
                _covers(rule, columns), " AND ".join(map(str, rule))
            )
        return case_expr


def learn_rules(
    features: pd.DataFrame, labels: pd.Series, min_precision: float = 0.7
) -> DecisionList:
    """Learn rules for the positive class, each with a Laplace-smoothed precision of at least `min_precision`.

    A rule supported by a single example scores 2/3, so the default rejects it.
    """
    rng = np.random.default_rng(0)
    rules = []
    failures = 0
    while labels.any() and failures < _NUM_SPLIT_ATTEMPTS:
        grow_mask = rng.random(len(labels)) < 2 / 3
        rule = _prune_rule(
            _grow_rule(features[grow_mask], labels[grow_mask]),
            features[~grow_mask],
            labels[~grow_mask],
        )
        if (
            rule
            and _laplace_precision(labels[covered := _covers(rule, features)])
            >= min_precision
        ):
            rules.append(rule)
            features = features[~covered]
            labels = labels[~covered]
            failures = 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


def _covers(
    rule: Sequence[Condition], features: pd.DataFrame | Mapping[str, Column]
) -> pd.Series | Column:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _laplace_precision(labels: pd.Series) -> float:
    return (labels.sum() + 1) / (len(labels) + 2)


def _grow_rule(features: pd.DataFrame, labels: pd.Series) -> tuple[Condition, ...]:
    """Greedily add the condition with the highest information gain until the rule is pure or no gain is positive."""
    rule = []
    while labels.any() and not labels.all():
        candidates = [
            candidate
            for name in features
            for candidate in _find_best_conditions(features[name], labels)
        ]
        gain, condition = max(candidates, key=operator.itemgetter(0), default=(0, None))
        if gain <= 0:
            break
        rule.append(condition)
        covered = condition.holds(features)
        features, labels = features[covered], labels[covered]
    return tuple(rule)


def _find_best_conditions(
    feature: pd.Series, labels: pd.Series
) -> list[tuple[float, Condition]]:
    """Return the best upper- and lower-bound conditions for a feature, each with its FOIL gain."""
    values, value_idx, counts = np.unique(
        feature.to_numpy(), return_inverse=True, return_counts=True
    )
    if len(values) < 2:
        return []
    below = np.cumsum(np.bincount(value_idx, labels))[:-1], np.cumsum(counts)[:-1]
    above = labels.sum() - below[0], len(labels) - below[1]
    candidates = []
    for comparison, (positives, totals) in (("<=", below), (">", above)):
        gains = positives * np.log2(np.maximum(positives, 1) / totals / labels.mean())
        best = gains.argmax()
        candidates.append(
            (
                gains[best],
                Condition(
                    feature.name,
                    comparison,
                    _choose_threshold(*values[best : best + 2]),
                ),
            )
        )
    return candidates


def _choose_threshold(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep a margin from both `low` and `high`."""
    midpoint = float(low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 4)


def _prune_rule(
    rule: tuple[Condition, ...], features: pd.DataFrame, labels: pd.Series
) -> tuple[Condition, ...]:
    """Return the rule prefix with the best accuracy on held-out examples, preferring the shortest on ties."""

    def score_prefix(prefix: tuple[Condition, ...]) -> int:
        covered_labels = labels[_covers(prefix, features)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (rule[: length + 1] for length in range(len(rule))),
        key=score_prefix,
        default=(),
    )
