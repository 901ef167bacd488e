"""Learn an ordered list of threshold rules by sequential covering.

This is incremental reduced-error pruning (Fürnkranz and Widmer 1994; Cohen 1995): grow a rule on
two thirds of the examples, prune it on the rest, remove the examples it covers, and repeat.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A comparison of one feature against a threshold."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on a NumPy array or Spark column of feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order, each a conjunction of conditions."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE`` expression that returns the first matching rule as a string, or null."""
        case = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            predicate = reduce(
                and_, (condition.holds(F.col(condition.feature)) for condition in rule)
            )
            case = case.when(predicate, " AND ".join(map(str, rule)))
        return case


def learn_decision_list(
    examples: Examples,
    labels: np.ndarray,
    max_rules: int = 20,
    min_precision: float = 0.8,
    min_support: float = 0.0005,
) -> DecisionList:
    """Learn rules covering the positive examples, given boolean labels and one array per feature.

    Learning stops at the first rule whose precision is below ``min_precision``, or whose true
    positive count is below two or below a ``min_support`` fraction of all examples.
    """
    rules = []
    remaining = np.arange(len(labels))
    while labels[remaining].any() and len(rules) < max_rules:
        by_class = remaining[np.argsort(~labels[remaining], kind="stable")]
        prune_mask = np.arange(len(by_class)) % 3 == 2
        rule = _grow_rule(examples, labels, by_class[~prune_mask])
        if not rule:
            break
        rule = _prune_rule(rule, examples, labels, by_class[prune_mask])
        covered = _get_covered_rows(rule, examples, remaining)
        if labels[covered].sum() < max(
            2, min_support * len(labels), min_precision * len(covered)
        ):
            break
        rules.append(rule)
        remaining = np.setdiff1d(remaining, covered)
    return DecisionList(tuple(rules))


def _get_covered_rows(
    rule: Sequence[Condition], examples: Examples, rows: np.ndarray
) -> np.ndarray:
    for condition in rule:
        rows = rows[condition.holds(examples[condition.feature][rows])]
    return rows


def _grow_rule(
    examples: Examples, labels: np.ndarray, rows: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until only positive examples are covered."""
    rule = []
    while not labels[rows].all():
        candidates = [
            candidate
            for feature, values in examples.items()
            for candidate in _find_best_conditions(feature, values[rows], labels[rows])
        ]
        gain, _, condition = max(
            candidates, key=lambda candidate: candidate[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule.append(condition)
        rows = _get_covered_rows([condition], examples, rows)
    return tuple(rule)


def _find_best_conditions(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best upper and lower bounds on a feature, each with its FOIL gain and margin."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    splits = np.flatnonzero(np.diff(values))
    if not len(splits):
        return []
    sides = {
        False: (cum_positives[splits], splits + 1),
        True: (cum_positives[-1] - cum_positives[splits], len(values) - splits - 1),
    }
    candidates = []
    for above, (true_positives, n_covered) in sides.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1)
            * len(values)
            / (n_covered * cum_positives[-1])
        )
        best_split = splits[gains.argmax()]
        low = values[best_split]
        high = values[best_split + 1]
        condition = Condition(
            feature, above, float(min((low + high) / 2, np.nextafter(high, low)))
        )
        candidates.append(
            (gains.max(), (high - low) / (values[-1] - values[0]), condition)
        )
    return candidates


def _prune_rule(
    rule: tuple[Condition, ...],
    examples: Examples,
    labels: np.ndarray,
    rows: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest prefix of the rule that minimises errors on held-out examples."""

    def score_prefix(length: int) -> int:
        covered = _get_covered_rows(rule[:length], examples, rows)
        return 2 * labels[covered].sum() - len(covered)

    return rule[: max(range(1, len(rule) + 1), key=score_prefix)]
