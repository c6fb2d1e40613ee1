"""Decision lists learned by sequential covering with reduced-error pruning.

Based on Fürnkranz and Widmer (ICML 1994) and Cohen (ICML 1995): grow a conjunction of thresholds on
two thirds of the examples, prune it on the rest, remove the examples it covers, and repeat.
"""

from __future__ import annotations

import functools
import itertools
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

_COMPARISONS = {"<=": operator.le, ">": operator.gt}


@dataclass(frozen=True)
class Threshold:
    statistic: str
    comparison: str
    value: float

    def holds(self, table: Mapping[str, np.ndarray] | DataFrame) -> Any:
        """Evaluate the threshold as a boolean array, or as a boolean column for a DataFrame."""
        return _COMPARISONS[self.comparison](table[self.statistic], self.value)

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.value}"


@dataclass(frozen=True)
class Rule:
    """Rejects a row if all thresholds hold. Its string form is a Spark SQL condition."""

    thresholds: tuple[Threshold, ...]

    def holds(self, table: Mapping[str, np.ndarray] | DataFrame) -> Any:
        return functools.reduce(
            operator.and_, (term.holds(table) for term in self.thresholds)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. A row that matches no rule is accepted."""

    rules: tuple[Rule, ...]

    def first_match(self, df: DataFrame) -> Column:
        """Build a ``CASE`` expression giving the text of the first matching rule, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(df), str(rule))
        return case_expr


@dataclass(frozen=True)
class TrainingExamples:
    """Statistics by name, with a label (``bad``) and a sample weight for each example."""

    statistics: Mapping[str, np.ndarray]
    bad: np.ndarray
    weight: np.ndarray

    def where(self, mask: np.ndarray) -> TrainingExamples:
        statistics = {name: values[mask] for name, values in self.statistics.items()}
        return TrainingExamples(statistics, self.bad[mask], self.weight[mask])

    def profit(self, rule: Rule) -> float:
        """Return the weight of the bad examples the rule rejects, minus that of the good ones."""
        return float(
            np.where(self.bad, self.weight, -self.weight) @ rule.holds(self.statistics)
        )


def learn_decision_list(
    examples: TrainingExamples, *, max_rules: int = 16, max_thresholds: int = 4
) -> DecisionList:
    """Learn up to ``max_rules`` rules, until no bad examples remain or a rule brings no gain."""
    rules: list[Rule] = []
    while len(rules) < max_rules and examples.bad.any():
        # Hold out every third example of each class, rotating the split for each rule.
        rank = np.where(examples.bad, examples.bad.cumsum(), (~examples.bad).cumsum())
        is_holdout = (rank > 1) & ((rank + len(rules)) % 3 == 0)
        thresholds = _grow_rule(examples.where(~is_holdout), max_thresholds)
        if not thresholds:
            break
        holdout = examples.where(is_holdout)
        rule = _prune_rule(thresholds, holdout, examples)
        if holdout.profit(rule) < 0 or examples.profit(rule) <= 0:
            break
        rules.append(rule)
        examples = examples.where(~rule.holds(examples.statistics))
    return DecisionList(tuple(rules))


def _grow_rule(covered: TrainingExamples, max_thresholds: int) -> tuple[Threshold, ...]:
    """Greedily add the highest-gain threshold until only bad examples are covered."""
    thresholds: list[Threshold] = []
    while len(thresholds) < max_thresholds and not covered.bad.all():
        candidates = [
            split
            for name in covered.statistics
            for split in _find_best_splits(covered, name)
        ]
        gain, threshold = max(candidates, key=lambda pair: pair[0], default=(0.0, None))
        if gain <= 0:
            break
        thresholds.append(threshold)
        covered = covered.where(threshold.holds(covered.statistics))
    return tuple(thresholds)


def _prune_rule(
    thresholds: tuple[Threshold, ...],
    holdout: TrainingExamples,
    examples: TrainingExamples,
) -> Rule:
    """Return the rule for the subset of thresholds that scores best on ``holdout``.

    Ties are broken by the score on all examples, and then by the fewest thresholds.
    """
    sizes = range(1, len(thresholds) + 1)
    candidates = (
        Rule(subset) for n in sizes for subset in itertools.combinations(thresholds, n)
    )
    return max(
        candidates, key=lambda rule: (holdout.profit(rule), examples.profit(rule))
    )


def _find_best_splits(
    examples: TrainingExamples, statistic: str
) -> Iterator[tuple[float, Threshold]]:
    """Yield the highest FOIL gain and its threshold for each comparison operator."""
    values, bins = np.unique(examples.statistics[statistic], return_inverse=True)
    if len(values) < 2:
        return
    total = np.bincount(bins, examples.weight).cumsum()
    bad = np.bincount(bins, examples.weight * examples.bad).cumsum()
    coverage = {
        "<=": (bad[:-1], total[:-1]),
        ">": (bad[-1] - bad[:-1], total[-1] - total[:-1]),
    }
    for comparison, (bad_covered, total_covered) in coverage.items():
        precision = np.maximum(bad_covered / total_covered, 1e-12)
        gain = bad_covered * np.log2(precision / (bad[-1] / total[-1]))
        split_index = int(gain.argmax())
        value = _round_number_between(
            float(values[split_index]), float(values[split_index + 1])
        )
        yield float(gain[split_index]), Threshold(statistic, comparison, value)


def _round_number_between(low: float, high: float) -> float:
    """Return the number near the midpoint with the fewest significant digits, for readability."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 4)
