"""Decision lists learned by sequential covering, with reduced-error pruning (IREP).

Each rule is grown on two thirds of the examples, one threshold at a time, until it covers no good
examples. The remaining third is held out to prune its conditions. The covered examples are then
removed, and the next rule is learned from the rest.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one statistic: ``>`` if ``above`` is set, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Examples | Column) -> np.ndarray | Column:
        """Evaluate the condition on the named statistic in example arrays or a struct column."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. An example is kept unless it meets all conditions of some rule."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def learn(
        cls, examples: Examples, is_bad: np.ndarray, min_covered: int = 2
    ) -> "DecisionList":
        """Learn rules that reject the examples flagged by ``is_bad``.

        No rules are learned unless both classes are present. Learning stops at the first rule
        that covers fewer than ``min_covered`` bad examples, or whose precision is at most 50% on
        the remaining examples or below 50% on the pruning set.
        """
        rules, remaining = [], np.arange(len(is_bad))
        while is_bad[remaining].any() and not is_bad[remaining].all():
            by_label = remaining[np.argsort(is_bad[remaining], kind="stable")]
            prune_set = by_label[2::3]
            rule = _grow_rule(examples, is_bad, np.setdiff1d(remaining, prune_set))
            if not rule:
                break
            rule = _prune_rule(rule, examples, is_bad, prune_set)
            covered = _covers(rule, examples)
            covered_labels = is_bad[remaining][covered[remaining]]
            prune_labels = is_bad[prune_set][covered[prune_set]]
            if (
                covered_labels.sum() < min_covered
                or _net_correct_rejections(covered_labels) <= 0
                or _net_correct_rejections(prune_labels) < 0
            ):
                break
            rules.append(rule)
            remaining = remaining[~covered[remaining]]
        return cls(tuple(rules))

    def first_match(self, statistics: Column) -> Column:
        """Return the text of the first rule matching a struct of statistics, or null if none."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _covers(rule, statistics), " and ".join(map(str, rule))
            )
        return case_expr


def _covers(
    rule: Sequence[Condition], statistics: Examples | Column
) -> np.ndarray | Column:
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def _net_correct_rejections(is_bad: np.ndarray) -> int:
    """Return true positives minus false positives, given the labels of the covered examples."""
    return 2 * is_bad.sum() - len(is_bad)


def _grow_rule(examples: Examples, is_bad: np.ndarray, indices: np.ndarray) -> Rule:
    rule = ()
    while is_bad[indices].any() and not is_bad[indices].all():
        splits = [
            _best_split(name, above, values[indices], is_bad[indices])
            for name, values in examples.items()
            for above in (True, False)
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        rule += (condition,)
        indices = indices[condition.holds(examples)[indices]]
    return rule


def _best_split(
    name: str, above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the best split's FOIL gain, relative margin (the tie-breaker) and condition."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(is_bad[order])
    splits = np.flatnonzero((values[1:] != values[:-1]) & (true_positives[:-1] > 0))
    if not len(splits):
        return 0.0, 0.0, None
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / is_bad.mean()
    )
    last_covered, first_uncovered = values[splits[gains.argmax()] :][:2]
    margin = abs(last_covered - first_uncovered) / (
        abs(last_covered) + abs(first_uncovered)
    )
    return (
        gains.max(),
        margin,
        Condition(name, above, float((last_covered + first_uncovered) / 2)),
    )


def _prune_rule(
    rule: Rule, examples: Examples, is_bad: np.ndarray, indices: np.ndarray
) -> Rule:
    """Return the shortest top-scoring prefix on ``indices``; the full rule if no score is > 0."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    scores = [
        _net_correct_rejections(is_bad[indices][_covers(prefix, examples)[indices]])
        for prefix in prefixes
    ]
    return prefixes[np.argmax(scores)] if max(scores) > 0 else rule
