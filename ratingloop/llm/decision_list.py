"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray]

# Cost of a false positive relative to a false negative: a later rule can recover a miss, but a wrong match is final.
_FALSE_POSITIVE_COST = 8


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions.

    ``matched`` counts the examples for which this is the first matching rule, and ``right`` the true positives
    among them.
    """

    conditions: tuple[Condition, ...]
    matched: int
    right: int

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(rules: list[Rule], features: Column) -> Column:
    """Build a ``CASE`` expression over the ``features`` struct that returns the first matching rule's text, or null."""
    case_expr = None
    for rule in rules:
        predicate = reduce(
            and_,
            (
                condition.holds(features[condition.feature])
                for condition in rule.conditions
            ),
        )
        case_expr = (
            when(predicate, str(rule))
            if case_expr is None
            else case_expr.when(predicate, str(rule))
        )
    return lit(None).cast("string") if case_expr is None else case_expr


def learn_rules(
    features: Features,
    wanted: np.ndarray,
    *,
    min_precision: float = 0.8,
    min_support: int = 2,
    seed: int = 0,
) -> list[Rule]:
    """Learn rules that match the positive examples marked by ``wanted``, strongest first.

    Each iteration grows candidate rules from each feature's best thresholds on two thirds of the uncovered
    examples, prunes them on the remaining holdout, and appends the candidate with the lowest cost.
    Learning stops at the first rule that falls below ``min_support`` or ``min_precision``, or that matches
    no holdout examples even though more than ``min_support`` of them are positive.
    """
    rng = np.random.default_rng(seed)
    rules, uncovered = [], np.ones(len(wanted), bool)
    while (wanted & uncovered).any():
        holdout = np.zeros(len(wanted), bool)
        for class_mask in (wanted, ~wanted):
            holdout[rng.permutation(np.flatnonzero(class_mask & uncovered))[2::3]] = (
                True
            )
        train = uncovered & ~holdout
        candidates = [
            _grow_rule(initial, features, wanted, train)
            for initial in _rank_candidate_conditions(features, wanted, train)
        ]
        pruned = [_prune_rule(rule, features, wanted, holdout) for rule in candidates]
        conditions = min(
            pruned,
            key=partial(_rule_cost, features=features, wanted=wanted, rows=uncovered),
            default=(),
        )
        matched = _match_mask(conditions, features, uncovered)
        low_precision = any(
            (wanted & rows).sum() < min_precision * rows.sum()
            for rows in (matched, matched & holdout)
        )
        misses_holdout = (wanted & holdout).sum() > min_support and not (
            matched & holdout
        ).any()
        if (
            not conditions
            or low_precision
            or misses_holdout
            or (wanted & matched).sum() < min_support
        ):
            break
        rules.append(
            Rule(conditions, int(matched.sum()), int((wanted & matched).sum()))
        )
        uncovered &= ~matched
    return rules


def _match_mask(
    conditions: tuple[Condition, ...], features: Features, rows: np.ndarray
) -> np.ndarray:
    return reduce(
        and_,
        (condition.holds(features[condition.feature]) for condition in conditions),
        rows,
    )


def _rule_cost(
    conditions: tuple[Condition, ...],
    features: Features,
    wanted: np.ndarray,
    rows: np.ndarray,
) -> int:
    """Return the rule's cost, negative if it is useful. Each condition after the first adds a complexity penalty of 2."""
    matched = _match_mask(conditions, features, rows)
    return (
        _FALSE_POSITIVE_COST * (matched & ~wanted).sum()
        - (matched & wanted).sum()
        + 2 * (len(conditions) - 1)
    )


def _grow_rule(
    initial: Condition, features: Features, wanted: np.ndarray, rows: np.ndarray
) -> tuple[Condition, ...]:
    conditions = (initial,)
    while candidates := _rank_candidate_conditions(
        features, wanted, _match_mask(conditions, features, rows)
    ):
        conditions += (candidates[0],)
    return conditions


def _rank_candidate_conditions(
    features: Features, wanted: np.ndarray, rows: np.ndarray
) -> list[Condition]:
    """Return conditions that improve precision on ``rows``, best first."""
    splits = [
        split
        for name in features
        for split in _find_best_splits(name, features[name][rows], wanted[rows])
    ]
    return [
        condition
        for _, condition in sorted(splits, key=lambda split: split[0], reverse=True)
    ]


def _find_best_splits(
    name: str, values: np.ndarray, wanted: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return a feature's best upper and lower thresholds, each scored by (information gain, normalized margin)."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    n_below, positives_below = (
        np.bincount(value_indices, weights).cumsum()[:-1] for weights in (None, wanted)
    )
    splits = []
    counts_by_side = {
        False: (positives_below, n_below),
        True: (wanted.sum() - positives_below, len(values) - n_below),
    }
    for above, (true_positives, n_matched) in counts_by_side.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / n_matched / wanted.mean()
        )
        best = gains.argmax()
        if gains[best] > 0:
            low, high = unique_values[best : best + 2]
            splits.append(
                (
                    (gains[best], (high - low) / values.std()),
                    Condition(name, above, float((low + high) / 2)),
                )
            )
    return splits


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: Features,
    wanted: np.ndarray,
    rows: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest rule prefix with minimum cost on ``rows``, or the full rule if ``rows`` has no positives."""
    if not (wanted & rows).any():
        return conditions
    prefixes = [conditions[:length] for length in range(1, len(conditions) + 1)]
    return min(
        prefixes, key=partial(_rule_cost, features=features, wanted=wanted, rows=rows)
    )
