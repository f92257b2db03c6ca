"""Interpretable quality rules, learned from labelled documents by sequential covering.

Rules are grown and pruned one at a time as in IREP (Fürnkranz and Widmer, ICML 1994; Cohen, ICML 1995), on a
bounded sample of statistics. The decision list compiles to one ``CASE WHEN``, so filtering a corpus is a single scan
with no Python UDFs.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from ledgersift.llm.sampling import get_binary_labels, bounded_sample, join_texts
from ledgersift.llm.text_statistics import RATIOS, ratio, with_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
BASE_RULE = "too short or too repetitive"

_COMPARISONS = {">": operator.gt, "<=": operator.le}


class Condition(NamedTuple):
    """A threshold on one of ``text_statistics.RATIOS``."""

    statistic: str
    comparison: str
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the condition on a Spark column or NumPy array."""
        return _COMPARISONS[self.comparison](values, self.threshold)

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctive rules. The first matching rule rejects a document; if none matches, it is kept."""

    rules: tuple[Rule, ...] = ()

    def rejection(self) -> Column:
        """Return the first matching rule's text, or null. Requires the statistics columns and ``base_failed``."""
        reason = when(col("base_failed"), BASE_RULE)
        for rule in self.rules:
            matches = functools.reduce(
                operator.and_, [cond.holds(ratio(cond.statistic)) for cond in rule]
            )
            reason = reason.when(matches, " and ".join(map(str, rule)))
        return reason


def apply_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``with_statistics`` counts and the ``base_failed``, ``rejected_by`` and ``kept`` columns.

    A text fails the base rule and is always rejected if it has fewer than ten words (including null or empty text)
    or more than 20% of its words are in repeated windows.
    """
    evaluated = _apply_base_rule(documents).withColumn("rejected_by", rules.rejection())
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules to reject documents that pass the base rule but have a ``labels.quality`` of 0.

    Samples at most ``max_examples`` labelled documents and collects only their ratios to the driver. Examples are
    deduplicated on ratios and label. Each rule must cover at least ``min_support`` bad documents not covered by
    earlier rules. Unless both classes are present, the list is empty and only the base rule applies.
    """
    sampled = join_texts(
        documents, bounded_sample(get_binary_labels(labels, "quality"), max_examples)
    )
    passing = _apply_base_rule(sampled).filter(~col("base_failed"))
    examples = passing.select(col("label") == 0, *map(ratio, RATIOS)).distinct()
    dtype = [("is_bad", bool), *[(name, float) for name in RATIOS]]
    return fit_sequential_covering(
        np.array(sorted(map(tuple, examples.limit(max_examples).collect())), dtype),
        min_support,
    )


def fit_sequential_covering(examples: np.ndarray, min_support: int) -> DecisionList:
    """Learn rules from a structured array of ``is_bad`` and statistics, removing covered examples after each rule.

    Each rule is grown on two thirds of the examples and pruned on the held-out third. Training stops at the first
    rule whose holdout precision is at most 50% or whose support is below ``min_support``.
    """
    remaining = examples[np.random.default_rng(0).permutation(len(examples))]
    remaining = remaining[np.argsort(remaining["is_bad"], kind="stable")]
    rules = []
    while min_support <= remaining["is_bad"].sum() < len(remaining):
        held_out = np.arange(len(remaining)) % 3 == 0
        rule = _prune_rule(_grow_rule(remaining[~held_out]), remaining[held_out])
        covered = _coverage_mask(rule, remaining)
        val_labels = remaining["is_bad"][covered & held_out]
        if (
            not rule
            or 2 * val_labels.sum() <= len(val_labels)
            or remaining["is_bad"][covered].sum() < min_support
        ):
            break
        rules.append(rule)
        remaining = remaining[~covered]
    return DecisionList(tuple(rules))


def _apply_base_rule(documents: DataFrame) -> DataFrame:
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return with_statistics(documents).withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _coverage_mask(rule: Rule, examples: np.ndarray) -> np.ndarray:
    masks = [condition.holds(examples[condition.statistic]) for condition in rule]
    return functools.reduce(operator.and_, masks, np.ones(len(examples), bool))


def _grow_rule(examples: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until only bad examples are covered or no gain is positive."""
    rule: Rule = ()
    while 0 < examples["is_bad"].sum() < len(examples):
        statistics = [name for name in examples.dtype.names if name != "is_bad"]
        candidates = [
            split for name in statistics for split in _find_best_splits(examples, name)
        ]
        gain, condition = max(candidates, key=operator.itemgetter(0), default=(0, None))
        if gain <= 0:
            break
        rule += (condition,)
        examples = examples[_coverage_mask((condition,), examples)]
    return rule


def _find_best_splits(
    examples: np.ndarray, statistic: str
) -> list[tuple[float, Condition]]:
    """Return the best split in each direction with its FOIL gain. Thresholds are midpoints of adjacent values."""
    values, value_indices = np.unique(examples[statistic], return_inverse=True)
    if len(values) < 2:
        return []
    n_bad = examples["is_bad"].sum()
    n_total = len(examples)
    bad_below = np.cumsum(np.bincount(value_indices, examples["is_bad"]))[:-1]
    total_below = np.cumsum(np.bincount(value_indices))[:-1]
    splits = []
    for comparison, bad, covered in (
        (">", n_bad - bad_below, n_total - total_below),
        ("<=", bad_below, total_below),
    ):
        gains = bad * (np.log2(np.maximum(bad, 1) / covered) - np.log2(n_bad / n_total))
        best = gains.argmax()
        splits.append(
            (
                gains[best],
                Condition(statistic, comparison, float(values[best : best + 2].mean())),
            )
        )
    return splits


def _prune_rule(rule: Rule, examples: np.ndarray) -> Rule:
    """Return the shortest rule prefix with the best Laplace-smoothed precision on held-out examples."""

    def smoothed_precision(prefix: Rule) -> float:
        covered_labels = examples["is_bad"][_coverage_mask(prefix, examples)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=smoothed_precision,
        default=(),
    )
