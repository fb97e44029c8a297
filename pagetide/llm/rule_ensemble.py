"""A sparse ensemble of conjunctive rules (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees generate the candidate rules, one per root-to-node path. Logistic regression
with a lasso penalty then fits their weights and shrinks most to zero. The result is a short,
interpretable rule list that compiles to a single column expression.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when


class Condition(NamedTuple):
    """The predicate ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on features in a struct column or a mapping of NumPy arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Statistics = dict[str, np.ndarray]


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for rule generation and fitting. A larger ``penalty`` keeps fewer rules."""

    trees: int = 40
    depth: int = 3
    min_leaf_rows: int = 3
    learning_rate: float = 0.15
    penalty: float = 0.0005
    steps: int = 1500
    seed: int = 0


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log-odds of label 1 are ``intercept`` plus the matching rules' weights."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls, features: Statistics, labels: np.ndarray, settings: Settings = Settings()
    ) -> "RuleEnsemble":
        """Fit on 0/1 labels, falling back to their smoothed mean if no rule separates them."""
        rules = (
            _propose_rules(features, labels, settings) if len(set(labels)) > 1 else []
        )
        if not rules:
            return cls(_prior_log_odds(labels), {})
        # Deduplicate rules that match exactly the same rows, keeping the shortest.
        unique_rules = {}
        for rule in sorted(rules, key=len):
            unique_rules.setdefault(
                np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
            )
        activations = np.column_stack(
            [_evaluate_rule(rule, features) for rule in unique_rules.values()]
        )
        intercept, weights = _fit_lasso_logistic(activations, labels, settings)
        selected = [
            (rule, float(w)) for rule, w in zip(unique_rules.values(), weights) if w
        ]
        return cls(intercept, dict(sorted(selected, key=lambda item: -abs(item[1]))))

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as an expression over a struct column of features."""
        terms = [
            when(_evaluate_rule(r, features), w).otherwise(0.0)
            for r, w in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def describe(self) -> list[str]:
        """Return one line per rule, in descending order of absolute weight."""
        return [
            f"{w:+.2f} if {' and '.join(map(str, r))}" for r, w in self.weights.items()
        ]


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms pairwise to keep the expression tree shallow."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _propose_rules(
    features: Statistics, labels: np.ndarray, settings: Settings
) -> list[Rule]:
    """Extract candidate rules from gradient-boosted trees with row and feature subsampling."""
    rng = np.random.default_rng(settings.seed)
    rules = {}
    log_odds = np.full(len(labels), _prior_log_odds(labels))
    for _ in range(settings.trees):
        probabilities = _sigmoid(log_odds)
        gradients = np.stack(
            [labels - probabilities, probabilities * (1 - probabilities)]
        )
        names = rng.permutation(sorted(features))[: (len(features) + 1) // 2].tolist()
        sampled_features = {name: features[name] for name in names}
        row_indices = np.flatnonzero(rng.random(len(labels)) < 0.7)
        for path, step in _grow_tree(
            sampled_features, gradients, row_indices, (), settings
        ):
            rules[_simplify_rule(path)] = None
            log_odds += settings.learning_rate * step * _evaluate_rule(path, features)
    return list(rules)


def _grow_tree(
    features: Statistics,
    gradients: np.ndarray,
    row_indices: np.ndarray,
    path: Rule,
    settings: Settings,
) -> Iterator[tuple[Rule, float]]:
    """Yield each node of the subtree at ``path`` with its Newton step, or 0 if it is not a leaf."""
    split = None
    if len(path) < settings.depth:
        split = _find_best_split(
            features, gradients, row_indices, settings.min_leaf_rows
        )
    if path:
        residual_sum, hessian_sum = gradients[:, row_indices].sum(axis=1)
        yield path, 0.0 if split else residual_sum / (hessian_sum + 1)
    for condition in (split, split._replace(above=False)) if split else ():
        child_indices = row_indices[condition.holds(features)[row_indices]]
        yield from _grow_tree(
            features, gradients, child_indices, (*path, condition), settings
        )


def _find_best_split(
    features: Statistics,
    gradients: np.ndarray,
    row_indices: np.ndarray,
    min_leaf_rows: int,
) -> Condition | None:
    """Find the split, midway between adjacent values, that most reduces the second-order loss."""

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + 1)

    best_split, best_gain = None, 1e-6
    for name, column in features.items():
        sorted_indices = row_indices[np.argsort(column[row_indices])]
        values = column[sorted_indices]
        left_sums = np.cumsum(gradients[:, sorted_indices], axis=1)
        candidates = np.flatnonzero(values[1:] > values[:-1])
        candidates = candidates[
            (candidates + 1 >= min_leaf_rows)
            & (candidates + min_leaf_rows < len(row_indices))
        ]
        if len(candidates):
            gains = (
                score_leaf(left_sums[:, candidates])
                + score_leaf(left_sums[:, -1:] - left_sums[:, candidates])
                - score_leaf(left_sums[:, -1])
            )
            if gains.max() > best_gain:
                split_index = candidates[gains.argmax()]
                best_gain = gains.max()
                best_split = Condition(
                    name, True, float(values[split_index : split_index + 2].mean())
                )
    return best_split


def _simplify_rule(path: Rule) -> Rule:
    """Drop conditions that are implied by a deeper condition on the same feature."""
    return tuple(sorted({(cond.statistic, cond.above): cond for cond in path}.values()))


def _fit_lasso_logistic(
    activations: np.ndarray, labels: np.ndarray, settings: Settings
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights by accelerated proximal gradient descent on distinct rows."""
    packed = np.packbits(np.column_stack([activations, labels.astype(bool)]), axis=1)
    _, unique_indices, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    sample_weights = (counts / len(labels)).astype(np.float32)
    targets = labels[unique_indices].astype(np.float32)
    # Centre the rule activations to decouple them from the intercept, which is not penalized.
    means = sample_weights @ activations[unique_indices]
    design = np.column_stack(
        [activations[unique_indices] - means, np.ones_like(sample_weights)]
    )
    step_size = (
        4 / np.linalg.eigvalsh(design.T @ (design * sample_weights[:, None]))[-1]
    )
    shrinkage = np.append(
        np.full_like(means, step_size * settings.penalty), np.float32(0)
    )
    weights = lookahead = np.zeros_like(shrinkage)
    for step in range(settings.steps):
        updated = lookahead - step_size * (
            (sample_weights * (_sigmoid(design @ lookahead) - targets)) @ design
        )
        previous_weights = weights
        weights = updated - np.clip(updated, -shrinkage, shrinkage)
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return float(weights[-1] - means @ weights[:-1]), weights[:-1]
