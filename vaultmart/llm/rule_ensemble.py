"""A sparse rule ensemble: tree paths as rules, weighted by lasso logistic regression.

The model is fitted on an in-memory sample. Its rules compile to one Spark column expression, so
scoring needs no Python UDF. See Friedman and Popescu, "Predictive Learning via Rule Ensembles".
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEARNING_RATE = 0.15
_NEWTON_STEPS = 20
_COORDINATE_DESCENT_SWEEPS = 30
_TOLERANCE = 1e-3


class Condition(NamedTuple):
    """A threshold predicate on one feature: ``>`` if ``above``, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a dict of NumPy arrays or a Spark struct of features."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Features = dict[str, np.ndarray]


@dataclass(frozen=True)
class FitOptions:
    """Tree hyperparameters for rule generation, and the lasso ``penalty`` for rule selection."""

    trees: int = 24
    depth: int = 3
    min_leaf_rows: int = 2
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log-odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for a struct of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: Features, labels: np.ndarray, options: FitOptions = FitOptions()
) -> RuleEnsemble:
    """Fit to 0/1 labels, falling back to the smoothed base rate if either class is missing."""
    base_log_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(base_log_odds, {})
    # Deduplicate rules that cover the same rows, keeping the shortest.
    candidates = sorted(
        _generate_candidate_rules(features, labels, options), key=len, reverse=True
    )
    by_coverage = {
        np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
        for rule in candidates
    }
    rules = list(by_coverage.values())
    design = np.ones((len(labels), 1 + len(rules)), np.float32)
    for column, rule in enumerate(rules, 1):
        design[:, column] = _evaluate_rule(rule, features)
    intercept, *weights = _lasso_logistic(
        design, labels, options.penalty, base_log_odds
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, [condition.holds(features) for condition in rule])


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum terms as a balanced tree to limit depth, since Spark walks expressions recursively."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )


def _generate_candidate_rules(
    features: Features, labels: np.ndarray, options: FitOptions
) -> Iterator[Rule]:
    """Yield every non-root node's path in boosted trees, each fit on half the rows and features."""
    rng = np.random.default_rng(options.seed)
    residuals = labels - labels.mean()
    for _ in range(options.trees):
        sampled_features = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        nodes = [((), np.flatnonzero(rng.random(len(labels)) < 0.5))]
        while nodes:
            path, rows = nodes.pop()
            splits = [
                (
                    *_find_best_split(
                        features[name][rows], residuals[rows], options.min_leaf_rows
                    ),
                    name,
                )
                for name in (sampled_features if len(path) < options.depth else ())
            ]
            gain, threshold, name = max(splits, default=(0, 0, ""))
            if gain > 0:
                for above in (False, True):
                    condition = Condition(name, above, threshold)
                    nodes.append(
                        ((*path, condition), rows[condition.holds(features)[rows]])
                    )
                    yield nodes[-1][0]
            elif path and len(rows):
                residuals[_evaluate_rule(path, features)] -= (
                    _LEARNING_RATE * residuals[rows].mean()
                )


def _find_best_split(
    values: np.ndarray, targets: np.ndarray, min_rows: int
) -> tuple[float, float]:
    """Return the best split's squared-error reduction and threshold, midway between two values."""
    if len(values) < 2 * min_rows:
        return 0.0, 0.0
    order = np.argsort(values, kind="stable")
    values = values[order]
    left_sums = (targets[order] - targets.mean()).cumsum()[:-1]
    n_left = np.arange(1, len(values))
    n_right = len(values) - n_left
    is_valid = (values[1:] > values[:-1]) & (np.minimum(n_left, n_right) >= min_rows)
    gains = np.round(is_valid * left_sums**2 * len(values) / (n_left * n_right), 9)
    best = gains.argmax()
    return float(gains[best]), float(values[best] + values[best + 1]) / 2


def _lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float, initial_intercept: float
) -> np.ndarray:
    """Fit by Newton steps solved with coordinate descent. Column 0 (intercept) is not penalised."""
    weights = np.zeros(design.shape[1])
    weights[0] = initial_intercept
    for _ in range(_NEWTON_STEPS):
        predicted = 1 / (
            1 + np.exp(-(design @ weights.astype(np.float32)).clip(-30, 30))
        )
        curvature = np.maximum(predicted * (1 - predicted), 0.01)
        hessian = ((design.T * curvature) @ design).astype(float) / len(labels)
        gradient = ((predicted - labels.astype(np.float32)) @ design).astype(
            float
        ) / len(labels)
        prev_weights = weights.copy()
        for _ in range(_COORDINATE_DESCENT_SWEEPS):
            is_active = (weights != 0) | (np.abs(gradient) > penalty)
            for j in [0, *np.flatnonzero(is_active[1:]) + 1]:
                unpenalised = weights[j] - gradient[j] / hessian[j, j]
                shrinkage = penalty / hessian[j, j] if j else 0.0
                new_weight = max(unpenalised - shrinkage, 0.0) + min(
                    unpenalised + shrinkage, 0.0
                )
                gradient += (new_weight - weights[j]) * hessian[j]
                weights[j] = new_weight
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights
