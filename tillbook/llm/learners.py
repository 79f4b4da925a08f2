"""Lightweight models trained on bounded samples and applied to the corpus as Spark SQL."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic(features: np.ndarray, targets: np.ndarray, ridge: float) -> np.ndarray:
    """Fit a logistic regression with L2 penalty ``ridge`` and return the intercept and weights."""
    design = np.column_stack([np.ones(len(targets)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (targets - probs) - ridge * weights)
        weights += step / max(1.0, np.abs(step).max())
    return weights


@dataclass(frozen=True)
class Tree:
    """A decision tree node: a leaf predicting ``value``, or a split on ``feature`` at ``value``."""

    value: float
    feature: int | None = None
    below: Tree | None = None
    above: Tree | None = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        if self.feature is None:
            return np.full(len(features), self.value)
        is_below = features[:, self.feature] < self.value
        return np.where(
            is_below, self.below.predict(features), self.above.predict(features)
        )

    def sql(self, features: str) -> str:
        """Render the tree as a Spark SQL expression over the array ``features``."""
        if self.feature is None:
            return f"{self.value!r}D"
        branches = f"{self.below.sql(features)}, {self.above.sql(features)}"
        return f"if({features}[{self.feature}] < {self.value!r}D, {branches})"


def fit_boosted_trees(
    features: np.ndarray, targets: np.ndarray, *, rounds: int, depth: int, rate: float
) -> list[Tree]:
    """Fit gradient-boosted trees on logistic loss with Newton steps; outputs sum to log odds."""
    trees, logits = [], np.zeros(len(targets))
    for _ in range(rounds):
        probs = sigmoid(logits)
        trees.append(
            _grow_tree(features, rate * (targets - probs), probs * (1 - probs), depth)
        )
        logits += trees[-1].predict(features)
    return trees


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    resid_sum = residuals.sum()
    hess_sum = hessians.sum()
    best_gain = resid_sum**2 / (hess_sum + 1)
    split = None
    for feature, column in enumerate(features.T if depth else ()):
        values, bins = np.unique(column, return_inverse=True)
        left_resid, left_hess = (
            np.bincount(bins, x).cumsum()[:-1] for x in (residuals, hessians)
        )
        gains = left_resid**2 / (left_hess + 1) + (resid_sum - left_resid) ** 2 / (
            hess_sum - left_hess + 1
        )
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_index = gains.argmax()
            split = float(values[best_index : best_index + 2].mean()), feature
    if split is None:
        return Tree(float(resid_sum / (hess_sum + 1)))
    is_below = features[:, split[1]] < split[0]
    children = (
        _grow_tree(features[x], residuals[x], hessians[x], depth - 1)
        for x in (is_below, ~is_below)
    )
    return Tree(*split, *children)
