"""Gradient-boosted trees for binary classification (Friedman, 2001), fitted on a bounded sample.

A fitted model can score NumPy arrays inside a task or be converted to a native Spark expression.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.sampling import bounded_sample

_NUM_BINS = 32


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. At most ``max_examples`` hash-sampled rows are collected to the driver.

    Each tree is trained on a random ``feature_share`` fraction of the features, so the model does
    not rely on any single feature.
    """

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.4
    ridge: float = 1.0
    feature_share: float = 1.0
    max_examples: int = 50_000


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. Feature values above the split threshold go right."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        node = np.zeros(len(rows), np.intp)
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        for _ in range(len(self.cuts).bit_length()):
            node = (
                2 * node
                + 1
                + (values[row_offsets + self.features[node]] > self.cuts[node])
            )
        return self.leaves[node - len(self.cuts)]

    def sql(self, feature_cols: Sequence[str], node: int = 0) -> str:
        """Render the subtree at ``node`` as a SQL scoring expression over ``feature_cols``."""
        if node >= len(self.cuts):
            return f"{self.leaves[node - len(self.cuts)]:.17e}D"
        left = self.sql(feature_cols, 2 * node + 1)
        if np.isinf(self.cuts[node]):
            return left
        condition = f"`{feature_cols[self.features[node]]}` > {self.cuts[node]:.17e}D"
        return f"IF({condition}, {self.sql(feature_cols, 2 * node + 2)}, {left})"


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble that predicts log odds as ``prior`` plus the sum of the tree scores."""

    features: tuple[str, ...]
    prior: float
    trees: tuple[Tree, ...]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict log odds for a matrix with one column per feature."""
        rows = np.ascontiguousarray(rows)
        return sum(
            (tree.score(rows) for tree in self.trees), np.full(len(rows), self.prior)
        )

    def log_odds_column(self) -> Column:
        """Build the log-odds expression for a DataFrame with one column per feature."""
        terms = [
            f"{self.prior:.17e}D",
            *(tree.sql(self.features) for tree in self.trees),
        ]
        return F.expr(" + ".join(terms))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints of adjacent distinct values near the quantiles, padded with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_idx = np.arange(len(distinct) - 1)
    if len(distinct) > _NUM_BINS:
        quantiles = np.searchsorted(
            np.cumsum(counts), np.arange(1, _NUM_BINS) * len(values) / _NUM_BINS
        )
        lower_idx = np.unique(np.minimum(quantiles, len(distinct) - 2))
    edges = (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    grad: np.ndarray,
    hess: np.ndarray,
    params: BoostingParams,
) -> Tree:
    """Grow a tree for one Newton step, level by level, from gradient and Hessian histograms."""
    node, features, thresholds = np.zeros(len(grad), np.intp), [], []
    for level in range(params.depth):
        hist_indices, hist_size = bins + node * _NUM_BINS, _NUM_BINS << level
        left_grad, left_hess = (
            np.stack(
                [
                    np.bincount(idx, weights, hist_size).reshape(-1, _NUM_BINS)
                    for idx in hist_indices
                ],
                1,
            ).cumsum(axis=2)
            for weights in (grad, hess)
        )
        right_grad, right_hess = (
            left[..., -1:] - left for left in (left_grad, left_hess)
        )
        split_score = left_grad**2 / (left_hess + params.ridge)
        split_score += right_grad**2 / (right_hess + params.ridge)
        gain = (split_score - split_score[..., -1:]).reshape(1 << level, -1)
        feature, split_bin = np.divmod(gain.argmax(axis=1), _NUM_BINS)
        split_bin[gain.max(axis=1) < 1e-3] = _NUM_BINS - 1
        features.append(feature)
        thresholds.append(edges[feature, split_bin])
        node = 2 * node + (bins[feature[node], np.arange(len(node))] > split_bin[node])
    leaf_grad, leaf_hess = (
        np.bincount(node, weights, 1 << params.depth) for weights in (grad, hess)
    )
    leaves = -params.learning_rate * leaf_grad / (leaf_hess + params.ridge)
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaves)


def fit_boosted_trees(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    params: BoostingParams,
) -> BoostedTrees:
    """Fit a model for boolean ``label`` with logistic loss, on distinct rows hash-sampled by ``key``.

    Rows with a null label are excluded, and features must not be null. With no training examples,
    the model always predicts log odds of 0.
    """
    numeric_cols = [F.col(name).cast("double") for name in (label, *features)]
    labelled = examples.filter(F.isnotnull(label)).select(key, *numeric_cols)
    sample = bounded_sample(labelled, key, params.max_examples).drop(key).collect()
    if not sample:
        return BoostedTrees(tuple(features), 0.0, ())
    train_data = np.array([tuple(row) for row in sample])
    labels = train_data[:, 0]
    rows = np.ascontiguousarray(train_data[:, 1:])
    edges = np.stack([_bin_edges(column) for column in rows.T])
    bins = np.stack(
        [np.searchsorted(col_edges, column) for col_edges, column in zip(edges, rows.T)]
    )
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    log_odds, trees = np.full(len(labels), prior), []
    rng = np.random.default_rng(0)
    subset_size = math.ceil(params.feature_share * len(features))
    for _ in range(params.trees):
        feature_subset = np.sort(rng.permutation(len(features))[:subset_size])
        prob = (1 + np.tanh(log_odds / 2)) / 2
        tree = _grow_tree(
            bins[feature_subset],
            edges[feature_subset],
            prob - labels,
            prob - prob**2,
            params,
        )
        trees.append(replace(tree, features=feature_subset[tree.features]))
        log_odds += trees[-1].score(rows)
    return BoostedTrees(tuple(features), prior, tuple(trees))
