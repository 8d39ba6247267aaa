"""Gradient-boosted trees with logistic loss (Friedman, 2001), and score calibration.

Features are small integers, so each value gets its own histogram bin and split finding is exact.
"""

from dataclasses import dataclass

import numpy as np

# Exclusive upper bound on feature values.
NUM_BINS = 32


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class TreeEnsemble:
    """Perfect binary trees, one per row. Node n routes values above its threshold to 2n + 2, others to 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's raw margin: the sum of its leaf values across all trees."""
        tree_ids = np.arange(len(self.leaves))
        num_splits = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.int64)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - num_splits].sum(axis=1)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_reg: float = 1,
) -> TreeEnsemble:
    """Fit trees sequentially, each with one Newton step on the current ensemble's loss."""
    model = TreeEnsemble(
        *np.zeros((2, trees, 2**depth - 1), np.int64), np.zeros((trees, 2**depth))
    )
    margins = np.zeros(len(samples))
    columns = np.ascontiguousarray(samples.T)
    for tree in range(trees):
        predicted = sigmoid(margins)
        derivatives = labels - predicted, predicted * (1 - predicted)
        nodes = np.zeros(len(samples), np.int64)
        for width in 2 ** np.arange(depth):
            bin_ids = nodes * NUM_BINS + columns
            neg_grad, hess = (
                np.stack(
                    [
                        np.bincount(ids, derivative, width * NUM_BINS).reshape(
                            width, -1
                        )
                        for ids in bin_ids
                    ],
                    1,
                )
                for derivative in derivatives
            )
            neg_grad = neg_grad.cumsum(axis=2)
            hess = hess.cumsum(axis=2)
            right_gain = (neg_grad[..., -1:] - neg_grad) ** 2 / (
                hess[..., -1:] - hess + l2_reg
            )
            best_split = (
                (neg_grad**2 / (hess + l2_reg) + right_gain)
                .reshape(width, -1)
                .argmax(axis=1)
            )
            feature, threshold = np.divmod(best_split, NUM_BINS)
            level = slice(width - 1, 2 * width - 1)
            model.features[tree, level], model.thresholds[tree, level] = (
                feature,
                threshold,
            )
            nodes = 2 * nodes + (
                samples[np.arange(len(samples)), feature[nodes]] > threshold[nodes]
            )
        neg_grad, hess = (
            np.bincount(nodes, derivative, 2**depth) for derivative in derivatives
        )
        model.leaves[tree] = learning_rate * neg_grad / (hess + l2_reg)
        margins += model.leaves[tree, nodes]
    return model


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out margins to log odds (Platt, 1999)."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    inputs = np.stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        predicted = sigmoid(coefficients @ inputs)
        hessian = inputs * predicted * (1 - predicted) @ inputs.T + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs @ (targets - predicted))
    return coefficients


def select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold that minimizes held-out cost, where a false positive costs 1.

    Ties go to the threshold closest to the optimum for perfectly calibrated probabilities.
    """
    grid = np.linspace(0.05, 0.95, 19)
    grid = grid[np.argsort(abs(grid - 1 / (1 + false_negative_cost)), kind="stable")]
    predictions = probabilities >= grid[:, None]
    costs = (predictions & ~labels).sum(axis=1) + false_negative_cost * (
        ~predictions & labels
    ).sum(axis=1)
    return float(grid[costs.argmin()])
