"""Gradient-boosted trees for binary classification with monotonic constraints, stored as arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble with all nodes stored in parallel arrays.

    A row goes `left` if its `feature` is at most the `threshold`, else `right`. Leaves point to
    themselves, so all rows can traverse all trees in `depth` vectorised steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of `features` by summing its leaf values."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.value[nodes].sum(axis=1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of `features`."""
        return _sigmoid(self.log_odds(features))


@dataclass(frozen=True)
class BoostingTrainer:
    """Newton boosting with logistic loss and histogram-based split finding over `bins` bins."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.3
    bins: int = 128
    l2: float = 1.0
    min_gain: float = 1e-3

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        monotone_constraints: Sequence[int],
    ) -> TreeEnsemble:
        """Fit an ensemble with per-feature monotonic constraints.

        A constraint of 1 means non-decreasing, -1 non-increasing and 0 unconstrained.
        With no training rows, the model always predicts a probability of 0.5.
        """
        builder = _TreeBuilder(self, features, np.asarray(monotone_constraints))
        roots = []
        for _ in range(self.trees):
            predictions = _sigmoid(builder.log_odds)
            gradients = weights * (predictions - labels)
            hessians = weights * predictions * (1 - predictions)
            roots.append(
                builder.grow(np.arange(len(features)), np.stack([gradients, hessians]))
            )
        return TreeEnsemble(
            *map(np.array, zip(*builder.nodes)), np.array(roots), self.depth
        )


class _TreeBuilder:
    """Appends trees to a shared node list and updates the training predictions."""

    def __init__(
        self, settings: BoostingTrainer, features: np.ndarray, constraints: np.ndarray
    ):
        self._settings = settings
        self._features = features
        self._directions = constraints
        self._bins = np.column_stack(
            [_bin_by_quantile(values, settings.bins) for values in features.T]
        )
        self.nodes: list[tuple] = []
        self.log_odds = np.zeros(len(features))

    def grow(
        self,
        rows: np.ndarray,
        derivatives: np.ndarray,
        depth: int = 0,
        bounds: tuple[float, float] = (-np.inf, np.inf),
    ) -> int:
        """Grow a subtree for `rows` with leaf values within `bounds`, and return its root index."""
        totals = derivatives[:, rows].sum(axis=1)
        value, loss = self._best_leaf(totals, bounds)
        if depth < self._settings.depth:
            left_totals = self._histograms(rows, derivatives).cumsum(axis=2)
            left_values, left_loss = self._best_leaf(left_totals, bounds)
            right_values, right_loss = self._best_leaf(
                totals[:, None, None] - left_totals, bounds
            )
            is_monotonic = self._directions[:, None] * (right_values - left_values) >= 0
            gains = np.where(is_monotonic, loss - left_loss - right_loss, 0)
            feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            left_mask = self._bins[rows, feature] <= split_bin
            if gains[
                feature, split_bin
            ] > self._settings.min_gain and 0 < left_mask.sum() < len(rows):
                # Bound both children at the midpoint so their descendants also stay monotonic.
                midpoint = (
                    left_values[feature, split_bin] + right_values[feature, split_bin]
                ) / 2
                ascending_bounds = [(bounds[0], midpoint), (midpoint, bounds[1])]
                child_bounds = (
                    ascending_bounds[::direction]
                    if (direction := self._directions[feature])
                    else [bounds] * 2
                )
                left = self.grow(
                    rows[left_mask], derivatives, depth + 1, child_bounds[0]
                )
                right = self.grow(
                    rows[~left_mask], derivatives, depth + 1, child_bounds[1]
                )
                values = self._features[rows, feature]
                threshold = (values[left_mask].max() + values[~left_mask].min()) / 2
                self.nodes.append((feature, threshold, left, right, 0.0))
                return len(self.nodes) - 1

        leaf_index = len(self.nodes)
        leaf_value = self._settings.learning_rate * value
        self.log_odds[rows] += leaf_value
        self.nodes.append((0, 0.0, leaf_index, leaf_index, leaf_value))
        return leaf_index

    def _histograms(self, rows: np.ndarray, derivatives: np.ndarray) -> np.ndarray:
        """Sum the gradients and Hessians by feature and bin."""
        shape = (len(self._directions), self._settings.bins)
        flat_bins = (self._bins[rows] + shape[1] * np.arange(shape[0])).ravel()
        repeated = np.repeat(derivatives[:, rows], shape[0], axis=1)
        return np.stack(
            [np.bincount(flat_bins, d, np.prod(shape)).reshape(shape) for d in repeated]
        )

    def _best_leaf(self, totals: np.ndarray, bounds: tuple[float, float]) -> tuple:
        """Return the optimal leaf value within `bounds` and its second-order loss."""
        gradient = totals[0]
        hessian = totals[1] + self._settings.l2
        value = np.clip(-gradient / hessian, *bounds)
        return value, gradient * value + hessian * value**2 / 2


def _bin_by_quantile(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the quantile bin of each value. Equal values share a bin."""
    return np.searchsorted(np.sort(values), values) * num_bins // max(len(values), 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
