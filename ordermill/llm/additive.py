"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker 2012, 2013).

The log-odds are a sum of lookup tables: one per feature and one per selected feature pair. The tables are
trained by cyclic gradient boosting, which fits a shallow tree to each term's bins in round-robin order.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from ordermill.llm.training import sigmoid

_FEATURE_BINS, _PAIR_BINS = 128, 16
_LEARNING_RATE = 0.05
# L2 regularisation added to each leaf's Hessian sum, in units of samples. Shrinks leaves with few samples.
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two binned features. ``edges`` holds each feature's bin edges."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, values: np.ndarray, features: tuple[int, ...], num_bins: int
    ) -> Term:
        """Create a zero-initialised term with quantile bins."""
        quantiles = np.arange(1, num_bins) / num_bins
        edges = tuple(
            np.unique(np.quantile(values[:, feature], quantiles))
            for feature in features
        )
        return cls(
            features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges])
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the flat table index for each row of feature values."""
        bins = [
            np.searchsorted(edges, values[:, col])
            for col, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus a sum of terms."""

    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        rounds: int,
        pairs: int,
    ) -> AdditiveModel:
        """Fit the main effects, then the ``pairs`` interactions that best explain the residuals."""
        if not len(labels):
            return cls(0.0, [])
        booster = _Booster(values, labels, weights / weights.mean())
        features = range(values.shape[1])
        main_effects = [
            Term.blank(values, (feature,), _FEATURE_BINS) for feature in features
        ]
        booster.boost(main_effects, rounds)
        candidates = (
            Term.blank(values, pair, _PAIR_BINS) for pair in combinations(features, 2)
        )
        interactions = sorted(candidates, key=booster.promise, reverse=True)[:pairs]
        booster.boost(interactions, rounds)
        return cls(booster.intercept, main_effects + interactions)

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log-odds of each row."""
        return (
            np.array([term.table.take(term.cells(values)) for term in self.terms])
            .reshape(-1, len(values))
            .T
        )

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(self.intercept + self.contributions(values).sum(axis=1))


class _Booster:
    """Gradient boosting state: the training samples and their current log-odds."""

    def __init__(self, values: np.ndarray, labels: np.ndarray, weights: np.ndarray):
        self._values = values
        self._labels = labels
        self._weights = weights
        self.intercept = float(
            np.log((weights[labels].sum() + 1) / (weights[~labels].sum() + 1))
        )
        self._margins = np.full(len(labels), self.intercept)

    def boost(self, terms: list[Term], rounds: int) -> None:
        """Update each term in place once per round, adding its best tree scaled by the learning rate."""
        cells_by_term = [term.cells(self._values) for term in terms]
        for _ in range(rounds):
            for term, cells in zip(terms, cells_by_term, strict=True):
                update = (
                    _LEARNING_RATE * _fit_best_tree(self._histogram(term, cells))[1]
                )
                term.table[...] += update
                self._margins += update.take(cells)

    def promise(self, term: Term) -> float:
        """Return the gain (loss reduction) from fitting one tree to the term's bins."""
        return _fit_best_tree(self._histogram(term, term.cells(self._values)))[0]

    def _histogram(self, term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the weighted negative gradients and Hessians of the logistic loss per cell."""
        predicted = sigmoid(self._margins)
        derivatives = (self._labels - predicted, predicted * (1 - predicted))
        sums = [
            np.bincount(cells, self._weights * derivative, term.table.size)
            for derivative in derivatives
        ]
        return np.reshape(sums, (2, *term.table.shape))


def _fit_best_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a depth-2 tree and return its gain and cell values. For a pair, each level splits a different feature."""
    if histogram.ndim == 3:
        (gain, table), (other_gain, other_table) = _fit_pair_tree(
            histogram
        ), _fit_pair_tree(histogram.swapaxes(1, 2))
        return (gain, table) if gain >= other_gain else (other_gain, other_table.T)
    nodes = np.split(histogram, [_compute_split_gains(histogram).argmax()], axis=1)
    return sum(_compute_split_gains(node).max() for node in nodes), np.concatenate(
        [_fit_stump(node) for node in nodes]
    )


def _fit_pair_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits the table by row, then splits each child by column."""
    upper = _prefix_sums(histogram, axis=1)
    lower = upper[:, -1:] - upper
    gains = _compute_split_gains(upper).max(axis=-1) + _compute_split_gains(lower).max(
        axis=-1
    )
    split = gains.argmax()
    is_upper = np.arange(histogram.shape[1])[:, None] < split
    return gains[split], np.where(
        is_upper, _fit_stump(upper[:, split]), _fit_stump(lower[:, split])
    )


def _fit_stump(histogram: np.ndarray) -> np.ndarray:
    """Find the best single split and return each bin's leaf value (a Newton step)."""
    leaves = np.split(histogram, [_compute_split_gains(histogram).argmax()], axis=1)
    return np.concatenate(
        [
            np.full(len(grad), grad.sum() / (hess.sum() + _LEAF_PENALTY))
            for grad, hess in leaves
        ]
    )


def _compute_split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain of splitting the last axis at each bin boundary, including both ends."""
    left = _prefix_sums(histogram, axis=-1)
    return sum(
        grad**2 / (hess + _LEAF_PENALTY) for grad, hess in (left, left[..., -1:] - left)
    )


def _prefix_sums(histogram: np.ndarray, axis: int) -> np.ndarray:
    return np.cumulative_sum(histogram, axis=axis, include_initial=True)
