"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013), for binary classification.

The log-odds are a sum of lookup tables: one per feature, indexed by the feature's bin, and one per selected
feature pair. Cyclic boosting updates each table in turn with a shallow tree fitted on that table's features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 64
PAIRS = 8
CYCLES = 60
LEARNING_RATE = 0.1
TREE_DEPTH = 2

# L2 regularisation added to each leaf's Hessian sum. Shrinks values towards 0, so pure and tiny leaves stay moderate.
RIDGE = 1.0

# Minimum split gain per added leaf. A split on pure noise has an average gain of 1.
MIN_GAIN = 8.0

# The feature indices of a lookup table: one for a main effect, two for an interaction.
Term = tuple[int, ...]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_features(
    edges: Sequence[np.ndarray], features: np.ndarray
) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T)
    ]


def _cells(bins: list[np.ndarray], term: Term) -> np.ndarray:
    return np.ravel_multi_index(
        [bins[feature] for feature in term], (BINS,) * len(term)
    )


@dataclass(frozen=True)
class AdditiveModel:
    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]
    training_rows: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        bins = _bin_features(self.edges, features)
        return _sigmoid(
            self.intercept
            + sum(table.take(_cells(bins, term)) for term, table in self.tables.items())
        )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile edges, which cover dense regions, with equal-width edges, which separate rare kinds of text."""
    if not values.size:
        return values
    fractions = np.linspace(0, 1, BINS // 2 + 1)[1:-1]
    return np.unique(
        [*np.quantile(values, fractions), *(values.min() + fractions * np.ptp(values))]
    )


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    """Return the Newton step for a leaf with residual sum `sums[0]` and Hessian sum `sums[1]`."""
    return sums[0] / (sums[1] + RIDGE)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_feature_tree(sums: np.ndarray, depth: int = TREE_DEPTH) -> np.ndarray:
    """Fit a greedy tree on one feature and return its value for each bin."""
    total = sums.sum(axis=1, keepdims=True)
    left = sums.cumsum(axis=1)
    gains = _leaf_gain(left) + _leaf_gain(total - left) - _leaf_gain(total)
    if depth == 0 or gains.max() < MIN_GAIN:
        return np.repeat(_leaf_value(total), sums.shape[1])
    return np.concatenate(
        [
            _fit_feature_tree(side, depth - 1)
            for side in np.split(sums, [gains.argmax() + 1], axis=1)
        ]
    )


def _fit_pair_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features, and return its gain and per-cell values."""
    cumulative = sums.cumsum(axis=1).cumsum(axis=2)
    first = cumulative[:, :, -1:]
    second = cumulative[:, -1:, :]
    total = cumulative[:, -1:, -1:]
    quadrants = np.stack(
        [
            cumulative,
            first - cumulative,
            second - cumulative,
            total - first - second + cumulative,
        ],
        axis=1,
    )
    gains = _leaf_gain(quadrants).sum(axis=0) - _leaf_gain(total)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    quadrant = 2 * (np.arange(BINS)[:, None] > row) + (np.arange(BINS) > column)
    return gains.max(), _leaf_value(quadrants[:, :, row, column])[quadrant] * (
        gains.max() >= 3 * MIN_GAIN
    )


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, pairs: int = PAIRS, cycles: int = CYCLES
) -> AdditiveModel:
    """Fit the main effects, then the `pairs` interactions that best explain the residuals.

    Soft labels between 0 and 1 are supported. With no training rows, the model predicts 0.5.
    """
    edges = [_bin_edges(values) for values in features.T]
    bins = _bin_features(edges, features)
    intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    log_odds = np.full(len(labels), intercept)
    tables = {}

    def build_histogram(cells: np.ndarray, term: Term) -> np.ndarray:
        probs = _sigmoid(log_odds)
        sums = [
            np.bincount(cells, weights, BINS ** len(term))
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *(BINS for _ in term)))

    def boost(terms: Sequence[Term]) -> None:
        cells = {term: _cells(bins, term) for term in terms}
        for _ in range(cycles):
            for term in terms:
                sums = build_histogram(cells[term], term)
                step = LEARNING_RATE * (
                    _fit_feature_tree(sums)
                    if len(term) == 1
                    else _fit_pair_tree(sums)[1]
                )
                tables[term] = tables.get(term, 0) + step
                np.add(log_odds, step.take(cells[term]), out=log_odds)

    boost([(feature,) for feature in range(len(edges))])
    gains = {
        pair: _fit_pair_tree(build_histogram(_cells(bins, pair), pair))[0]
        for pair in combinations(range(len(edges)), 2)
    }
    boost(sorted(gains, key=gains.get, reverse=True)[:pairs])
    return AdditiveModel(edges, intercept, tables, len(labels))
