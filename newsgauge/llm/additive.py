"""A generalised additive classifier with pairwise interactions (Lou et al., 2012 and 2013).

The log odds are a sum of table lookups: one table per feature and a few for feature pairs. Tables
are fitted by cyclic gradient boosting, each step adding a shallow tree over one table's bins.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularisation added to each leaf's Hessian sum, which shrinks leaves with few samples.
_RIDGE = 1.0


@dataclass(frozen=True)
class Boosting:
    n_bins: int = 64
    n_rounds: int = 150
    n_pairs: int = 6
    n_pair_bins: int = 16
    n_pair_rounds: int = 50
    learning_rate: float = 0.03


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: Sequence[int], edges: Sequence[np.ndarray]) -> "Term":
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            tuple(features),
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of feature values."""
        bins = [
            np.searchsorted(bin_edges, values[:, idx])
            for idx, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: Sequence[Term]

    @classmethod
    def fit(
        cls, values: np.ndarray, labels: np.ndarray, config: Boosting = Boosting()
    ) -> "AdditiveModel":
        """Fit the model to a feature matrix and 0/1 labels.

        Main effects are fitted first, then the pairs that best explain the residuals. With one class
        or no rows, the model has only an intercept: the log odds of the smoothed positive rate.
        """
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if len(np.unique(labels)) < 2:
            return cls(intercept, [])
        logits = np.full(len(labels), intercept)
        features = range(values.shape[1])

        edges = [_compute_bin_edges(column, config.n_bins) for column in values.T]
        main_effects = [Term.blank([feature], edges) for feature in features]
        _boost(
            main_effects,
            _fit_three_leaf_tree,
            values,
            labels,
            logits,
            config.n_rounds,
            config.learning_rate,
        )

        def score_interaction(pair: Term) -> float:
            histogram = _build_histogram(pair, pair.cells(values), labels, logits)
            return float((_fit_four_leaf_tree(histogram) * histogram[0]).sum())

        edges = [_compute_bin_edges(column, config.n_pair_bins) for column in values.T]
        candidates = [Term.blank(pair, edges) for pair in combinations(features, 2)]
        interactions = sorted(candidates, key=score_interaction, reverse=True)[
            : config.n_pairs
        ]
        _boost(
            interactions,
            _fit_four_leaf_tree,
            values,
            labels,
            logits,
            config.n_pair_rounds,
            config.learning_rate,
        )
        return cls(intercept, main_effects + interactions)

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        logits = np.full(len(values), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(values))
        return _sigmoid(logits)


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each at the midpoint of two adjacent observed values."""
    distinct = np.unique(column)
    quantiles = np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
    lower_indices = np.unique(
        np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    terms: Sequence[Term],
    fit_tree: Callable[[np.ndarray], np.ndarray],
    values: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    n_rounds: int,
    learning_rate: float,
) -> None:
    """Cycle through the terms, adding each tree to its term's table and to ``logits`` in place."""
    cells_per_term = [term.cells(values) for term in terms]
    for _ in range(n_rounds):
        for term, cells in zip(terms, cells_per_term):
            step = learning_rate * fit_tree(
                _build_histogram(term, cells, labels, logits)
            )
            term.table[...] += step
            logits += step.take(cells)


def _build_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    """Sum the log likelihood's gradient (index 0) and negative Hessian (index 1) for each cell."""
    probs = _sigmoid(logits)
    derivatives = labels - probs, probs * (1 - probs)
    sums = [
        np.bincount(cells, derivative, term.table.size) for derivative in derivatives
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _fit_three_leaf_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a tree with two greedy splits and return the leaf value for each bin."""
    root_split, _ = _find_best_split(sums)
    (left, left_gain), (right, right_gain) = _find_best_split(
        sums[:, :root_split]
    ), _find_best_split(sums[:, root_split:])
    return _leaf_values(
        sums,
        (
            [left, root_split]
            if left_gain >= right_gain
            else [root_split, root_split + right]
        ),
    )


def _fit_four_leaf_tree(sums: np.ndarray) -> np.ndarray:
    """Return per-cell leaf values of the best tree that splits on one feature, then each half on the other."""

    def fit_rows_first(histogram: np.ndarray) -> np.ndarray:
        upper = np.cumsum(histogram, axis=1)
        lower = upper[:, -1:] - upper
        row = int(
            np.argmax(
                _score_splits(upper).max(axis=1) + _score_splits(lower).max(axis=1)
            )
        )
        halves = [
            _leaf_values(half[:, row], [_find_best_split(half[:, row])[0]])
            for half in (upper, lower)
        ]
        return np.repeat(halves, [row + 1, histogram.shape[1] - row - 1], axis=0)

    trees = fit_rows_first(sums), fit_rows_first(sums.swapaxes(1, 2)).T
    return max(trees, key=lambda tree: (tree * sums[0]).sum())


def _score_splits(sums: np.ndarray) -> np.ndarray:
    """Score a split after each bin of the last axis. The last entry is the score without a split."""
    left = np.cumsum(sums, axis=-1)
    right = left[..., -1:] - left
    return left[0] ** 2 / (left[1] + _RIDGE) + right[0] ** 2 / (right[1] + _RIDGE)


def _find_best_split(sums: np.ndarray) -> tuple[int, float]:
    """Return the number of bins to the left of the best split, and its gain over not splitting."""
    if not sums.size:
        return 0, 0.0
    split_scores = _score_splits(sums)
    return int(np.argmax(split_scores)) + 1, float(
        split_scores.max() - split_scores[-1]
    )


def _leaf_values(sums: np.ndarray, splits: list[int]) -> np.ndarray:
    leaves = np.split(sums, splits, axis=1)
    newton_steps = [
        gradient.sum() / (hessian.sum() + _RIDGE) for gradient, hessian in leaves
    ]
    return np.repeat(newton_steps, [leaf.shape[1] for leaf in leaves])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
