"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables: one per feature, indexed by its bin, and one for each of a
few feature pairs. Cyclic boosting adds a shallow tree to each table in turn, with a small learning
rate, so that the effect is shared among correlated features regardless of their order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularization added to each leaf's Hessian to shrink updates for leaves with little data.
_RIDGE = 2.0


@dataclass(frozen=True)
class BoostingParams:
    bins: int = 64
    cycles: int = 60
    pairs: int = 8
    pair_bins: int = 16
    pair_cycles: int = 20
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two binned features. Bins include their upper edge."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            e.searchsorted(rows[:, f])
            for f, e in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def totals(self, cell_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(cell_indices, values, self.table.size).reshape(
            self.table.shape
        )


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: Sequence[Term]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _logistic(log_odds)


def fit(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to 0/1 labels. If either class is absent, fit only a smoothed intercept."""
    positives = labels.sum()
    intercept = float(np.log((positives + 1) / (len(labels) - positives + 1)))
    if positives in (0, len(labels)):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)

    def compute_derivatives() -> tuple[np.ndarray, np.ndarray]:
        probabilities = _logistic(log_odds)
        return labels - probabilities, probabilities * (1 - probabilities)

    def boost(terms: list[Term], fit_tree: Callable, cycles: int) -> None:
        indices_by_term = [term.cells(rows) for term in terms]
        for term, cell_indices in (
            list(zip(terms, indices_by_term, strict=True)) * cycles
        ):
            step = params.learning_rate * fit_tree(
                *(term.totals(cell_indices, d) for d in compute_derivatives())
            )
            term.table[...] += step
            log_odds[...] += step.take(cell_indices)

    main_effects = _init_terms(rows, 1, params.bins)
    boost(main_effects, _fit_univariate_tree, params.cycles)
    residual_derivatives = compute_derivatives()

    def estimate_gain(term: Term) -> float:
        cell_indices = term.cells(rows)
        gradient, curvature = (
            term.totals(cell_indices, values) for values in residual_derivatives
        )
        return (gradient * _fit_interaction_tree(gradient, curvature)).sum()

    interactions = sorted(
        _init_terms(rows, 2, params.pair_bins), key=estimate_gain, reverse=True
    )
    interactions = interactions[: params.pairs]
    boost(interactions, _fit_interaction_tree, params.pair_cycles)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _init_terms(rows: np.ndarray, arity: int, max_bins: int) -> list[Term]:
    edges = {
        f: e
        for f, column in enumerate(rows.T)
        if len(e := _compute_bin_edges(column, max_bins))
    }
    return [
        Term(
            subset,
            tuple(edges[f] for f in subset),
            np.zeros([len(edges[f]) + 1 for f in subset]),
        )
        for subset in combinations(edges, arity)
    ]


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute bin edges near the quantiles, at midpoints between adjacent distinct values."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    quantiles = np.quantile(values, np.arange(1, max_bins) / max_bins, method="lower")
    return np.unique(midpoints.take(distinct.searchsorted(quantiles), mode="clip"))


def _score_splits(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Score every candidate split between adjacent bins along the last axis."""
    g = gradient.cumsum(axis=-1)
    h = curvature.cumsum(axis=-1)
    scores = g**2 / (h + _RIDGE) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + _RIDGE)
    return scores[..., :-1]


def _compute_newton_steps(
    gradient: np.ndarray, curvature: np.ndarray, leaves: list
) -> np.ndarray:
    """Return a table in which each cell holds the Newton step of its leaf."""
    table = np.zeros(gradient.shape)
    for leaf in leaves:
        table[leaf] = gradient[leaf].sum() / (curvature[leaf].sum() + _RIDGE)
    return table


def _fit_univariate_tree(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Greedily fit a depth-two tree on one feature."""

    def split_leaf(leaf: slice) -> list[slice]:
        if leaf.stop - leaf.start < 2:
            return [leaf]
        split = leaf.start + 1 + _score_splits(gradient[leaf], curvature[leaf]).argmax()
        return [slice(leaf.start, split), slice(split, leaf.stop)]

    leaves = [
        leaf
        for child in split_leaf(slice(0, len(gradient)))
        for leaf in split_leaf(child)
    ]
    return _compute_newton_steps(gradient, curvature, leaves)


def _fit_interaction_tree(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits on one of two features, then splits each side on the other."""

    def fit_rows_first(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        g_above = g.cumsum(axis=0)[:-1]
        h_above = h.cumsum(axis=0)[:-1]
        above = _score_splits(g_above, h_above)
        below = _score_splits(g.sum(axis=0) - g_above, h.sum(axis=0) - h_above)
        row = (above.max(axis=1) + below.max(axis=1)).argmax()
        leaves = []
        for side, scores in (
            (slice(row + 1), above[row]),
            (slice(row + 1, None), below[row]),
        ):
            split = scores.argmax() + 1
            leaves += [(side, slice(split)), (side, slice(split, None))]
        return _compute_newton_steps(g, h, leaves)

    trees = (
        fit_rows_first(gradient, curvature),
        fit_rows_first(gradient.T, curvature.T).T,
    )
    return max(trees, key=lambda tree: (gradient * tree).sum())


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(-500, 500)))
