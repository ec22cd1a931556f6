"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables: one per feature, indexed by its bin, and one for each of a few feature pairs.
The tables are trained by cyclic gradient boosting: each round updates every table once with a shallow tree fitted to
the residuals. A low learning rate and round-robin order keep one feature from absorbing the effects of correlated ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

PRIOR_POSITIVE_RATE = 0.9  # weighted as one labelled row, so that a model with no training data rejects nothing
LEAF_L2_PENALTY = 5.0


@dataclass(frozen=True)
class BoostingParams:
    rounds: int = 60
    learning_rate: float = 0.05
    bins: int = 64
    pairs: int = 6
    pair_rounds: int = 20
    pair_bins: int = 16


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table for a main effect or pairwise interaction, with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, values: np.ndarray, features: tuple[int, ...], max_bins: int
    ) -> Term:
        edges = tuple(_bin_edges(values[:, feature], max_bins) for feature in features)
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)

    def sums(
        self, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
    ) -> np.ndarray:
        """Return per-cell sums of the log-likelihood's gradient and negative Hessian, stacked on the last axis."""
        probs = _sigmoid(log_odds)
        histograms = [
            np.bincount(cells, weights, self.table.size)
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.stack(histograms, axis=-1).reshape(*self.table.shape, 2)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: Sequence[Term]

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> AdditiveModel:
        """Fit main effects, then the strongest interactions, on a matrix of finite features and 0/1 labels."""
        positive_rate = (labels.sum() + PRIOR_POSITIVE_RATE) / (len(labels) + 1)
        intercept = float(np.log(positive_rate / (1 - positive_rate)))
        if len(np.unique(labels)) < 2:
            return cls(intercept, [])
        log_odds = np.full(len(labels), intercept)
        features = range(values.shape[1])
        main_effects = [
            Term.blank(values, (feature,), params.bins) for feature in features
        ]
        _boost(
            main_effects, values, labels, log_odds, params.rounds, params.learning_rate
        )

        def score_interaction(term: Term) -> float:
            histogram = term.sums(term.cells(values), labels, log_odds)
            return (_fit_shallow_tree(histogram) * histogram[..., 0]).sum()

        candidates = (
            Term.blank(values, pair, params.pair_bins)
            for pair in combinations(features, 2)
        )
        interactions = sorted(candidates, key=score_interaction, reverse=True)[
            : params.pairs
        ]
        _boost(
            interactions,
            values,
            labels,
            log_odds,
            params.pair_rounds,
            params.learning_rate,
        )
        return cls(intercept, main_effects + interactions)

    def probability(self, values: np.ndarray) -> np.ndarray:
        contributions = (term.table.ravel()[term.cells(values)] for term in self.terms)
        return _sigmoid(sum(contributions, np.full(len(values), self.intercept)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values: half at quantiles, half evenly spaced to cover data gaps."""
    distinct = np.unique(values)
    fractions = np.linspace(0, 1, max_bins // 2, endpoint=False)
    candidates = np.concatenate(
        [
            np.quantile(values, fractions),
            distinct[0] + fractions * (distinct[-1] - distinct[0]),
        ]
    )
    upper_indices = np.unique(np.searchsorted(distinct, candidates, side="right"))
    upper_indices = upper_indices[upper_indices < len(distinct)]
    return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2


def _boost(
    terms: Sequence[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
    learning_rate: float,
) -> None:
    """Run cyclic boosting, updating the terms' tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(rounds):
        for term, cells in zip(terms, cells_by_term, strict=True):
            step = learning_rate * _fit_shallow_tree(term.sums(cells, labels, log_odds))
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _fit_shallow_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a tree and return each cell's Newton step. Feature pairs are split jointly to capture pure interactions."""
    axes = range(histogram.ndim - 1)
    total = histogram.sum(axis=tuple(axes))
    steps = np.full(histogram.shape[:-1], total[0] / (total[1] + LEAF_L2_PENALTY))
    if depth <= 0 or 1 in steps.shape:
        return steps
    child_sums = [histogram]
    for axis in axes:
        cumulative_sums = [
            np.split(child.cumsum(axis), [-1], axis) for child in child_sums
        ]
        child_sums = [
            side
            for left_sum, axis_total in cumulative_sums
            for side in (left_sum, axis_total - left_sum)
        ]
    gains = sum(
        child[..., 0] ** 2 / (child[..., 1] + LEAF_L2_PENALTY) for child in child_sums
    )
    best_splits = np.unravel_index(gains.argmax(), gains.shape)
    for sides in np.ndindex(*[2] * len(axes)):
        leaf = tuple(
            slice(split + 1, None) if side else slice(split + 1)
            for split, side in zip(best_splits, sides, strict=True)
        )
        steps[leaf] = _fit_shallow_tree(histogram[leaf], depth - len(axes))
    return steps
