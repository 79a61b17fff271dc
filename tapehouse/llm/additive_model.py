"""A generalised additive model with pairwise interactions for binary classification.

Each term is a lookup table over the bins of one or two features. Cyclic boosting adds a shallow
tree to each term in turn. Feature pairs are ranked by the gain from one split per feature on the
main-effect residuals (Lou, Caruana, Gehrke and Hooker, KDD 2013).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    bins: int = 64
    rounds: int = 40
    pairs: int = 6
    pair_bins: int = 16
    pair_rounds: int = 15
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """Log-odds contributions per bin. ``table`` has one axis per feature, binned by the matching ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probability(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def fit(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the model on a matrix of finite feature values and 0/1 labels.

    If either class is missing, return an intercept-only model that predicts the smoothed positive
    rate, which is 0.5 for empty input.
    """
    num_positives = labels.sum()
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    features = range(samples.shape[1])
    main_edges, pair_edges = (
        [_compute_bin_edges(column, num_bins) for column in samples.T]
        for num_bins in (config.bins, config.pair_bins)
    )

    main_effects = [_init_term((feature,), main_edges) for feature in features]
    _boost(main_effects, samples, labels, log_odds, config.rounds, config.learning_rate)

    candidates = [_init_term(pair, pair_edges) for pair in combinations(features, 2)]
    candidates.sort(
        key=lambda term: -_quadrant_gain(
            _gradient_histogram(term, term.cells(samples), labels, log_odds)
        )
    )
    interactions = candidates[: config.pairs]
    _boost(
        interactions,
        samples,
        labels,
        log_odds,
        config.pair_rounds,
        config.learning_rate,
    )
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place bin edges midway between values, at quantiles and in the widest gaps, which often separate classes."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    quantile_indices = np.searchsorted(
        midpoints, np.quantile(values, np.arange(1, num_bins) / num_bins)
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 8]
    return midpoints[
        np.union1d(quantile_indices[quantile_indices < len(midpoints)], gap_indices)
    ]


def _init_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
    )


def _boost(
    terms: Sequence[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
    learning_rate: float,
) -> None:
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place."""
    binned = [(term, term.cells(samples)) for term in terms]
    for term, bin_indices in binned * rounds:
        step = learning_rate * _fit_tree(
            _gradient_histogram(term, bin_indices, labels, log_odds), depth=2
        )
        term.table[...] += step
        log_odds += step.ravel()[bin_indices]


def _gradient_histogram(
    term: Term, bin_indices: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the log-likelihood gradient and negative Hessian per bin, stacked along the first axis."""
    probs = _sigmoid(log_odds)
    sums = [
        np.bincount(bin_indices, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _leaf_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _fit_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy regression tree on a histogram and return the leaf value (Newton step) for each bin."""
    total = histogram.reshape(2, -1).sum(axis=1)
    best_score, best_split = _leaf_score(total), None
    for axis in range(1, histogram.ndim) if depth else ():
        marginal_sums = (
            np.moveaxis(histogram, axis, 1)
            .reshape(2, histogram.shape[axis], -1)
            .sum(axis=2)
        )
        left_sums = marginal_sums.cumsum(axis=1)[:, :-1]
        split_scores = _leaf_score(left_sums) + _leaf_score(total[:, None] - left_sums)
        if split_scores.size and split_scores.max() > best_score:
            best_score = split_scores.max()
            best_split = (axis, split_scores.argmax() + 1)
    if best_split is None:
        return np.full(histogram.shape[1:], total[0] / (total[1] + _L2_PENALTY))
    axis, split_index = best_split
    return np.concatenate(
        [
            _fit_tree(child, depth - 1)
            for child in np.split(histogram, [split_index], axis)
        ],
        axis - 1,
    )


def _quadrant_gain(histogram: np.ndarray) -> float:
    upper_left = histogram.cumsum(axis=1).cumsum(axis=2)
    upper = upper_left[:, :, -1:]
    left = upper_left[:, -1:, :]
    total = upper_left[:, -1:, -1:]
    quadrants = (
        upper_left,
        upper - upper_left,
        left - upper_left,
        total - upper - left + upper_left,
    )
    return float((sum(map(_leaf_score, quadrants)) - _leaf_score(total)).max())
