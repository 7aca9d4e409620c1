"""A generalized additive model with pairwise interactions (GA2M; Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of table lookups, with one table per binned feature and one per selected feature pair. Boosting
cycles through the tables, fits a shallow tree to a histogram of the residuals, and adds the tree to the table.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. A low learning rate over many cycles makes the fit insensitive to feature order."""

    bins: int = 128
    cycles: int = 60
    leaves: int = 3
    pairs: int = 8
    pair_bins: int = 16
    pair_cycles: int = 40
    learning_rate: float = 0.1
    # L2 regularization added to each leaf's Hessian, which shrinks leaves with little supporting data.
    damping: float = 1.0


class Term(NamedTuple):
    """A lookup table with one axis per feature, and the bin edges for each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. Its lookup tables take a few kilobytes, regardless of the training set size."""

    intercept: float
    terms: Sequence[Term]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        contributions = (term.table.take(term.cells(samples)) for term in self.terms)
        return _sigmoid(sum(contributions, np.full(len(samples), self.intercept)))

    def to_json(self) -> str:
        return json.dumps(
            {"intercept": self.intercept, "terms": self.terms},
            default=np.ndarray.tolist,
        )

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        payload = json.loads(text)
        terms = [
            Term(tuple(features), tuple(map(np.array, edges)), np.array(table))
            for features, edges, table in payload["terms"]
        ]
        return cls(payload["intercept"], terms)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute half quantile and half equal-width edges. The latter allow splits in gaps between classes."""
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    return np.unique(
        [np.quantile(values, fractions), values.min() + fractions * np.ptp(values)]
    )


def _empty_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _histogram(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Sum the log-loss residuals and Hessians per table cell, and stack the two along the last axis."""
    sums = [
        np.bincount(cell_indices, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _gain(sums: np.ndarray, l2_reg: float) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + l2_reg)


def _split_gains(histogram: np.ndarray, l2_reg: float) -> np.ndarray:
    """Compute the combined gain of both leaves for each candidate split on the histogram's last feature."""
    left_sums = histogram.cumsum(axis=-2)
    return (
        _gain(left_sums, l2_reg) + _gain(left_sums[..., -1:, :] - left_sums, l2_reg)
    )[..., :-1]


def _find_best_split(gains: np.ndarray) -> int:
    """Return the highest-gain split. Splits between empty bins tie, so pick the middle one to maximize the margin."""
    best_indices = np.flatnonzero(gains == gains.max())
    return best_indices[len(best_indices) // 2] + 1


def _newton_steps(
    histogram: np.ndarray, splits: Sequence[int], l2_reg: float
) -> np.ndarray:
    """Return the Newton step of each bin's leaf."""
    leaf_sums = np.add.reduceat(histogram, [0, *splits])
    return np.repeat(
        leaf_sums[:, 0] / (leaf_sums[:, 1] + l2_reg),
        np.diff([0, *splits, len(histogram)]),
    )


def _fit_single_feature_tree(
    histogram: np.ndarray, settings: BoostingConfig
) -> np.ndarray:
    """Fit a tree on one feature using best-first splitting."""
    splits, l2_reg = [], settings.damping
    for _ in range(min(settings.leaves, len(histogram)) - 1):
        gains = np.full(len(histogram) - 1, -np.inf)
        for start, stop in pairwise([0, *splits, len(histogram)]):
            leaf = histogram[start:stop]
            gains[start : stop - 1] = _split_gains(leaf, l2_reg) - _gain(
                leaf.sum(axis=0), l2_reg
            )
        splits = sorted([*splits, _find_best_split(gains)])
    return _newton_steps(histogram, splits, l2_reg)


def _fit_interaction_tree(
    histogram: np.ndarray, settings: BoostingConfig
) -> np.ndarray:
    """Fit the best depth-two tree that splits the root on one feature and both children on the other."""
    trees, l2_reg = [], settings.damping
    for axis in (0, 1):
        transposed = histogram.swapaxes(0, axis)
        left_sums = transposed.cumsum(axis=0)
        gains = sum(
            _split_gains(child, l2_reg).max(axis=1)
            for child in (left_sums[:-1], left_sums[-1] - left_sums[:-1])
        )
        split = _find_best_split(gains)
        children = (left_sums[split - 1], left_sums[-1] - left_sums[split - 1])
        steps = [
            _newton_steps(
                child, [_find_best_split(_split_gains(child, l2_reg))], l2_reg
            )
            for child in children
        ]
        trees.append(
            (
                gains.max(),
                np.repeat(steps, [split, len(transposed) - split], axis=0).swapaxes(
                    0, axis
                ),
            )
        )
    return max(trees, key=lambda tree: tree[0])[1]


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    settings: BoostingConfig,
) -> None:
    """Run cyclic boosting on either main effects or interactions, updating their tables and ``log_odds`` in place."""
    has_interactions = any(term.table.ndim == 2 for term in terms)
    fit_tree, num_cycles = (
        (_fit_interaction_tree, settings.pair_cycles)
        if has_interactions
        else (_fit_single_feature_tree, settings.cycles)
    )
    for term, cell_indices in [
        (term, term.cells(samples)) for term in terms
    ] * num_cycles:
        step = settings.learning_rate * fit_tree(
            _histogram(term, cell_indices, labels, _sigmoid(log_odds)), settings
        )
        term.table[:] += step
        log_odds += step.take(cell_indices)


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, settings: BoostingConfig | None = None
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions whose trees best explain the residuals.

    ``labels`` must be 0 or 1. With no samples, the model always predicts 0.5.
    """
    settings, intercept = settings or BoostingConfig(), float(
        np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    )
    if not len(labels):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    features = range(samples.shape[1])
    main_edges, interaction_edges = (
        [_compute_bin_edges(column, num_bins) for column in samples.T]
        for num_bins in (settings.bins, settings.pair_bins)
    )
    main_effects = [_empty_term((feature,), main_edges) for feature in features]
    _boost(main_effects, samples, labels, log_odds, settings)
    probs = _sigmoid(log_odds)

    def score_interaction(term: Term) -> float:
        histogram = _histogram(term, term.cells(samples), labels, probs)
        return (_fit_interaction_tree(histogram, settings) * histogram[..., 0]).sum()

    candidates = (
        _empty_term(pair, interaction_edges) for pair in combinations(features, 2)
    )
    interactions = sorted(candidates, key=score_interaction, reverse=True)[
        : settings.pairs
    ]
    _boost(interactions, samples, labels, log_odds, settings)
    return AdditiveModel(intercept, main_effects + interactions)
