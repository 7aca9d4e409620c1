"""Cluster games by list price and discount."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    lit,
    log,
    stddev_pop,
    struct,
)

from pricetrail.functions.prices import discount, has_discount
from pricetrail.models.linear import clamp
from pricetrail.sources.workspace import materialize_with_metrics

# Games are binned on a grid of 16 cells per standard deviation, with values beyond six deviations in the
# edge cells. This limits clustering to 193 x 193 weighted points, regardless of the number of games.
_CELLS_PER_DEVIATION = 16
_GRID_DEVIATIONS = 6

_RESTARTS = 16
_MAX_STEPS = 100
# A standard deviation below this is floating-point noise from averaging equal values.
_MIN_STDDEV = 1e-12


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _k_means(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialization and return the cost and centroids."""
    rng = np.random.default_rng(seed)
    centroids = np.empty((0, points.shape[1]))
    sampling_weights = weights
    while len(centroids) < k and sampling_weights.sum() > 0:
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * _squared_distances(points, centroids).min(axis=1)
    labels = None
    for _ in range(_MAX_STEPS):
        previous_labels = labels
        labels = _squared_distances(points, centroids).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        for cluster in np.unique(labels):
            centroids[cluster] = np.average(
                points[labels == cluster], axis=0, weights=weights[labels == cluster]
            )
    return weights @ _squared_distances(points, centroids).min(axis=1), centroids


def _fit_centres(games: DataFrame, features: list[Column], k: int) -> list[list[float]]:
    bins = [
        floor(
            clamp(feature, -_GRID_DEVIATIONS, _GRID_DEVIATIONS) * _CELLS_PER_DEVIATION
        )
        for feature in features
    ]
    grid = np.array(
        sorted(games.groupBy(*bins).agg(*map(avg, features), count("*")).collect()),
        dtype=float,
    )
    points = grid[:, len(features) : -1]
    weights = grid[:, -1]
    _, centroids = min(
        (_k_means(points, weights, k, seed) for seed in range(_RESTARTS)),
        key=lambda run: run[0],
    )
    return sorted(centroids.tolist())


def pricing_segments(prices: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each discounted game's mean log list price, mean discount and k-means ``segment`` (0 is the cheapest)."""
    features = {"mean_log_price": log("original_price"), "mean_discount": discount()}
    games, metrics = materialize_with_metrics(
        prices.filter(has_discount() & col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(*[avg(value).alias(name) for name, value in features.items()]),
        **{name: array(avg(name), stddev_pop(name)) for name in features},
    )
    if not metrics.row_count:
        return games.withColumn("segment", lit(0))

    def standardize(name: str) -> Column:
        mean, stddev = metrics[name]
        return (col(name) - mean) * (1 / stddev if stddev > _MIN_STDDEV else 0.0)

    z_scores = [standardize(name) for name in features]
    distances = [
        struct(
            sum((z - c) ** 2 for z, c in zip(z_scores, centroid, strict=True)),
            lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(_fit_centres(games, z_scores, num_segments))
    ]
    return games.withColumn("segment", array_min(array(*distances))["segment"])
