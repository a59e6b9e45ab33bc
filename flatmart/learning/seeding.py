"""Centroid initialisation for k-means, using a weighted grid to approximate the points.

Spark ML ignores weights during initialisation, so on such a grid it wastes whole clusters on a few
data entry errors. Instead, several tasks each run a weighted k-means++ trial (Arthur and
Vassilvitskii, SODA 2007), and the lowest-cost result is kept.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.functions.numeric import clamp
from flatmart.operators.tasks import ship_module_to_executors

ship_module_to_executors(__name__)

# Cells widen away from the mean, and out-of-range points are clamped to the outermost cells. With
# three axes the grid therefore has at most 65^3 cells, regardless of the number of points.
CELLS_PER_DEVIATION, RIM_CELL = 8, 32
TRIALS, STEPS_PER_TRIAL = 16, 100


def initialise_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Return up to `k` centroids for `points`, whose columns are standardised coordinates."""

    def run_trial(key: tuple[int], cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(axes)
        positions = cells[axes].to_numpy()
        weights = cells.weight.to_numpy()
        centroids = _sample_kmeans_plus_plus(
            positions, weights, k, np.random.default_rng(key[0])
        )
        centroids = _run_weighted_kmeans(positions, weights, centroids)
        cost = weights @ _squared_distances(positions, centroids).min(axis=0)
        return pd.DataFrame({"cost": [cost], "centres": [centroids.tolist()]})

    axes = points.columns
    cell_indices = [
        clamp(F.floor(F.asinh(axis) * CELLS_PER_DEVIATION), RIM_CELL) for axis in axes
    ]
    grid = points.groupBy(F.array(*cell_indices).alias("cell")).agg(
        F.count("*").alias("weight"), *[F.avg(axis).alias(axis) for axis in axes]
    )
    trials = (
        grid.select(
            "weight", *axes, F.explode(F.lit(list(range(TRIALS)))).alias("trial")
        )
        .repartitionById(TRIALS, "trial")
        .groupBy("trial")
        .applyInPandas(run_trial, "cost double, centres array<array<double>>")
    )
    return trials.orderBy("cost").first().centres


def _squared_distances(positions: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centroid and one column per position."""
    return sum(
        (axis - coords[:, None]) ** 2 for axis, coords in zip(positions.T, centroids.T)
    )


def _sample_kmeans_plus_plus(
    positions: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centroids in proportion to weight times squared distance to the nearest chosen one."""
    chosen, sampling_weights = [], weights
    while len(chosen) < k and sampling_weights.any():
        chosen.append(
            rng.choice(len(positions), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            positions, positions[chosen]
        ).min(axis=0)
    return positions[chosen]


def _run_weighted_kmeans(
    positions: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Run weighted Lloyd iterations until convergence, up to `STEPS_PER_TRIAL` times."""
    for _ in range(STEPS_PER_TRIAL):
        labels = _squared_distances(positions, centroids).argmin(axis=0)
        weight_sums = np.bincount(labels, weights)
        coord_sums = np.column_stack(
            [np.bincount(labels, weights * axis) for axis in positions.T]
        )
        previous = centroids
        centroids = coord_sums[weight_sums > 0] / weight_sums[weight_sums > 0, None]
        if np.array_equal(previous, centroids):
            break
    return centroids
