"""K-means for a few standardised features, with a result that does not depend on file layout.

MLlib's k-means samples its initial centroids per partition and needs a full run for every restart.
This version aggregates the points into a bounded-size grid in one pass, picks the initial centroids
from many restarts on that grid, and refines them with Lloyd's iterations over all points.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record

MAX_GRID_CELLS = 30_000
GRID_RADIUS = 4.0
N_RESTARTS = 12
GRID_ITERATIONS = 40
# Stop iterating when at most this fraction of the points would change cluster.
CONVERGENCE_TOLERANCE = 0.002
# Floating-point sums vary slightly with row order; round the centroids to mask the difference.
CENTRE_DECIMALS = 12


def k_means(
    points: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Add `cluster_no`, from 1 to `k`. No cluster is empty given at least `k` distinct points.

    `points` is read several times, so pass a stored or checkpointed DataFrame.
    """
    cells, weights = _aggregate_to_grid(points, features)
    if not len(cells):
        return points.withColumn("cluster_no", F.lit(1))
    centroids = _init_centres(cells, weights, k, np.random.default_rng(seed))
    prev_centroids = None
    while True:
        assigned = _assign_clusters(points, features, centroids, "cluster_no")
        if prev_centroids is not None:
            assigned = _assign_clusters(
                assigned.drop("_distance"), features, prev_centroids, "_before"
            )
        is_reassigned = (
            F.lit(True)
            if prev_centroids is None
            else F.col("_before") != F.col("cluster_no")
        )
        clusters = sorted(
            assigned.groupBy("cluster_no")
            .agg(
                F.array(*map(F.avg, features)).alias("centre"),
                F.count_if(is_reassigned).alias("n_moved"),
                F.max(record(distance="_distance", point=F.array(*features))).alias(
                    "farthest"
                ),
                (F.min(F.array(*features)) < F.max(F.array(*features))).alias(
                    "divisible"
                ),
            )
            .collect()
        )
        means = [cluster.centre for cluster in clusters]
        farthest_points = [
            cluster.farthest for cluster in clusters if cluster.divisible
        ]
        if len(clusters) < k and farthest_points:
            centroids = np.array([*means, max(farthest_points).point])
            prev_centroids = None
        elif (
            sum(cluster.n_moved for cluster in clusters)
            <= CONVERGENCE_TOLERANCE * weights.sum()
        ):
            return _assign_clusters(
                points, features, prev_centroids, "cluster_no"
            ).drop("_distance")
        else:
            centroids, prev_centroids = np.array(means), centroids


def _assign_clusters(
    points: DataFrame, features: Sequence[str], centroids: np.ndarray, output_col: str
) -> DataFrame:
    """Add the nearest centroid's 1-based index as `output_col`, and its squared `_distance`."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col(feature) - coord) ** 2 for feature, coord in zip(features, centroid)
        )

    distances = F.array(
        *map(squared_distance, centroids.round(CENTRE_DECIMALS).tolist())
    )
    min_distance = F.array_min(distances)
    return points.withColumns(
        {
            output_col: F.array_position(distances, min_distance).cast("int"),
            "_distance": min_distance,
        }
    )


def _aggregate_to_grid(
    points: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and count of the points in each of at most `MAX_GRID_CELLS` cells."""
    n_buckets = int(MAX_GRID_CELLS ** (1 / len(features))) - 2
    if n_buckets < 2:
        raise ValueError(f"{len(features)} features are too many for a grid")
    low = F.lit(-GRID_RADIUS)
    high = F.lit(GRID_RADIUS)
    cell = F.array(
        *[F.width_bucket(feature, low, high, n_buckets) for feature in features]
    )
    rows = sorted(
        points.groupBy(cell)
        .agg(F.array(*map(F.avg, features)).alias("mean"), F.count("*").alias("n"))
        .collect()
    )
    means = np.array([row.mean for row in rows]).round(CENTRE_DECIMALS)
    return means, np.array([row.n for row in rows])


def _init_centres(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the best centroids from `N_RESTARTS` runs of weighted k-means++ on the grid."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centroids, sampling_weights = cells[:0], weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(GRID_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            membership = (labels == np.unique(labels)[:, None]) * weights
            prev_centroids = centroids
            centroids = membership @ cells / membership.sum(axis=1, keepdims=True)
            if np.array_equal(prev_centroids, centroids):
                break
        return centroids

    runs = (fit_once() for _ in range(N_RESTARTS))
    best_centroids = min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )
    return np.unique(best_centroids, axis=0)
