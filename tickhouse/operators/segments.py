"""Customer segmentation by purchase frequency and spend, using k-means.

Centroids are initialised from a coarse histogram of all customers, which makes multiple restarts
cheap. They are then refined on the full customer data; one iteration is usually enough.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.numbers import round_money
from tickhouse.session import materialize

# Both features are logarithms of bounded types, so they stay below 44 and 60. The histogram thus
# has fewer than 700,000 cells regardless of customer count, and about a thousand in practice.
CELLS_PER_UNIT = 16
NUM_INITIALISATIONS = 10
MAX_PASSES = 100
# Clustering has converged when an iteration reassigns at most this fraction of the customers.
SETTLED_SHARE = 0.005


def customer_segments(transactions: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each customer a ``segment``, numbered from 1 in ascending order of spend.

    The features are ``(ln(1 + transactions), ln(1 + revenue))``, with negative revenue set to zero.
    """
    totals = (
        transactions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("transaction_id").alias("transaction_count"),
            round_money(F.zeroifnull(F.sum("total_price"))).alias("total_revenue"),
        )
    )
    spend = F.greatest(F.col("total_revenue").cast("double"), F.lit(0.0))
    points = materialize(totals, "customer-totals").withColumns(
        {"x": F.log1p("transaction_count"), "y": F.log1p(spend)}
    )
    centroids = _refine_centroids(
        points, _initialise_centroids(points, num_segments), num_segments
    )
    segment = F.lit((centroids[:, 1].argsort().argsort() + 1).tolist())[
        _nearest_centroid(centroids)
    ]
    return points.select(*totals.columns, segment.alias("segment"))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = F.array(
        *(F.hypot(F.col("x") - x, F.col("y") - y) for x, y in centroids.tolist())
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _initialise_centroids(points: DataFrame, k: int) -> np.ndarray:
    """Cluster the histogram and return the lowest-cost centroids of several k-means++ runs."""
    cell = [F.floor(F.col(axis) * CELLS_PER_UNIT) for axis in "xy"]
    rows = points.groupBy(*cell).agg(F.avg("x"), F.avg("y"), F.count("*")).collect()
    if not rows:
        return np.zeros((1, 2))
    histogram = np.array(sorted(rows))
    cells = histogram[:, 2:4]
    weights = histogram[:, 4]
    if len(cells) <= k:
        return cells
    candidates = [
        _weighted_k_means(cells, weights, k, np.random.default_rng(seed))
        for seed in range(NUM_INITIALISATIONS)
    ]
    return min(
        candidates,
        key=lambda centroids: weights
        @ _squared_distances(cells, centroids).min(axis=1),
    )


def _squared_distances(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((cells[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _weighted_k_means(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centroids, sampling_weights = cells[:0], weights
    for _ in range(k):
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(cells, centroids).min(axis=1)
    for _ in range(10 * MAX_PASSES):
        previous = centroids.copy()
        labels = _squared_distances(cells, centroids).argmin(axis=1)
        for label in np.unique(labels):
            centroids[label] = np.average(
                cells[labels == label], 0, weights[labels == label]
            )
        if np.array_equal(previous, centroids):
            break
    return centroids


def _refine_centroids(points: DataFrame, centroids: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm on all points until it converges with up to ``k`` non-empty clusters."""
    point = F.array("x", "y")
    for _ in range(MAX_PASSES):
        clusters = (
            points.groupBy(_nearest_centroid(centroids).alias("centre"))
            .agg(
                F.array(F.avg("x"), F.avg("y")).alias("mean"),
                F.min(point).alias("low"),
                F.max(point).alias("high"),
            )
            .collect()
        )
        if not clusters:
            return centroids
        clusters.sort(key=lambda cluster: cluster.centre)
        means = np.array([cluster.mean for cluster in clusters])
        split_index = next(
            (i for i, cluster in enumerate(clusters) if cluster.low != cluster.high),
            None,
        )
        if len(clusters) < k and split_index is not None:
            # A cluster is empty, so split one with distinct points, using its extremes as centroids.
            to_split = clusters[split_index]
            centroids = np.vstack(
                [np.delete(means, split_index, 0), to_split.low, to_split.high]
            )
            continue
        centroids = centroids[[cluster.centre for cluster in clusters]]
        is_reassigned = (_nearest_centroid(centroids) != _nearest_centroid(means)).cast(
            "int"
        )
        if points.agg(F.avg(is_reassigned)).first()[0] <= SETTLED_SHARE:
            return centroids
        centroids = means
    raise RuntimeError(f"the segments have not settled after {MAX_PASSES} passes")
