"""Deterministic k-means: cluster assignments don't depend on how the input is partitioned."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.errors import DataQualityError
from landgauge.functions.expressions import double

_MAX_SUMMARY_CELLS = 20_000
_NUM_INITIALIZATIONS = 4
_INIT_ITERATIONS = 100

# Fail after this many passes rather than return clusters that haven't converged.
MAX_PASSES = 1000

# The fit has converged once at most this fraction of rows would change cluster.
_CONVERGENCE_TOLERANCE = 0.005


def with_clusters(
    df: DataFrame, features: Sequence[str], num_clusters: int, output_col: str
) -> DataFrame:
    """Run k-means on the standardised features and add each row's cluster index as ``output_col``.

    No cluster is left empty if there are enough distinct points. The input is scanned once per iteration, so it
    should be materialized. Few iterations are needed, because the initial centroids are fitted to a
    fixed-size histogram.
    """
    scaled_cols = [f"axis_{i}" for i in range(len(features))]
    stats = df.selectExpr(
        *(f"array(avg({f}), stddev_pop({f}), min({f}), max({f}))" for f in features)
    ).first()
    if stats[0][0] is None:
        return df.selectExpr("*", f"0 AS {output_col}")
    max_bin = int(_MAX_SUMMARY_CELLS ** (1 / len(features))) - 1
    scaled_exprs, bin_exprs = [], []
    for feature, scaled_col, (mean, stddev, low, high) in zip(
        features, scaled_cols, stats, strict=True
    ):
        has_variance = high - low > 1e-12 * max(abs(low), abs(high))
        scaled_exprs.append(
            f"({feature} - {double(mean)}) * {double(1 / stddev if has_variance else 0)} AS {scaled_col}"
        )
        bin_exprs.append(
            f"floor(({feature} - {double(low)}) * {double(max_bin / (high - low) if has_variance else 0)} + 0.5D)"
        )
    points = df.selectExpr("*", *scaled_exprs)

    histogram = sorted(
        _summarize_points(points, f"array({', '.join(bin_exprs)})", scaled_cols)
    )
    bin_means = np.array([row.mean for row in histogram])
    bin_counts = np.array([row.size for row in histogram])
    centroids = _fit_histogram(bin_means, bin_counts, num_clusters)
    return points.selectExpr(
        *df.columns,
        f"{_refine_centres(points, scaled_cols, centroids, num_clusters)} AS {output_col}",
    )


def _refine_centres(
    points: DataFrame, features: Sequence[str], centroids: list, num_clusters: int
) -> str:
    """Run Lloyd's algorithm over all rows and return the SQL expression that assigns a row to its cluster."""
    previous_assignment = "NULL"
    for _ in range(MAX_PASSES):
        distances = _squared_distances(features, centroids)
        assignment = f"int(array_position({distances}, array_min({distances})) - 1)"
        clusters = sorted(
            _summarize_points(
                points,
                assignment,
                features,
                f"count_if({assignment} IS DISTINCT FROM {previous_assignment}) AS moved",
            )
        )
        centroids = [row.mean for row in clusters]
        if len(centroids) < num_clusters:
            min_distance = f"array_min({_squared_distances(features, centroids)})"
            distance, *farthest_point = points.selectExpr(
                f"max(array({min_distance}, {', '.join(features)}))"
            ).first()[0]
            if distance > 1e-20:
                centroids = [*centroids, farthest_point]
                previous_assignment = "NULL"
                continue
        if sum(row.moved for row in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            row.size for row in clusters
        ):
            return previous_assignment
        previous_assignment = assignment
    raise DataQualityError(
        f"The clusters have not settled after {MAX_PASSES} passes over the rows."
    )


def _summarize_points(
    points: DataFrame, key: str, features: Sequence[str], *extra_aggs: str
) -> list:
    """Collect the count and mean per key. Means are rounded because their low-order bits depend on summation order."""
    mean_expr = f"array({', '.join(f'round(avg({feature}), 11)' for feature in features)}) AS mean"
    return (
        points.groupBy(expr(f"{key} AS key"))
        .agg(*map(expr, ["count(*) AS size", mean_expr, *extra_aggs]))
        .collect()
    )


def _squared_distances(features: Sequence[str], centroids: list) -> str:
    def squared_distance_to(centroid: Sequence[float]) -> str:
        deltas = [
            f"({feature} - {double(value)})"
            for feature, value in zip(features, centroid, strict=True)
        ]
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return f"array({', '.join(map(squared_distance_to, centroids))})"


def _fit_histogram(
    bin_means: np.ndarray, bin_counts: np.ndarray, num_clusters: int
) -> list:
    """Return the lowest-cost centroids from several runs of weighted k-means++ on the histogram bins."""

    def squared_distances_to(centroids: np.ndarray) -> np.ndarray:
        return ((bin_means[:, None] - centroids) ** 2).sum(axis=2)

    rng = np.random.default_rng(0)
    fits = []
    for _ in range(_NUM_INITIALIZATIONS):
        centroids, weights = bin_means[:0], bin_counts
        while len(centroids) < num_clusters and weights.sum() > 0:
            centroids = np.vstack(
                [centroids, rng.choice(bin_means, p=weights / weights.sum())]
            )
            weights = bin_counts * squared_distances_to(centroids).min(axis=1)
        for _ in range(_INIT_ITERATIONS):
            labels = squared_distances_to(centroids).argmin(axis=1)
            new_centroids = np.array(
                [
                    np.average(bin_means, 0, bin_counts * (labels == label))
                    for label in np.unique(labels)
                ]
            )
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        fits.append(
            (
                bin_counts @ squared_distances_to(centroids).min(axis=1),
                centroids.tolist(),
            )
        )
    return sorted(min(fits)[1])
