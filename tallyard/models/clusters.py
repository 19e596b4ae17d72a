"""K-means clustering on a small number of features, with deterministic initialization."""

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
    when,
)

from tallyard.functions.numbers import has_multiple_values
from tallyard.operators.quantiles import compute_quantiles
from tallyard.operators.reshape import unpivot_metrics

# Stop iterating when at most this fraction of the rows would change cluster.
_CONVERGENCE_TOLERANCE = 0.002
# Warm-start grid: the maximum number of cells, and the extent in standard deviations on each side of the median.
_GRID_CELLS = 4096
_GRID_EXTENT = 4


def with_clusters(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a 1-based ``cluster`` column, numbered in ascending order of each cluster's summed standardized means.

    Lloyd's algorithm is initialized with the ``2 ** len(features)`` groups formed by splitting each feature
    at its median, and can only improve on them. It first runs on the cell means of a bounded grid, so only
    a few exact passes over ``df`` are needed. ``df`` should be materialized and contain no nulls.
    """
    long_df = unpivot_metrics(df, [], features)
    medians = dict(
        compute_quantiles(long_df, "value", {"median": 0.5}, ["metric"]).collect()
    )
    if not medians:
        return df.withColumn("cluster", lit(None).cast("int"))
    scales = df.agg(
        *[
            when(has_multiple_values(name), stddev_pop(name)).otherwise(1.0)
            for name in features
        ]
    ).first()
    # Centring on the medians instead of the means changes neither the distances nor the cluster order.
    scaled_features = [
        (col(name) - medians[name]) / scale
        for name, scale in zip(features, scales, strict=True)
    ]

    centroids = _run_until_converged(
        df, scaled_features, _warm_start(df, scaled_features)
    )
    return df.withColumn("cluster", _nearest_centroid(scaled_features, centroids) + 1)


def _warm_start(df: DataFrame, features: Sequence[Column]) -> np.ndarray:
    """Compute initial centroids by running Lloyd's algorithm on grid cells. No cell crosses a median."""
    bins_per_side = max(1, int(_GRID_CELLS ** (1 / len(features))) // 2)
    cell_keys = [
        greatest(
            least(ceil(value * bins_per_side / _GRID_EXTENT), lit(bins_per_side)),
            lit(1 - bins_per_side),
        )
        for value in features
    ]
    cells, sizes, means = _group_means(df, features, cell_keys)
    labels = (cells > 0) @ 2 ** np.arange(len(features))
    while True:
        centroids = _weighted_centroids(labels, sizes, means)
        labels, previous_labels = (
            np.linalg.norm(means[:, None] - centroids, axis=2).argmin(axis=1),
            labels,
        )
        if (labels == previous_labels).all():
            return centroids


def _run_until_converged(
    df: DataFrame, features: Sequence[Column], centroids: np.ndarray
) -> np.ndarray:
    """Run exact passes until convergence. Return the centroids of non-empty clusters, sorted by summed cluster means."""
    labels, sizes, means = _group_means(
        df, features, [_nearest_centroid(features, centroids)]
    )
    while True:
        previous_centroids = centroids[np.unique(labels[:, 0])]
        centroids = _weighted_centroids(labels[:, 0], sizes, means)
        labels, sizes, means = _group_means(
            df,
            features,
            [
                _nearest_centroid(features, centroids),
                _nearest_centroid(features, previous_centroids),
            ],
        )
        if (
            sizes[labels[:, 0] != labels[:, 1]].sum()
            <= _CONVERGENCE_TOLERANCE * sizes.sum()
        ):
            return previous_centroids[np.argsort(centroids.sum(axis=1), kind="stable")]


def _nearest_centroid(features: Sequence[Column], centroids: np.ndarray) -> Column:
    distances = array(
        *[_squared_distance(features, centroid) for centroid in centroids]
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distance(features: Sequence[Column], centroid: np.ndarray) -> Column:
    return reduce(
        add,
        [
            F.pow(value - float(coordinate), 2)
            for value, coordinate in zip(features, centroid, strict=True)
        ],
    )


def _group_means(
    df: DataFrame, features: Sequence[Column], keys: Sequence[Column]
) -> tuple[np.ndarray, ...]:
    """Collect each group's key, size and feature means to the driver. ``keys`` must have bounded cardinality."""
    group_stats = df.groupBy(array(*keys).alias("key")).agg(
        count("*"), array(*map(avg, features))
    )
    return tuple(map(np.array, zip(*sorted(group_stats.collect()), strict=True)))


def _weighted_centroids(
    labels: np.ndarray, sizes: np.ndarray, means: np.ndarray
) -> np.ndarray:
    cluster_masks = [labels == label for label in np.unique(labels)]
    return np.array(
        [np.average(means[mask], axis=0, weights=sizes[mask]) for mask in cluster_masks]
    )
