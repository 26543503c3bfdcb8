"""Euclidean k-means whose result depends on the rows alone.

MLlib's estimator takes no given start, and its random start changes with the partitioning, so the same
table would cluster differently from one cluster or file layout to the next. Here each iteration is one
pass over cached points, in which every task returns a count and a sum per centroid.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.operators.matrices import (
    as_matrix,
    iter_block_matrices,
    cached_blocks,
    columns_as_matrix,
    euclidean_norms,
    reduce_batches,
)

# Centroids travel with every task, so their number times their width is capped (32 MB).
MAX_CENTROID_VALUES = 1 << 22

_SCORES_PER_CHUNK = 1 << 16
_CLOSE_CALL = 1e-9


class Clustering(NamedTuple):
    """Fitted centroids, and how many rows each had in the last pass."""

    centroids: np.ndarray
    sizes: np.ndarray


def fit(
    points: DataFrame,
    starts: Sequence[np.ndarray],
    iterations: int,
    tolerance: float = 0.0,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each start; all of them share the same passes over `points`.

    Rows go to their nearest centroid, ties to the lowest number, and a centroid without rows stays put.
    The passes end early once no centroid moves further than `tolerance`.
    """
    fits, centroids = list(starts), np.vstack(starts)
    _check_size(centroids)
    borders = np.cumsum([len(start) for start in starts])[:-1]
    zero = np.zeros((len(centroids), centroids.shape[1] + 2))
    counts = np.zeros(len(centroids))
    with cached_blocks(points) as blocks:
        for _ in range(iterations):
            sums = reduce_batches(blocks, partial(_compute_batch_sums, fits), zero)
            previous, centroids = centroids, moved(centroids, sums)
            fits = np.split(centroids, borders)
            counts = sums[:, 0]
            if euclidean_norms(centroids - previous).max(initial=0) <= tolerance:
                break
    return list(map(Clustering, fits, np.split(counts.astype(np.int64), borders)))


def assign_clusters(
    rows: DataFrame, vector: Column, centroids: np.ndarray, cluster: str
) -> DataFrame:
    """Add the number of each row's nearest centroid as `cluster`, and the distance to it as `dist`."""
    _check_size(centroids)

    @F.arrow_udf("struct<cluster: int, dist: double>")
    def nearest_centroid(vectors: pa.Array) -> pa.Array:
        points = as_matrix(vectors)
        nearest = nearest_centroids(points, centroids)
        columns = [
            nearest.astype(np.int32),
            euclidean_norms(points - centroids[nearest]),
        ]
        return pa.StructArray.from_arrays(columns, names=["cluster", "dist"])

    placeable = rows if len(centroids) else rows.filter("false")
    placed = placeable.withColumn("_nearest", nearest_centroid(vector))
    return placed.withColumns(
        {cluster: F.col("_nearest.cluster"), "dist": F.col("_nearest.dist")}
    ).drop("_nearest")


def measure(points: DataFrame, fits: Sequence[np.ndarray]) -> DataFrame:
    """Size `n` and summed squared distance `cost` of each `cluster` of each `fit`, in one pass."""
    _check_size(np.vstack(fits))
    sizes = [len(centroids) for centroids in fits]
    keys = {
        "fit": np.repeat(np.arange(len(fits), dtype=np.int32), sizes),
        "cluster": np.concatenate([np.arange(size, dtype=np.int32) for size in sizes]),
    }

    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in map(columns_as_matrix, batches):
            sums = np.vstack(
                [compute_cluster_sums(matrix, centroids) for centroids in fits]
            )
            yield pa.record_batch(
                keys | {"n": sums[:, 0].astype(np.int64), "cost": sums[:, 1]}
            )

    partials = points.mapInArrow(
        measure_batches, "fit int, cluster int, n bigint, cost double"
    )
    return partials.groupBy("fit", "cluster").agg(
        F.sum("n").alias("n"), F.sum("cost").alias("cost")
    )


def compute_cluster_sums(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """One row per centroid: the count of its points, their cost, and their summed offsets from it."""
    nearest = nearest_centroids(points, centroids)
    offsets = points.T - centroids.T.take(nearest, axis=1)
    terms = [np.ones(len(points)), np.square(offsets).sum(axis=0), *offsets]
    return np.column_stack(
        [np.bincount(nearest, term, len(centroids)) for term in terms]
    )


def moved(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its points, given the result of `cluster_sums`."""
    counts = sums[:, :1]
    return centroids + sums[:, 2:] / np.where(counts > 0, counts, 1)


def _check_size(centroids: np.ndarray) -> None:
    if centroids.size > MAX_CENTROID_VALUES:
        raise ValueError(
            f"{len(centroids)} centroids are too many to send to every task"
        )


def _compute_batch_sums(
    fits: Sequence[np.ndarray], batch: pa.RecordBatch
) -> np.ndarray:
    matrices = iter_block_matrices(batch, width=fits[0].shape[1])
    return sum(
        np.vstack([compute_cluster_sums(matrix, centroids) for centroids in fits])
        for matrix in matrices
    )


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Each point's nearest centroid. A matrix product decides the clear cases, exact distances the rest."""
    centre = centroids.mean(axis=0)
    centred = centroids - centre
    squares = np.square(centred).sum(axis=1, keepdims=True)
    count_and_number = np.vstack([np.ones(len(centroids)), np.arange(len(centroids))])
    nearest = np.empty(len(points), dtype=np.intp)
    step = max(1, _SCORES_PER_CHUNK // len(centroids))
    for first in range(0, len(points), step):
        chunk = points[first : first + step]
        scores = centred @ (2 * (centre - chunk)).T
        scores += squares
        lowest = scores.min(axis=0)
        contenders, best = count_and_number @ (
            scores <= lowest + _CLOSE_CALL * (squares.max() + np.abs(lowest))
        )
        unclear = contenders != 1
        if unclear.any():
            best[unclear] = euclidean_norms(chunk[unclear, None] - centroids).argmin(
                axis=1
            )
        nearest[first : first + step] = best
    return nearest
