"""Two k-means initialization methods, both independent of row order and partitioning."""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.hashes import hash_fraction
from tonearm.operators.kmeans import nearest_centroids
from tonearm.operators.matrices import (
    iter_block_matrices,
    cached_blocks,
    euclidean_norms,
    reduce_batches,
)
from tonearm.operators.ranking import SortOrder, limit_per_group

# Candidates sampled per cluster in each round of k-means||.
OVERSAMPLING = 4
SAMPLING_ROUNDS = 3

_SEEDING_TRIALS = 6
_MD5_HASH_SPACE = 1 << 128


def init_centroids_by_hash(
    df: DataFrame,
    feature_cols: Sequence[str],
    row_count: int,
    key: str,
    order: SortOrder,
    k: int,
) -> np.ndarray:
    """Return the points of the `k` keys with the lowest MD5 digests, in digest order.

    Each key contributes its first row by `order`. `feature_cols` are the coordinates, and `row_count` is the size of `df`.
    """
    hashed_df = df.withColumn("_digest", F.md5(key))
    # Digests are uniform, so a low threshold drops nearly all rows before the shuffle. Raise it until k keys pass.
    threshold = 4 * k * _MD5_HASH_SPACE // max(row_count, 1)
    while True:
        filtered_df = hashed_df.filter(
            F.col("_digest") <= f"{min(threshold, _MD5_HASH_SPACE - 1):032x}"
        )
        selected_df = (
            limit_per_group(filtered_df, [key], order).orderBy("_digest", key).limit(k)
        )
        points = selected_df.select(*feature_cols).collect()
        if len(points) == k or threshold >= _MD5_HASH_SPACE:
            return np.array(points, dtype=np.float64).reshape(-1, len(feature_cols))
        threshold *= 64


def init_centroids_kmeans_parallel(
    df: DataFrame,
    feature_cols: Sequence[str],
    id_cols: Sequence[str],
    k: int,
    seed: int,
) -> np.ndarray:
    """Select up to `k` points as initial centroids using k-means|| (Bahmani et al., VLDB 2012).

    Each round samples rows in proportion to their squared distance from the nearest existing candidate. A final
    pass weights the candidates by their assigned rows, and k-means++ selects among them. Random values are hashes
    of `id_cols`, which must determine the values of `feature_cols` and be free of floating-point noise.
    """
    random_cols = [
        hash_fraction(F.lit(seed), F.lit(n), *id_cols).alias(f"_ticket{n}")
        for n in range(SAMPLING_ROUNDS)
    ]
    candidates = np.empty((0, len(feature_cols)))
    empty_sample = np.full((OVERSAMPLING * k, 1 + len(feature_cols)), np.inf)
    with cached_blocks(df.select(*random_cols, *feature_cols)) as blocks_df:
        for round_idx in range(SAMPLING_ROUNDS):
            sample = reduce_batches(
                blocks_df,
                partial(_sample_candidates, candidates, round_idx, empty_sample),
                empty_sample,
                _merge_samples,
            )
            candidates = np.vstack([candidates, sample[np.isfinite(sample[:, 0]), 1:]])
        if not len(candidates):
            return candidates
        weights = reduce_batches(
            blocks_df,
            partial(_count_points_per_candidate, candidates),
            np.zeros(len(candidates)),
        )
    return _greedy_kmeans_plus_plus(candidates, weights, k, np.random.default_rng(seed))


def _sample_candidates(
    candidates: np.ndarray, number: int, nothing: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Draw a weighted reservoir sample for round `number`, starting from the empty reservoir `nothing`.

    Each point gets an exponentially distributed key with its weight as the rate, and the smallest keys are kept.
    """
    keyed_points = []
    for matrix in iter_block_matrices(batch, SAMPLING_ROUNDS + candidates.shape[1]):
        points = matrix[:, SAMPLING_ROUNDS:]
        rates = np.ones(len(matrix))
        if len(candidates):
            rates = np.square(
                euclidean_norms(
                    points - candidates[nearest_centroids(points, candidates)]
                )
            )
        eligible = rates > 0
        keyed_points.append(
            np.column_stack(
                [
                    -np.log1p(-matrix[eligible, number]) / rates[eligible],
                    points[eligible],
                ]
            )
        )
    return reduce(_merge_samples, keyed_points, nothing)


def _merge_samples(kept: np.ndarray, arrivals: np.ndarray) -> np.ndarray:
    """Merge two samples into the `len(kept)` rows with the smallest distinct keys, padding with infinity."""
    combined = np.vstack([kept, arrivals])
    _, unique_indices = np.unique(combined[:, 0], return_index=True)
    return np.vstack(
        [combined[unique_indices[: len(kept)]], np.full_like(kept, np.inf)]
    )[: len(kept)]


def _count_points_per_candidate(
    candidates: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    points = (
        matrix[:, SAMPLING_ROUNDS:]
        for matrix in iter_block_matrices(batch, SAMPLING_ROUNDS + candidates.shape[1])
    )
    return sum(
        np.bincount(nearest_centroids(block, candidates), minlength=len(candidates))
        for block in points
    )


def _greedy_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: at each step, sample a few points by weighted squared distance and add the best one."""
    selected = [rng.choice(len(points), p=weights / weights.sum())]
    costs = weights * np.square(euclidean_norms(points - points[selected[0]]))
    while len(selected) < k and costs.any():
        trials = rng.choice(len(points), _SEEDING_TRIALS, p=costs / costs.sum())
        trial_costs = np.minimum(
            costs,
            [
                weights * np.square(euclidean_norms(points - points[trial]))
                for trial in trials
            ],
        )
        total_costs = trial_costs.sum(axis=1)
        # Break ties by trial order, ignoring floating-point rounding differences.
        best_trial = np.argmax(total_costs <= total_costs.min() * (1 + 1e-9))
        selected.append(trials[best_trial])
        costs = trial_costs[best_trial]
    return points[selected]
