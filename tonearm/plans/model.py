"""The track model: feature scaling, PCA and k-means centroids in principal component space."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.operators import kmeans
from tonearm.operators.kmeans_start import (
    init_centroids_by_hash,
    init_centroids_kmeans_parallel,
)
from tonearm.operators.pca import Moments, Projection, compute_moments
from tonearm.plans.features import VARIANCE_THRESHOLD, variance_ratios_within_threshold
from tonearm.schema import CLUSTER, FEATURES, TRACK_ORDER, require_columns

# A seeded fit has converged once no centroid moves more than this distance in an iteration.
CONVERGENCE_TOLERANCE = 1e-4


class Start(StrEnum):
    """K-means initialization mode. Both modes are independent of row order and file layout."""

    SEEDED = "seeded"
    """Use k-means|| with a random seed, stopping early only on convergence."""

    FIXED = "fixed"
    """Start from the tracks with the lowest id hashes and run all iterations, so any tool can reproduce the fit."""


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. With `components=None`, the variance threshold selects the count (at least one)."""

    components: int | None = 6
    clusters: int = 50
    iterations: int = 20
    seed: int = 1224
    start: Start = Start.SEEDED
    features: tuple[str, ...] = FEATURES

    def __post_init__(self) -> None:
        if self.clusters < 1:
            raise ValueError(f"clusters must be at least 1, not {self.clusters}")
        require_columns(FEATURES, self.features, "the list of track features")


DEFAULT_MODEL_SETTINGS = ModelSettings()
DETERMINISTIC_MODEL_SETTINGS = ModelSettings(start=Start.FIXED)


@dataclass(frozen=True)
class TrackModel:
    """A fitted model that assigns tracks to clusters. It takes a few kilobytes regardless of catalogue size.

    `cluster_sizes` comes from the last training iteration, which is accurate enough for storage planning.
    """

    projection: Projection
    centroids: np.ndarray
    cluster_sizes: np.ndarray

    def place(self, prepared_df: DataFrame) -> DataFrame:
        """Add each track's PCA scores, nearest cluster and distance `dist` to that cluster's centroid."""
        scores = F.array(*self.projection.score_names)
        return kmeans.assign_clusters(
            self.projection.transform(prepared_df), scores, self.centroids, CLUSTER
        )

    def to_json(self) -> str:
        """Serialize the model to JSON that `from_json` restores losslessly."""
        fields = {
            "features": self.projection.features,
            "deviations": self.projection.deviations.tolist(),
            "loadings": self.projection.loadings.tolist(),
            "fitted_rows": self.projection.fitted_rows,
            "centroids": self.centroids.tolist(),
            "cluster_sizes": self.cluster_sizes.tolist(),
        }
        return json.dumps(fields, indent=1)

    @classmethod
    def from_json(cls, text: str) -> "TrackModel":
        """Deserialize a model from the output of `to_json`."""
        fields = json.loads(text)
        deviations = np.array(fields["deviations"])
        loadings = np.array(fields["loadings"])
        projection = Projection(
            tuple(fields["features"]), deviations, loadings, fields["fitted_rows"]
        )
        centroids = np.array(fields["centroids"]).reshape(-1, len(loadings))
        return cls(
            projection, centroids, np.array(fields["cluster_sizes"], dtype=np.int64)
        )


def fit_projection(
    prepared_df: DataFrame, n_components: int | None = DEFAULT_MODEL_SETTINGS.components
) -> Projection:
    """Fit feature scaling and PCA in one pass over the prepared tracks."""
    return _build_projection(compute_moments(prepared_df, FEATURES), n_components)


def fit_track_model(
    prepared_df: DataFrame, settings: ModelSettings = DEFAULT_MODEL_SETTINGS
) -> TrackModel:
    """Fit the full model. The input is read three times, so pass a table scan. Small inputs yield fewer clusters."""
    return fit_track_models(prepared_df, settings, [settings.clusters])[0]


def fit_track_models(
    prepared_df: DataFrame, settings: ModelSettings, cluster_counts: Sequence[int]
) -> list[TrackModel]:
    """Fit one model per cluster count, sharing the projection and the passes over the tracks."""
    projection = _build_projection(
        compute_moments(prepared_df, settings.features), settings.components
    )
    projected_df = projection.transform(prepared_df)
    score_cols = projection.score_names
    if settings.start == Start.SEEDED:
        initial_centroids = [
            init_centroids_kmeans_parallel(
                projected_df, score_cols, FEATURES, k, settings.seed
            )
            for k in cluster_counts
        ]
        tolerance = CONVERGENCE_TOLERANCE
    else:
        max_k_centroids = init_centroids_by_hash(
            projected_df,
            score_cols,
            projection.fitted_rows,
            "id",
            TRACK_ORDER,
            max(cluster_counts),
        )
        initial_centroids = [max_k_centroids[:k] for k in cluster_counts]
        tolerance = 0.0
    fits = kmeans.fit(
        projected_df.select(*score_cols),
        initial_centroids,
        settings.iterations,
        tolerance,
    )
    return [TrackModel(projection, fit.centroids, fit.sizes) for fit in fits]


def _build_projection(moments: Moments, n_components: int | None) -> Projection:
    if n_components is None:
        n_components = max(
            1, len(variance_ratios_within_threshold(moments, VARIANCE_THRESHOLD))
        )
    return Projection.from_moments(moments, n_components)
