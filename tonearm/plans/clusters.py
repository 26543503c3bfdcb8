"""Profiles, plot data and comparisons for track clusters. `clustered_df` is the output of `TrackModel.place`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.operators import kmeans
from tonearm.operators.pca import score_names
from tonearm.operators.silhouette import silhouette_by_cluster
from tonearm.plans.model import (
    DETERMINISTIC_MODEL_SETTINGS,
    TrackModel,
    fit_track_models,
)
from tonearm.schema import CLUSTER, FEATURES, LABEL
from tonearm.sources.literals import create_local_dataframe

DEFAULT_CLUSTER_COUNTS = (10, 25, 50, 100)


def centroid_report(prepared_df: DataFrame, model: TrackModel) -> DataFrame:
    """Return each centroid's coordinates, assigned track count and within-cluster sum of squared distances."""
    coordinates_ddl = ", ".join(
        f"c{axis + 1} double" for axis in range(model.centroids.shape[1])
    )
    rows = [
        (cluster_id, *centroid) for cluster_id, centroid in enumerate(model.centroids)
    ]
    centroids_df = create_local_dataframe(
        prepared_df.sparkSession, rows, f"{CLUSTER} int, {coordinates_ddl}"
    )
    metrics_df = kmeans.measure(model.projection.points(prepared_df), [model.centroids])
    return centroids_df.join(
        metrics_df.select(F.col("cluster").alias(CLUSTER), "n", "cost"), CLUSTER
    )


def sweep_cluster_counts(
    prepared_df: DataFrame, cluster_counts: Sequence[int] = DEFAULT_CLUSTER_COUNTS
) -> DataFrame:
    """Fit a deterministic model for each cluster count and report its cost and cluster size statistics.

    `candidate_pairs` is the sum of the squared cluster sizes. All fits share the same passes over the tracks.
    """
    models = fit_track_models(prepared_df, DETERMINISTIC_MODEL_SETTINGS, cluster_counts)
    metrics_df = kmeans.measure(
        models[0].projection.points(prepared_df), [model.centroids for model in models]
    )
    return metrics_df.groupBy(F.get(F.lit(list(cluster_counts)), "fit").alias("k")).agg(
        F.count_if(F.col("n") > 0).cast("int").alias("clusters"),
        F.max("n").alias("largest"),
        F.sum("cost").alias("cost"),
        sum_of_squares("n").alias("candidate_pairs"),
    )


def profile_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size, mean and maximum distance to the centroid, and unscaled feature means."""
    return clustered_df.groupBy(CLUSTER).agg(
        F.count("*").alias("n"),
        F.avg("dist").alias("mean_dist"),
        F.max("dist").alias("max_dist"),
        *(F.avg(name).alias(name) for name in FEATURES),
    )


def cluster_silhouette(clustered_df: DataFrame) -> DataFrame:
    """Compute each cluster's mean silhouette score, which measures separation from -1 to 1."""
    return silhouette_by_cluster(clustered_df, score_names(clustered_df), CLUSTER)


def cluster_scatter_points(clustered_df: DataFrame) -> DataFrame:
    """Return each track's first two principal component scores as scatter plot coordinates."""
    return clustered_df.select(
        "id", LABEL, F.col("pc1").alias("x"), F.col("pc2").alias("y"), CLUSTER
    )


def bin_scatter_points(projected_df: DataFrame, cell_width: float = 0.25) -> DataFrame:
    """Bin the scatter points into a 2D histogram that can be plotted at any catalogue size."""
    cell_x, cell_y = (
        F.floor(F.col(score_col) / cell_width) for score_col in ("pc1", "pc2")
    )
    return projected_df.groupBy(cell_x.alias("cell_x"), cell_y.alias("cell_y")).agg(
        F.count("*").alias("n")
    )


def sum_of_squares(col_name: str) -> Column:
    """Sum a column's squares as an exact decimal, since billions of tracks would overflow 64 bits."""
    decimal_value = F.col(col_name).cast("decimal(18, 0)")
    return F.sum(decimal_value * decimal_value)
