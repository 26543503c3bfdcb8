"""Queries for fitting, profiling and plotting track clusters."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.functions.numbers import to_long_exact
from tonearm.jobs.index import load_index
from tonearm.plans import clusters
from tonearm.plans.genres import top_genres_by
from tonearm.plans.model import (
    DEFAULT_MODEL_SETTINGS,
    DETERMINISTIC_MODEL_SETTINGS,
    fit_track_model,
)
from tonearm.queries.inputs import (
    save_scratch_index,
    build_model_input,
    build_clustered_tracks,
    build_scored_tracks,
)
from tonearm.schema import ARTIST_LIST, CLUSTER, LABEL
from tonearm.sources.parquet import read_table


def build_track_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the search index with its model, then read back the indexed tracks."""
    index = load_index(spark, save_scratch_index(spark, data_dir))
    return index.tracks().select(
        "id", LABEL, *index.model.projection.score_names, CLUSTER
    )


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the search index's k-means model and return each centroid with its cluster size and cost."""
    prepared = build_model_input(spark, data_dir)
    return clusters.centroid_report(prepared, fit_track_model(prepared))


def cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's first two PCA scores and its cluster in the search index."""
    return clusters.cluster_scatter_points(
        build_clustered_tracks(spark, data_dir, DEFAULT_MODEL_SETTINGS)
    )


def cluster_map_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks in each cell of a grid over the first two principal components."""
    return clusters.bin_scatter_points(build_scored_tracks(spark, data_dir))


def reproducible_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's cluster and centroid distance, using deterministic k-means initialization."""
    return build_clustered_tracks(spark, data_dir, DETERMINISTIC_MODEL_SETTINGS).select(
        "id", LABEL, CLUSTER, "dist"
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and cluster sizes of deterministic fits with 10, 25, 50 and 100 clusters."""
    sweep = clusters.sweep_cluster_counts(build_model_input(spark, data_dir))
    return sweep.withColumn("candidate_pairs", to_long_exact("candidate_pairs"))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, spread and feature means of each cluster in the deterministic model."""
    return clusters.profile_clusters(
        build_clustered_tracks(spark, data_dir, DETERMINISTIC_MODEL_SETTINGS)
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean silhouette score of each cluster in the deterministic model."""
    return clusters.cluster_silhouette(
        build_clustered_tracks(spark, data_dir, DETERMINISTIC_MODEL_SETTINGS)
    )


def cluster_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common genres of each cluster in the deterministic model."""
    clustered = build_clustered_tracks(
        spark, data_dir, DETERMINISTIC_MODEL_SETTINGS, ARTIST_LIST
    )
    return top_genres_by(
        clustered, read_table(spark, data_dir, "artist_genres"), CLUSTER, n=3
    )
