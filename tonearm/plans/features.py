"""Reports on track features and their principal components, computed from the feature moments."""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.operators.pca import (
    Moments,
    Projection,
    compute_moments,
    compute_principal_components,
    scale_columns,
)
from tonearm.schema import FEATURES, LABEL
from tonearm.sources.literals import create_local_dataframe

VARIANCE_THRESHOLD = 0.7


def build_feature_vectors(prepared_df: DataFrame, n_components: int) -> DataFrame:
    """Return each track's unscaled, scaled and projected features as arrays for MLlib's `array_to_vector`."""
    moments = compute_moments(prepared_df, FEATURES)
    projection = Projection.from_moments(moments, n_components)
    projected_df = projection.transform(prepared_df).withColumn(
        "features", F.array(*FEATURES).cast("array<double>")
    )
    return scale_columns(projected_df, moments).select(
        "id",
        LABEL,
        "features",
        F.array(*FEATURES).alias("features_scaled"),
        F.array(*projection.score_names).alias("pca_features"),
    )


def feature_correlations(prepared_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each feature pair, or null if either feature is constant."""
    moments = compute_moments(prepared_df, FEATURES)
    has_variance = moments.deviations > 0
    correlation = moments.correlation
    rows = [
        (
            FEATURES[a],
            FEATURES[b],
            correlation[a, b] if has_variance[a] and has_variance[b] else None,
        )
        for a, b in combinations(range(len(FEATURES)), 2)
    ]
    return create_local_dataframe(
        prepared_df.sparkSession,
        rows,
        "feature_a string, feature_b string, correlation double",
    )


def build_loadings_table(spark: SparkSession, projection: Projection) -> DataFrame:
    """Return the PCA loadings of a fitted projection, with one row per component and feature."""
    rows = [
        (component, feature, loading)
        for component, loadings in enumerate(
            projection.loadings if projection.is_defined else [], start=1
        )
        for feature, loading in zip(projection.features, loadings, strict=True)
    ]
    return create_local_dataframe(
        spark, rows, "component int, feature string, loading double"
    )


def explained_variance(prepared_df: DataFrame) -> DataFrame:
    """Return each component's explained variance ratio, the cumulative ratio and the total as a percentage."""
    ratios = explained_variance_ratios(compute_moments(prepared_df, FEATURES))
    rows = [
        (component, ratio, cumulative, 100 * ratios.sum())
        for component, (ratio, cumulative) in enumerate(
            zip(ratios, ratios.cumsum(), strict=True), start=1
        )
    ]
    return create_local_dataframe(
        prepared_df.sparkSession,
        rows,
        "component int, ratio double, cumulative double, total_pct double",
    )


def choose_components(
    prepared_df: DataFrame, threshold: float = VARIANCE_THRESHOLD
) -> DataFrame:
    """Return one row with the component count `k` selected by `threshold` and its cumulative explained variance."""
    ratios = variance_ratios_within_threshold(
        compute_moments(prepared_df, FEATURES), threshold
    )
    row = (threshold, len(ratios), ratios.sum())
    return create_local_dataframe(
        prepared_df.sparkSession, [row], "threshold double, k int, cumulative double"
    )


def feature_drift(prepared_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Measure each feature's mean shift from the catalogue to `incoming_df`, in catalogue standard deviations."""
    baseline = compute_moments(prepared_df, FEATURES)
    incoming = compute_moments(incoming_df, FEATURES)
    rows = []
    for i, feature in enumerate(FEATURES):
        baseline_mean = baseline.means[i] if baseline.count else None
        baseline_std = baseline.deviations[i] if baseline.count > 1 else None
        incoming_mean = incoming.means[i] if incoming.count else None
        shift = (
            (incoming_mean - baseline_mean) / baseline_std
            if baseline_std and incoming.count
            else None
        )
        rows.append(
            (feature, baseline_mean, baseline_std, incoming.count, incoming_mean, shift)
        )
    schema = (
        "feature string, catalog_mean double, catalog_std double, "
        "n_delivered bigint, delivered_mean double, shift double"
    )
    return create_local_dataframe(prepared_df.sparkSession, rows, schema)


def explained_variance_ratios(moments: Moments) -> np.ndarray:
    """Return the explained variance ratios in descending order, or an empty array if all features are constant."""
    variances, _ = compute_principal_components(moments)
    return variances / variances.sum() if variances.any() else np.empty(0)


def variance_ratios_within_threshold(moments: Moments, threshold: float) -> np.ndarray:
    """Return the leading variance ratios that sum to at most `threshold`, excluding the one that would exceed it."""
    ratios = explained_variance_ratios(moments)
    return ratios[ratios.cumsum() <= threshold]
