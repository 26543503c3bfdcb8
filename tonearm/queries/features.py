"""Track feature queries: scaling, correlation, PCA and drift."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tonearm.operators.pca import compute_moments, scale_columns
from tonearm.plans import features
from tonearm.plans.model import DEFAULT_MODEL_SETTINGS, fit_projection
from tonearm.plans.updates import prepare_latest_updates
from tonearm.queries.inputs import (
    build_model_input,
    load_prepared_tracks,
    build_scored_tracks,
)
from tonearm.queries.sql_views import (
    IS_COMPLETE,
    PREPARED_CTE,
    UPDATES_CTE,
    format_each,
)
from tonearm.schema import FEATURES
from tonearm.sources.parquet import read_table


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of complete tracks, each divided by its standard deviation."""
    prepared = build_model_input(spark, data_dir)
    return scale_columns(prepared, compute_moments(prepared, FEATURES))


SCALE_FEATURES_SQL = f"""
WITH {PREPARED_CTE}
SELECT id, artists_song, {format_each("coalesce({0} / nullif(stddev_samp({0}) OVER (), 0), 0) AS {0}", FEATURES)}
FROM prepared
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations."""
    return features.feature_correlations(load_prepared_tracks(spark, data_dir))


FEATURE_CORRELATIONS_SQL = f"WITH {PREPARED_CTE} " + " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, nullif(corr({a}, {b}), 'NaN'::DOUBLE) AS correlation FROM prepared"
    for a, b in combinations(FEATURES, 2)
)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's loading on each of the six principal components."""
    return features.build_loadings_table(
        spark, fit_projection(load_prepared_tracks(spark, data_dir))
    )


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance ratio of each principal component."""
    return features.explained_variance(load_prepared_tracks(spark, data_dir))


def choose_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of components whose cumulative explained variance is at most 70%."""
    return features.choose_components(load_prepared_tracks(spark, data_dir))


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six PCA scores of each complete track."""
    return build_scored_tracks(spark, data_dir).drop(*FEATURES)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete track's unscaled, scaled and projected features as separate array columns."""
    return features.build_feature_vectors(
        build_model_input(spark, data_dir), DEFAULT_MODEL_SETTINGS.components
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the catalogue and the latest track updates."""
    latest_updates = prepare_latest_updates(
        read_table(spark, data_dir, "track_updates")
    )
    return features.feature_drift(load_prepared_tracks(spark, data_dir), latest_updates)


_FEATURE_STATS_TEMPLATE = """
SELECT '{0}' AS feature, avg({0}) AS catalog_mean, stddev_samp({0}) AS catalog_std,
       (SELECT count(*) FROM delivered) AS n_delivered, (SELECT avg({0}) FROM delivered) AS delivered_mean
FROM prepared"""
FEATURE_DRIFT_SQL = f"""
WITH {PREPARED_CTE}, {UPDATES_CTE}, delivered AS (FROM latest WHERE {IS_COMPLETE})
SELECT *, (delivered_mean - catalog_mean) / nullif(catalog_std, 0) AS shift
FROM ({format_each(_FEATURE_STATS_TEMPLATE, FEATURES, " UNION ALL")})
"""
