"""Tests for moments, PCA and k-means on small inputs with known results."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support.brute_force import run_lloyd_kmeans
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.datasets import (
    make_edge_case_tables,
    make_dataframe,
    make_request,
    track,
    write_tables,
)
from tests.support.results import results_over
from tonearm.functions.numbers import to_long_exact
from tonearm.operators import kmeans, matrices
from tonearm.operators.kmeans_start import init_centroids_kmeans_parallel
from tonearm.operators.pca import Projection, compute_moments, scale_columns
from tonearm.operators.silhouette import silhouette_by_cluster
from tonearm.plans import features
from tonearm.plans.cleaning import prepare_raw_tracks
from tonearm.plans.clusters import sum_of_squares
from tonearm.plans.model import (
    DEFAULT_MODEL_SETTINGS,
    DETERMINISTIC_MODEL_SETTINGS,
    TrackModel,
    fit_projection,
    fit_track_model,
)
from tonearm.plans.similarity import assign_to_centroids
from tonearm.queries import clusters, recommendations, similarity, streams
from tonearm.schema import FEATURES
from tonearm.sources.literals import create_local_dataframe
from tonearm.sources.parquet import read_table
from tonearm.sources.scratch import materialize


def points(spark, rows):
    return create_local_dataframe(spark, rows, "x double, y double")


def prepared(spark, tracks):
    return materialize(prepare_raw_tracks(make_dataframe(spark, "tracks_raw", tracks)))


@pytest.mark.parametrize("two_level_bytes", [matrices.TWO_LEVEL_BYTES, 0])
def test_moments_are_numerically_stable_with_large_means_and_many_partitions(
    spark, monkeypatch, two_level_bytes
):
    monkeypatch.setattr(matrices, "TWO_LEVEL_BYTES", two_level_bytes)
    monkeypatch.setattr(matrices, "MAX_COLLECTED_SUMMARIES", 3)
    values = np.random.default_rng(0).normal(size=(500, 2)) @ [[1, 2], [0, 3]] + 1e9
    moments = compute_moments(
        points(spark, values).repartitionByRange(10, "x"), ["x", "y"]
    )
    assert moments.count == 500
    assert moments.covariance == pytest.approx(np.cov(values.T), rel=1e-6)


def test_extreme_values_are_scaled_and_clustered_without_overflow(spark):
    moments = compute_moments(points(spark, [(0, 1e300), (1, -1e300)]), ["x", "y"])
    assert moments.deviations == pytest.approx(np.sqrt(2) * np.array([0.5, 1e300]))
    assert moments.correlation == pytest.approx(np.array([[1, -1], [-1, 1]]))
    tracks = prepared(
        spark, [track("loud", tempo="1e200"), *(track(f"t{i}") for i in range(9))]
    )
    assert (
        fit_track_model(tracks, replace(DEFAULT_MODEL_SETTINGS, clusters=2))
        .place(tracks)
        .filter("dist < 99")
        .count()
        == 10
    )


def test_large_pair_counts_are_exact_and_raise_on_bigint_overflow(spark):
    pair_counts = create_local_dataframe(spark, [(10**10,), (3,)], "n long").agg(
        sum_of_squares("n").alias("pairs")
    )
    assert pair_counts.first().pairs == 10**20 + 9
    with pytest.raises(Exception, match="pairs does not fit a bigint"):
        pair_counts.select(to_long_exact("pairs")).collect()


def test_kmeans_parallel_init_selects_input_rows_including_outlier(spark):
    values = np.vstack(
        [np.random.default_rng(0).normal(size=(30_000, 2)), [[1e4, 1e4]]]
    )
    initial_centroids = init_centroids_kmeans_parallel(
        points(spark, values.tolist()), ["x", "y"], ["x", "y"], k=4, seed=1
    )
    assert len(initial_centroids) == 4 and {(1e4, 1e4)} < set(
        map(tuple, initial_centroids)
    ) < set(map(tuple, values))


def test_pca_matches_known_components(spark):
    df = points(spark, [(1, 2), (2, 1), (3, 4), (4, 3)])
    moments = compute_moments(df, ["x", "y"])
    projection = Projection.from_moments(moments, 2)
    assert features.explained_variance_ratios(moments) == pytest.approx([0.8, 0.2])
    assert len(features.variance_ratios_within_threshold(moments, 0.7)) == 0
    assert projection.loadings == pytest.approx(
        np.array([[1, 1], [1, -1]]) / np.sqrt(2)
    )
    assert [row[0] for row in collect_rows(projection.points(df))] == pytest.approx(
        [1.6432, 1.6432, 3.8341, 3.8341], abs=1e-4
    )
    with pytest.raises(ValueError, match="between 1 and 2"):
        Projection.from_moments(moments, 3)


def test_constant_feature_scales_to_zero_and_has_null_correlations(spark):
    tracks = prepared(spark, [track(f"t{i}", energy="0.1") for i in range(50)])
    assert set(
        collect_rows(
            scale_columns(tracks, compute_moments(tracks, FEATURES)).select("energy")
        )
    ) == {(0.0,)}
    for *pair, correlation in collect_rows(features.feature_correlations(tracks)):
        assert (correlation is None) == ("energy" in pair)


def test_variance_threshold_selects_component_count(spark):
    tracks = prepared(spark, [track(f"t{i}") for i in range(200)])
    assert (
        len(fit_projection(tracks, None).loadings)
        == features.choose_components(tracks).first().k
    )
    assert len(fit_projection(tracks.filter("id IN ('t1', 't2')"), None).loadings) == 1


def test_model_supports_feature_subset(spark):
    tracks = prepared(
        spark, [track(f"t{i}", sound=i % 2, popularity=str(i)) for i in range(20)]
    )
    model = fit_track_model(
        tracks,
        replace(DEFAULT_MODEL_SETTINGS, components=1, features=("energy", "tempo")),
    )
    assert_same_rows(
        model.place(tracks).groupBy("cluster_pca", "dist").count(),
        [(0, 0.0, 10), (1, 0.0, 10)],
    )


@pytest.mark.parametrize(
    "wrong", [{"clusters": 0}, {"features": ("energy", "mood")}], ids=str
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match="at least 1|mood"):
        replace(DEFAULT_MODEL_SETTINGS, **wrong)


def test_kmeans_breaks_ties_by_lowest_index_and_keeps_empty_cluster_centroids(spark):
    values = np.array([[0.1, 0.7]] * 7 + [[5, 5], [7, 5], [6, 9]])
    initial_centroids = np.array([[0.1, 0.7], [0.1, 0.7], [5, 5], [7, 5], [99, 99]])
    [(centroids, sizes)] = kmeans.fit(points(spark, values), [initial_centroids], 20)
    assert sizes.tolist() == [7, 0, 1, 2, 0]
    assert centroids.tolist() == run_lloyd_kmeans(values, initial_centroids).tolist()
    assert centroids[[0, 1, 4]].tolist() == initial_centroids[[0, 1, 4]].tolist()


def test_kmeans_rejects_too_many_centroids(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_CENTROID_VALUES", 3)
    with pytest.raises(ValueError, match="too many"):
        kmeans.fit(points(spark, [(0, 0)]), [np.zeros((2, 2))], 1)


@pytest.mark.parametrize(
    "settings",
    [DEFAULT_MODEL_SETTINGS, DETERMINISTIC_MODEL_SETTINGS],
    ids=lambda settings: settings.start,
)
def test_fit_is_independent_of_row_order_and_partitioning(spark, settings):
    tracks = make_edge_case_tables()["tracks_raw"]
    model = fit_track_model(prepared(spark, tracks).coalesce(1), settings)
    repartitioned_model = fit_track_model(
        prepared(spark, tracks[::-1]).repartition(5, "name"), settings
    )
    assert model.centroids == pytest.approx(repartitioned_model.centroids, abs=1e-9)
    assert TrackModel.from_json(model.to_json()).to_json() == model.to_json()


@pytest.mark.parametrize(
    "settings",
    [DEFAULT_MODEL_SETTINGS, DETERMINISTIC_MODEL_SETTINGS],
    ids=lambda settings: settings.start,
)
def test_fit_returns_distinct_centroids_despite_duplicate_rows(spark, settings):
    tracks = prepared(spark, [track(f"t{i}") for i in range(6)]).selectExpr(
        "*", "explode(sequence(1, 3000))"
    )
    assert (
        len(
            np.unique(
                fit_track_model(tracks, replace(settings, clusters=5)).centroids, axis=0
            )
        )
        == 5
    )


def test_silhouette_is_zero_for_singleton_and_null_with_only_one_cluster(spark):
    df = create_local_dataframe(
        spark, [(0, 0.0), (0, 0.0), (1, 5.0)], "cluster int, x double"
    )
    assert_same_rows(
        silhouette_by_cluster(df, ["x"], "cluster"), [(0, 2, 1.0), (1, 1, 0.0)]
    )
    assert_same_rows(
        silhouette_by_cluster(df.filter("cluster = 0"), ["x"], "cluster"),
        [(0, 2, None)],
    )


def test_centroid_assignment_falls_back_to_search_above_size_limit(spark, awkward_dir):
    assignments = assign_to_centroids(
        read_table(spark, awkward_dir, "embeddings"), 64, max_shipped=2
    )
    assert_matches_sql(assignments, awkward_dir, similarity.ASSIGN_TO_CENTROIDS_SQL)


@pytest.fixture(scope="module")
def one_track_dir(tmp_path_factory):
    tables = make_edge_case_tables() | {
        "tracks_raw": [track("a")],
        "song_requests": [make_request(1, "Ana - Song a")],
    }
    return write_tables(tmp_path_factory.mktemp("one"), tables)


@pytest.mark.parametrize("data_dir", ["empty", "one_track"], indirect=True)
@pytest.mark.parametrize(
    "query",
    [
        clusters.kmeans_fit,
        clusters.cluster_count_sweep,
        clusters.cluster_silhouette,
        recommendations.recommend_count,
        recommendations.listener_playlists,
        recommendations.cluster_search_recall,
        similarity.similar_artists,
        streams.stream_recommend_requests,
    ],
)
def test_queries_return_no_rows_with_fewer_than_two_tracks(
    spark, empty_dir, one_track_dir, data_dir, query
):
    assert (
        collect_rows(
            results_over(spark, query, empty_dir, one_track_dir)[data_dir].result()
        )
        == []
    )
