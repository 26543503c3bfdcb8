"""Tests comparing queries that use a fitted model with a brute-force reference."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support.brute_force import (
    Catalog,
    euclidean_distances,
    rank_first_ten,
    nearest_centroid,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.results import results_over
from tonearm.queries import clusters, features, recommendations, similarity, streams
from tonearm.queries.sql_views import IS_COMPLETE
from tonearm.schema import FEATURES

pytestmark = pytest.mark.parametrize("data_dir", ["awkward", "sample"], indirect=True)

SONG_LABEL_SQL = "artists || ' - ' || name"
COMPLETE_UPDATES_SQL = f"FROM ({streams.STREAM_CLEAN_UPDATES_SQL}) WHERE {IS_COMPLETE}"


@pytest.fixture
def catalog(data_dir):
    return Catalog(data_dir)


@pytest.fixture
def run(spark, awkward_dir, sample_dir, data_dir):
    """Return a function that gets a query's result for the test's data directory."""
    return lambda query: results_over(spark, query, awkward_dir, sample_dir)[
        data_dir
    ].result()


@pytest.fixture
def index_centroids(run):
    """Return the search index centroids, which must be identical for every query on that index."""
    return np.array(
        [row[1:7] for row in sorted(collect_rows(run(clusters.kmeans_fit)))]
    )


@pytest.fixture
def index_clusters(catalog, index_centroids):
    return nearest_centroid(catalog.scores, index_centroids)


@pytest.fixture
def favourite(catalog, index_clusters):
    """Return the most requested song label, its cluster and its top ten recommendations."""
    request_counts = Counter(label for _, _, label in catalog.requests)
    label = min(request_counts, key=lambda label: (-request_counts[label], label))
    seed = catalog.seed_of_label[label]
    return label, int(index_clusters[seed]), catalog.top_ten(seed, index_clusters)


def test_pca_loadings(run, catalog):
    expected = [
        (component, *pair)
        for component, row in enumerate(catalog.loadings, 1)
        for pair in zip(FEATURES, row, strict=True)
    ]
    assert_same_rows(run(features.pca_loadings), expected)


def test_explained_variance(run, catalog):
    expected = zip(
        range(1, 16), catalog.shares, catalog.shares.cumsum(), [100.0] * 15, strict=True
    )
    assert_same_rows(run(features.explained_variance), expected)


def test_choose_components(run, catalog):
    cumulative_ratios = [ratio for ratio in catalog.shares.cumsum() if ratio <= 0.7]
    assert_same_rows(
        run(features.choose_components),
        [(0.7, len(cumulative_ratios), cumulative_ratios[-1])],
    )


def test_pca_project(run, catalog):
    assert_same_rows(
        run(features.pca_project),
        zip(catalog.ids, catalog.labels, *catalog.scores.T, strict=True),
    )


def test_feature_vectors(run, catalog):
    actual = [
        (*row[:2], *row[2], *row[3], *row[4])
        for row in collect_rows(run(features.feature_vectors))
    ]
    values = np.hstack(
        [catalog.features, catalog.features / catalog.deviations, catalog.scores]
    )
    assert_same_rows(actual, zip(catalog.ids, catalog.labels, *values.T, strict=True))


def test_cluster_map_density(run, catalog):
    cell_counts = Counter(
        map(tuple, np.floor(catalog.scores[:, :2] / 0.25).astype(int).tolist())
    )
    assert_same_rows(
        run(clusters.cluster_map_density),
        [(*cell, n) for cell, n in cell_counts.items()],
    )


def test_kmeans_fit_converges_with_low_cost(
    run, catalog, index_centroids, index_clusters
):
    costs = euclidean_distances(catalog.scores, index_centroids[index_clusters]) ** 2
    expected = [
        (
            cluster,
            int((index_clusters == cluster).sum()),
            costs[index_clusters == cluster].sum(),
        )
        for cluster in range(50)
    ]
    assert_same_rows(
        [(row[0], *row[7:]) for row in sorted(collect_rows(run(clusters.kmeans_fit)))],
        expected,
    )

    assert (
        costs.sum()
        <= 1.02
        * (
            euclidean_distances(catalog.scores, catalog.centroids[catalog.clusters])
            ** 2
        ).sum()
    )
    means = np.array(
        [
            catalog.scores[index_clusters == cluster].mean(axis=0)
            for cluster in range(50)
        ]
    )
    assert (nearest_centroid(catalog.scores, means) == index_clusters).mean() >= 0.97


def test_build_track_index(run, catalog, index_clusters):
    expected = zip(
        catalog.ids,
        catalog.labels,
        *catalog.scores.T,
        index_clusters.tolist(),
        strict=True,
    )
    assert_same_rows(run(clusters.build_track_index), expected)


def test_cluster_map(run, catalog, index_clusters):
    expected = zip(
        catalog.ids,
        catalog.labels,
        *catalog.scores.T[:2],
        index_clusters.tolist(),
        strict=True,
    )
    assert_same_rows(run(clusters.cluster_map), expected)


def test_reproducible_clusters(run, catalog):
    dists = euclidean_distances(catalog.scores, catalog.centroids[catalog.clusters])
    expected = zip(
        catalog.ids, catalog.labels, catalog.clusters.tolist(), dists, strict=True
    )
    assert_same_rows(run(clusters.reproducible_clusters), expected)


def test_cluster_count_sweep(run, catalog):
    expected = []
    for k in (10, 25, 50, 100):
        centroids = catalog.fixed_centroids(k)
        assignments = nearest_centroid(catalog.scores, centroids)
        sizes = list(Counter(assignments).values())
        cost = (euclidean_distances(catalog.scores, centroids[assignments]) ** 2).sum()
        expected.append(
            (k, len(sizes), max(sizes), cost, sum(size * size for size in sizes))
        )
    assert_same_rows(run(clusters.cluster_count_sweep), expected)


def test_cluster_profile(run, catalog):
    expected = []
    for cluster in set(catalog.clusters.tolist()):
        in_cluster = catalog.clusters == cluster
        dists = euclidean_distances(
            catalog.scores[in_cluster], catalog.centroids[cluster]
        )
        expected.append(
            (
                cluster,
                len(dists),
                dists.mean(),
                dists.max(),
                *catalog.features[in_cluster].mean(axis=0),
            )
        )
    assert_same_rows(run(clusters.cluster_profile), expected)


def test_cluster_silhouette_matches_pairwise_computation(run, catalog):
    sizes = np.bincount(catalog.clusters)
    silhouettes = defaultdict(list)
    for point, own_cluster in zip(
        catalog.scores, catalog.clusters.tolist(), strict=True
    ):
        sq_dist_sums = np.bincount(
            catalog.clusters, euclidean_distances(catalog.scores, point) ** 2
        )
        intra_dist = sq_dist_sums[own_cluster] / max(sizes[own_cluster] - 1, 1)
        inter_dist = min(
            sq_dist_sums[other] / sizes[other]
            for other in np.flatnonzero(sizes)
            if other != own_cluster
        )
        silhouettes[own_cluster].append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if sizes[own_cluster] > 1
            else 0.0
        )
    expected = [
        (cluster, len(values), np.mean(values))
        for cluster, values in silhouettes.items()
    ]
    assert_same_rows(run(clusters.cluster_silhouette), expected)


def test_cluster_top_genres(run, catalog):
    expected = []
    for cluster in set(catalog.clusters.tolist()):
        members = np.flatnonzero(catalog.clusters == cluster)
        counts = Counter(genre for row in members for genre in catalog.genres[row])
        top_genres = sorted(
            counts, key=lambda genre, counts=counts: (-counts[genre], genre)
        )[:3]
        expected += [
            (cluster, rank, genre, counts[genre], counts[genre] / len(members))
            for rank, genre in enumerate(top_genres)
        ]
    assert_same_rows(run(clusters.cluster_top_genres), expected)


def test_ambiguous_labels(run, catalog):
    rows_by_label = defaultdict(list)
    for row, label in enumerate(catalog.labels):
        rows_by_label[label].append(row)
    expected = [
        (
            label,
            len(ids),
            len(rows),
            min(ids),
            euclidean_distances(catalog.scores[rows], catalog.scores[rows[0]]).max(),
        )
        for label, rows in rows_by_label.items()
        if len(ids := {catalog.ids[row] for row in rows}) > 1
    ]
    assert_same_rows(run(recommendations.ambiguous_labels), expected)


def test_recommend_single_song(run, favourite):
    song, cluster, tracks = favourite
    expected = [
        (song, rank, label, track_id, dist, cluster)
        for rank, track_id, label, dist in tracks
    ]
    assert_same_rows(run(recommendations.recommend), expected)


def test_cluster_candidates(run, catalog, index_clusters, favourite):
    song, cluster, _ = favourite
    seed = catalog.seed_of_label[song]
    candidates = catalog.by_distance(catalog.scores[seed], index_clusters == cluster)
    expected = [
        (song, catalog.ids[seed], label, track_id, dist, cluster)
        for track_id, label, dist in candidates
    ]
    assert_same_rows(run(recommendations.cluster_candidates), expected)


def test_recommend_playlist(run, catalog, favourite):
    song, _, tracks = favourite
    expected = [
        (song, rank, track_id, dist, *catalog.covers.get(track_id, (None, None)))
        for rank, track_id, _, dist in tracks
    ]
    assert_same_rows(run(recommendations.recommend_playlist), expected)


def test_recommend_count(run, catalog, favourite):
    song, _, tracks = favourite
    count_with_metadata = sum(
        track_id in catalog.covers for _, track_id, _, _ in tracks
    )
    assert_same_rows(
        run(recommendations.recommend_count), [(song, len(tracks), count_with_metadata)]
    )


def test_recommend_batch(run, catalog, index_clusters):
    assert_same_rows(
        run(recommendations.recommend_batch), catalog.requested_lists(index_clusters)
    )


def test_recommend_reproducible(run, catalog):
    assert_same_rows(
        run(recommendations.recommend_reproducible),
        catalog.requested_lists(catalog.clusters),
    )


def test_recommend_exact(run, catalog):
    assert_same_rows(
        run(recommendations.recommend_exact), catalog.requested_lists(None)
    )


def test_recommend_other_songs(run, catalog):
    expected = []
    for song in catalog.requested:
        seed, nearest_by_label = catalog.seed_of_label[song], {}
        for track_id, label, dist in catalog.by_distance(
            catalog.scores[seed], catalog.clusters == catalog.clusters[seed]
        ):
            if track_id != catalog.ids[seed] and label != song:
                nearest_by_label.setdefault(label, (track_id, label, dist))
        expected += [
            (song, rank, catalog.ids[seed], *rest)
            for rank, *rest in rank_first_ten(nearest_by_label.values())
        ]
    assert_same_rows(run(recommendations.recommend_other_songs), expected)


def test_recommend_all_tracks(run, catalog, index_clusters):
    expected = [
        (seed_id, rank, int(index_clusters[seed]), track_id, dist)
        for seed_id, seed in catalog.seed_of_id.items()
        for rank, track_id, _, dist in catalog.top_ten(seed, index_clusters)
    ]
    assert_same_rows(run(recommendations.recommend_all_tracks), expected)


def test_recommend_approximate_meets_error_bound_and_recall(run, catalog):
    results = sorted(collect_rows(run(recommendations.recommend_approximate)))
    rows_by_id = defaultdict(list)
    for row, track_id in enumerate(catalog.ids):
        rows_by_id[track_id].append(row)
    for seed_id, _, track_id, dist in results:
        track_dists = euclidean_distances(
            catalog.scores[rows_by_id[track_id]],
            catalog.scores[catalog.seed_of_id[seed_id]],
        )
        assert np.abs(track_dists - dist).min() < 1e-9
    pair_counts = Counter((seed_id, track_id) for seed_id, _, track_id, _ in results)
    assert all(
        count <= len(rows_by_id[track_id])
        for (_, track_id), count in pair_counts.items()
    )

    approx_dists = np.array([row[3] for row in results])
    seeds = [seed for _, seed in sorted(catalog.seed_of_id.items())]
    exact_dists = np.array(
        [
            np.sort(euclidean_distances(catalog.scores, catalog.scores[seed]))[:10]
            for seed in seeds
        ]
    )
    approx_dists = approx_dists.reshape(exact_dists.shape)
    assert (approx_dists >= exact_dists - 1e-9).all() and (
        approx_dists <= 1.5 * exact_dists + 1e-9
    ).all()
    assert (approx_dists <= exact_dists[:, -1:] + 1e-9).mean() >= 0.97


def test_listener_playlists(run, catalog):
    labels_by_listener = defaultdict(set)
    for _, listener, label in catalog.requests:
        labels_by_listener[listener].add(label)
    labels_by_listener.pop(None)
    expected = []
    for listener, labels in labels_by_listener.items():
        profile_vector = catalog.scores[
            [catalog.seed_of_label[label] for label in labels]
        ].mean(axis=0)
        cluster = int(euclidean_distances(catalog.centroids, profile_vector).argmin())
        candidates = [
            row
            for row in catalog.by_distance(profile_vector, catalog.clusters == cluster)
            if row[1] not in labels
        ]
        expected += [
            (listener, rank, cluster, *rest)
            for rank, *rest in rank_first_ten(candidates)
        ]
    assert_same_rows(run(recommendations.listener_playlists), expected)


def test_cluster_search_recall(run, catalog):
    expected = []
    for song in catalog.requested:
        seed = catalog.seed_of_label[song]
        exact_results, cluster_results = catalog.top_ten(seed), catalog.top_ten(
            seed, catalog.clusters
        )
        hits = sum(row[3] <= exact_results[-1][3] + 1e-9 for row in cluster_results)
        expected.append(
            (
                song,
                len(exact_results),
                len(cluster_results),
                hits,
                hits / len(exact_results),
            )
        )
    assert_same_rows(run(recommendations.cluster_search_recall), expected)


def test_recommendation_exposure(run, catalog):
    label_by_request = {request_id: label for request_id, _, label in catalog.requests}
    impressions = {track_id: [] for track_id in catalog.ids}
    for request_id, rank, seed_id, track_id, *_ in catalog.playlists(catalog.clusters):
        if track_id != seed_id:
            impressions[track_id].append(
                (request_id, label_by_request[request_id], rank)
            )
    expected = [
        (
            track_id,
            len({row[0] for row in rows}),
            len({row[1] for row in rows}),
            min((row[2] for row in rows), default=None),
        )
        for track_id, rows in impressions.items()
    ]
    assert_same_rows(run(recommendations.recommendation_exposure), expected)


def test_recommendation_genre_agreement(run, catalog):
    lead_artists = ["".join(artist) for artist in catalog.leads]
    matches_by_rank = defaultdict(list)
    sorted_rows = sorted(
        range(len(lead_artists)),
        key=lambda row: (catalog.ids[row], *catalog.features[row], lead_artists[row]),
    )
    seed_by_label = {catalog.labels[row]: row for row in reversed(sorted_rows)}
    for seed in map(seed_by_label.get, catalog.requested):
        rows = np.flatnonzero(catalog.clusters == catalog.clusters[seed])
        candidates = zip(
            euclidean_distances(catalog.scores[rows], catalog.scores[seed]),
            rows,
            strict=True,
        )
        top_ten = rank_first_ten(
            sorted(
                (dist, catalog.ids[row], catalog.labels[row], lead_artists[row])
                for dist, row in candidates
            )
        )
        for rank, _, track_id, _, artist in top_ten:
            seed_genres = catalog.genres_of_artist[lead_artists[seed]]
            track_genres = catalog.genres_of_artist[artist]
            if track_id != catalog.ids[seed] and seed_genres and track_genres:
                matches_by_rank[rank].append(bool(seed_genres & track_genres))
    expected = [
        (rank, len(matches), sum(matches), np.mean(matches))
        for rank, matches in matches_by_rank.items()
    ]
    assert_same_rows(run(recommendations.recommendation_genre_agreement), expected)


def test_similar_artists(run, catalog):
    rows_by_artist = defaultdict(list)
    for row, artists in enumerate(catalog.credits):
        for artist in artists:
            rows_by_artist[artist].append(row)
    artist_vectors = np.array(
        [catalog.scores[rows].mean(axis=0) for rows in rows_by_artist.values()]
    )
    expected = []
    for artist, vector in zip(rows_by_artist, artist_vectors, strict=True):
        neighbours = sorted(
            zip(
                euclidean_distances(artist_vectors, vector).round(10).tolist(),
                rows_by_artist,
                strict=True,
            )
        )
        expected += [
            (artist, *row)
            for row in rank_first_ten(
                (name, dist) for dist, name in neighbours if name != artist
            )
        ]
    assert_same_rows(run(similarity.similar_artists), expected)


def test_stream_score_tracks(run, catalog):
    rows, scores = catalog.scored(
        COMPLETE_UPDATES_SQL, "update_id", "id", SONG_LABEL_SQL
    )
    assignments = nearest_centroid(scores, catalog.centroids)
    expected = zip(
        *zip(*rows, strict=True),
        assignments.tolist(),
        euclidean_distances(scores, catalog.centroids[assignments]),
        strict=True,
    )
    assert_same_rows(run(streams.stream_score_tracks), expected)


def test_stream_recommend_requests(run, catalog):
    expected = [
        (request_id, rank, track_id, *rest)
        for request_id, rank, _, track_id, _, *rest in catalog.playlists(
            catalog.clusters
        )
    ]
    assert_same_rows(run(streams.stream_recommend_requests), expected)
