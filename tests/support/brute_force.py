"""Single-machine, brute-force reference implementation of the model and its nearest-neighbour searches."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable
from functools import cache, cached_property

import numpy as np

from tests.support.compare import duck
from tonearm.queries.sql_views import GENRE_PAIRS_CTE, METADATA_CTE, PREPARED_CTE
from tonearm.schema import FEATURES, TRACK_ORDER


def euclidean_distances(points: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - target) ** 2).sum(axis=-1))


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return euclidean_distances(points[:, None], centroids).argmin(axis=1)


def run_lloyd_kmeans(
    points: np.ndarray, initial_centroids: np.ndarray, iterations: int = 20
) -> np.ndarray:
    centroids = initial_centroids.copy()
    for _ in range(iterations):
        clusters = nearest_centroid(points, centroids)
        for cluster in set(clusters):
            centroids[cluster] += (
                points[clusters == cluster] - centroids[cluster]
            ).mean(axis=0)
    return centroids


@cache
class Catalog:
    """In-memory catalog of a data directory's prepared tracks, indexed by position in `TRACK_ORDER`."""

    def __init__(self, data_dir: str):
        self.sql = duck(data_dir).sql
        columns = ", ".join([*TRACK_ORDER, "credits"])
        rows = self.sql(
            f"WITH {PREPARED_CTE} SELECT {columns} FROM prepared ORDER BY ALL"
        ).fetchall()
        self.ids = [row[0] for row in rows]
        self.labels = [row[1] for row in rows]
        self.credits = [set(row[-1]) for row in rows]
        self.leads = [row[-1][:1] for row in rows]
        self.features = np.array([row[2:-1] for row in rows], dtype=float)
        self.deviations = self.features.std(axis=0, ddof=1)

        _, singular_values, axes = np.linalg.svd(
            np.cov((self.features / self.deviations).T)
        )
        self.shares = singular_values / singular_values.sum()
        self.loadings = np.array(
            [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:6]]
        )
        self.scores = self.project(self.features)

        self.seed_of_label = {
            label: i for i, label in reversed(list(enumerate(self.labels)))
        }
        self.seed_of_id = {
            track_id: i for i, track_id in reversed(list(enumerate(self.ids)))
        }
        requests = self.sql(
            "SELECT DISTINCT request_id, listener_id, artists_song FROM song_requests"
        ).fetchall()
        self.requests = [
            request for request in requests if request[2] in self.seed_of_label
        ]
        self.requested = sorted({label for _, _, label in self.requests})

    def project(self, features: np.ndarray) -> np.ndarray:
        return ((features / self.deviations)[:, None] * self.loadings).sum(axis=2)

    def fixed_centroids(self, k: int) -> np.ndarray:
        ids = sorted(
            self.seed_of_id,
            key=lambda track_id: hashlib.md5(track_id.encode()).hexdigest(),
        )
        return run_lloyd_kmeans(
            self.scores,
            self.scores[[self.seed_of_id[track_id] for track_id in ids[:k]]],
        )

    @cached_property
    def centroids(self) -> np.ndarray:
        return self.fixed_centroids(50)

    @cached_property
    def clusters(self) -> np.ndarray:
        return nearest_centroid(self.scores, self.centroids)

    @cached_property
    def covers(self) -> dict[str, tuple]:
        documents = self.sql(
            f"WITH {METADATA_CTE} SELECT id, title, cover_url FROM metadata"
        ).fetchall()
        return {
            track_id: (title, cover_url) for track_id, title, cover_url in documents
        }

    @cached_property
    def genres_of_artist(self) -> dict[str, set[str]]:
        genres_by_artist = defaultdict(set)
        for artist, genre in self.sql(f"WITH {GENRE_PAIRS_CTE} FROM pairs").fetchall():
            genres_by_artist[artist].add(genre)
        return genres_by_artist

    @cached_property
    def genres(self) -> list[set[str]]:
        return [
            {genre for artist in artists for genre in self.genres_of_artist[artist]}
            for artists in self.credits
        ]

    def scored(self, query: str, *columns: str) -> tuple[list[tuple], np.ndarray]:
        """Return the given `columns` and the PCA scores of the prepared rows selected by `query`."""
        rows = self.sql(
            f"SELECT {', '.join([*columns, *FEATURES])} FROM ({query})"
        ).fetchall()
        features = np.array([row[len(columns) :] for row in rows], dtype=float)
        return [row[: len(columns)] for row in rows], self.project(features)

    def by_distance(
        self, target: np.ndarray, mask: np.ndarray | None = None
    ) -> Iterable[tuple[str, str, float]]:
        """Return (id, label, distance) for each track, nearest first, optionally filtered by `mask`."""
        indices = np.arange(len(self.ids)) if mask is None else np.flatnonzero(mask)
        distances = euclidean_distances(self.scores[indices], target)
        return (
            (self.ids[indices[i]], self.labels[indices[i]], float(distances[i]))
            for i in np.argsort(distances, kind="stable")
        )

    def top_ten(
        self, seed: int, clusters: np.ndarray | None = None
    ) -> list[tuple[int, str, str, float]]:
        """Return (rank, id, label, distance) for the ten tracks nearest `seed`, within its cluster if `clusters` is given."""
        return rank_first_ten(
            self.by_distance(
                self.scores[seed],
                None if clusters is None else clusters == clusters[seed],
            )
        )

    def requested_lists(self, clusters: np.ndarray | None) -> list[tuple]:
        seeds = [self.seed_of_label[label] for label in self.requested]
        return [
            (self.labels[seed], rank, self.ids[seed], *rest)
            for seed in seeds
            for rank, *rest in self.top_ten(seed, clusters)
        ]

    def playlists(self, clusters: np.ndarray) -> list[tuple]:
        """Return playlist rows as (request id, rank, seed id, track id, label, distance, title, cover URL)."""
        return [
            (
                request_id,
                rank,
                self.ids[seed],
                track_id,
                label,
                dist,
                *self.covers.get(track_id, (None, None)),
            )
            for request_id, seed in (
                (request[0], self.seed_of_label[request[2]])
                for request in self.requests
            )
            for rank, track_id, label, dist in self.top_ten(seed, clusters)
        ]


def rank_first_ten(rows: Iterable[tuple]) -> list[tuple]:
    return [(rank, *row) for rank, row in zip(range(10), rows, strict=False)]
