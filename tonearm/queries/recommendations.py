"""Recommendation queries for a single song, all requested songs, listeners and the full catalog."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.jobs.documents import read_metadata
from tonearm.jobs.index import load_index, precompute_recommendations
from tonearm.plans import evaluation, recommendations, seeds
from tonearm.plans.model import (
    DEFAULT_MODEL_SETTINGS,
    DETERMINISTIC_MODEL_SETTINGS,
    fit_track_model,
)
from tonearm.queries.inputs import (
    save_scratch_index,
    build_model_input,
    load_prepared_tracks,
    save_scratch_metadata,
    build_scored_tracks,
    materialize_track_index,
)
from tonearm.queries.sql_views import PREPARED_CTE
from tonearm.schema import ARTIST_LIST
from tonearm.sources.parquet import read_table
from tonearm.sources.scratch import materialize, new_scratch_path


def seed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to the seed track for its recommendations."""
    return seeds.resolve_requests(
        load_prepared_tracks(spark, data_dir), _read_requests(spark, data_dir)
    )


SEED_LOOKUP_SQL = f"""
WITH {PREPARED_CTE}
SELECT request_id, artists_song, min(id) AS seed_id, count(id) AS matches
FROM (SELECT DISTINCT request_id, artists_song FROM song_requests) LEFT JOIN prepared USING (artists_song)
GROUP BY request_id, artists_song
"""


def label_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a likely correction for each requested label that matches no track."""
    return seeds.suggest_labels(
        load_prepared_tracks(spark, data_dir), _read_requests(spark, data_dir)
    )


def ambiguous_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels shared by multiple tracks, with the distance between those tracks."""
    return seeds.find_ambiguous_labels(build_scored_tracks(spark, data_dir))


def cluster_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track in the most requested song's cluster, with its distance to that song."""
    return recommendations.get_cluster_candidates(
        *_get_index_and_top_label(spark, data_dir)
    )


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most requested song's ten nearest in-cluster neighbors, served from a saved index."""
    return recommendations.recommend(*_get_index_and_top_label(spark, data_dir))


def recommend_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations for the most requested song, with titles and cover URLs."""
    return _build_most_requested_playlist(spark, data_dir).select(
        "seed_label", "rank", "id", "dist", "title", "cover_url"
    )


def recommend_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the most requested song's recommendations that have a metadata document."""
    return recommendations.count_tracks_with_metadata(
        _build_most_requested_playlist(spark, data_dir)
    )


def recommend_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-cluster recommendations for each requested song."""
    index = materialize_track_index(spark, data_dir, DEFAULT_MODEL_SETTINGS)
    return recommendations.recommend_requested(index, _read_requests(spark, data_dir))


def recommend_reproducible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-cluster recommendations for each requested song, using the deterministic model."""
    index = materialize_track_index(spark, data_dir, DETERMINISTIC_MODEL_SETTINGS)
    return recommendations.recommend_requested(index, _read_requests(spark, data_dir))


def recommend_other_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deterministic recommendations, excluding the requested song and deduplicating releases by song."""
    index = materialize_track_index(spark, data_dir, DETERMINISTIC_MODEL_SETTINGS)
    return recommendations.recommend_other_songs(index, _read_requests(spark, data_dir))


def recommend_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten exact nearest neighbors of each requested song across all clusters."""
    return recommendations.recommend_exact(
        build_scored_tracks(spark, data_dir), _read_requests(spark, data_dir)
    )


def recommend_all_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute in-cluster recommendations for every track and return the saved table."""
    return precompute_recommendations(
        materialize_track_index(spark, data_dir, DEFAULT_MODEL_SETTINGS),
        new_scratch_path(spark, "lists"),
    )


def recommend_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbors of each track, regardless of cluster."""
    return recommendations.recommend_approximate(build_scored_tracks(spark, data_dir))


def listener_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deterministic, personalized playlist for each listener."""
    prepared = build_model_input(spark, data_dir)
    model = fit_track_model(prepared, DETERMINISTIC_MODEL_SETTINGS)
    index = materialize(model.place(prepared), "index")
    return recommendations.build_listener_playlists(
        index, model, _read_requests(spark, data_dir)
    )


def cluster_search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recall of deterministic in-cluster search against exact search for each requested song."""
    index = materialize_track_index(spark, data_dir, DETERMINISTIC_MODEL_SETTINGS)
    requests = _read_requests(spark, data_dir)
    exact_neighbors = recommendations.recommend_exact(index, requests)
    return evaluation.compute_recall(
        exact_neighbors, recommendations.recommend_requested(index, requests)
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the impressions each track would get if every request were served deterministic recommendations."""
    index = materialize_track_index(spark, data_dir, DETERMINISTIC_MODEL_SETTINGS)
    requests = _read_requests(spark, data_dir)
    return evaluation.compute_track_exposure(
        index, recommendations.recommend_requested(index, requests), requests
    )


def recommendation_genre_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per rank, how often deterministic recommendations share a genre with the requested song's lead artist."""
    index = materialize_track_index(
        spark, data_dir, DETERMINISTIC_MODEL_SETTINGS, ARTIST_LIST
    )
    return evaluation.compute_genre_agreement(
        index,
        _read_requests(spark, data_dir),
        read_table(spark, data_dir, "artist_genres"),
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_requests")


def _get_index_and_top_label(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str | None]:
    index = load_index(spark, save_scratch_index(spark, data_dir)).tracks()
    return index, seeds.most_requested_label(index, _read_requests(spark, data_dir))


def _build_most_requested_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    index, label = _get_index_and_top_label(spark, data_dir)
    return recommendations.build_playlist(
        index, read_metadata(spark, save_scratch_metadata(spark, data_dir)), label
    )
