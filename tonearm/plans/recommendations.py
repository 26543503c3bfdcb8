"""Recommend the nearest neighbours of a seed track in principal component space.

`index_df` holds prepared tracks with their PCA scores and cluster; `projected_df` does not need the cluster.
Both are read more than once, so pass table scans. Recommendations are ranked from 0 by distance, with ties
broken by id and label.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.hashes import set_digest
from tonearm.functions.vectors import euclidean_distance, mean_vector
from tonearm.operators import kmeans
from tonearm.operators.joins import prefilter_for_join, lookup_join
from tonearm.operators.neighbours import (
    VECTOR,
    AnyCandidate,
    NeighbourIndex,
    NotBarred,
    OtherKinds,
)
from tonearm.operators.pca import score_names
from tonearm.operators.ranking import RANK, limit_per_group, top_n
from tonearm.plans.metadata import with_metadata
from tonearm.plans.model import TrackModel
from tonearm.plans.seeds import (
    SEED_ID,
    SEED_LABEL,
    as_seeds,
    deduplicate_requests,
    requested_seeds,
    track_seeds,
)
from tonearm.schema import CLUSTER, LABEL, TRACK_ORDER
from tonearm.sources.literals import create_local_dataframe
from tonearm.sources.lookups import prefilter_by_join_keys
from tonearm.sources.scratch import materialize

DEFAULT_TOP_K = 10

# Allows a returned distance to exceed the exact one by up to 50%. Recall is still about 99%.
APPROXIMATION_SLACK = 0.5

_RECOMMENDATION_COLUMNS = [SEED_LABEL, RANK, SEED_ID, "id", LABEL, "dist"]


def get_cluster_candidates(
    index_df: DataFrame, song: str | None, by: str = LABEL
) -> DataFrame:
    """Return all tracks in a song's cluster with their `dist` to the song, or no rows if the song is unknown.

    `song` is a label, or a track id with `by="id"`. For a persisted index, only that cluster is searched.
    """
    seed_df = as_seeds(
        index_df.filter(F.col(by) == F.lit(song)).orderBy(*TRACK_ORDER).limit(1)
    )
    # Filtering on the seed's cluster as a literal prunes both the base and the deltas of a refreshed index.
    seed_rows = seed_df.collect()
    score_cols = score_names(index_df)
    cluster_df = index_df.filter(
        F.col(CLUSTER).isin([row[CLUSTER] for row in seed_rows])
    )
    seed_df = F.broadcast(
        create_local_dataframe(index_df.sparkSession, seed_rows, seed_df.schema)
    )
    candidates_df = cluster_df.select(
        "id", LABEL, CLUSTER, F.array(*score_cols).alias("scores")
    ).join(seed_df, CLUSTER)
    dist = euclidean_distance("scores", VECTOR, len(score_cols))
    return candidates_df.select(
        SEED_LABEL, SEED_ID, LABEL, "id", dist.alias("dist"), CLUSTER
    )


def recommend(
    index_df: DataFrame,
    song: str | None,
    k: int = DEFAULT_TOP_K,
    *,
    by: str = LABEL,
    include_seed: bool = True,
) -> DataFrame:
    """Return a song's `k` nearest tracks from `get_cluster_candidates`."""
    candidates_df = get_cluster_candidates(index_df, song, by)
    if not include_seed:
        candidates_df = candidates_df.filter(F.col("id") != F.col(SEED_ID))
    return top_n(candidates_df, ["dist", "id", LABEL], k).select(
        SEED_LABEL, RANK, LABEL, "id", "dist", CLUSTER
    )


def build_playlist(
    index_df: DataFrame,
    metadata_df: DataFrame,
    label: str | None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return a song's recommendations in rank order, enriched with `has_document`, `title` and `cover_url`."""
    recommendations_df = recommend(index_df, label, k)
    tracks = recommendations_df.collect()
    # Pass the ids (at most k) as literals so the filter is pushed down to the persisted metadata scan.
    filtered_metadata_df = metadata_df.filter(
        F.col("id").isin([track.id for track in tracks])
    ).limit(k)
    return (
        with_metadata(
            create_local_dataframe(
                index_df.sparkSession, tracks, recommendations_df.schema
            ),
            filtered_metadata_df,
        )
        .orderBy(RANK)
        .limit(k)
    )


def count_tracks_with_metadata(playlists_df: DataFrame) -> DataFrame:
    """Count each seed's recommended tracks (`recommended`) and those with a metadata document (`n`)."""
    return playlists_df.groupBy(SEED_LABEL).agg(
        F.count("*").alias("recommended"), F.count_if("has_document").alias("n")
    )


def build_neighbour_index(
    projected_df: DataFrame,
    k: int = DEFAULT_TOP_K,
    *,
    columns: Sequence[str] = ("id", LABEL),
    within: str | None = CLUSTER,
    rule: AnyCandidate | None = None,
) -> NeighbourIndex:
    """Index tracks for batch nearest-neighbour search. Pass `within=None` to search across clusters."""
    score_cols = score_names(projected_df)
    candidates_df = projected_df.withColumn(VECTOR, F.array(*score_cols))
    return NeighbourIndex(
        candidates_df, columns, len(score_cols), k, within=within, rule=rule
    )


def recommend_requested(
    index_df: DataFrame, requests_df: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return within-cluster recommendations for each distinct requested label."""
    return (
        build_neighbour_index(index_df, k)
        .search(requested_seeds(index_df, requests_df))
        .select(_RECOMMENDATION_COLUMNS)
    )


def recommend_exact(
    projected_df: DataFrame, requests_df: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the exact `k` nearest neighbours in the whole catalogue for each distinct requested label."""
    return (
        build_neighbour_index(projected_df, k, within=None)
        .search(requested_seeds(projected_df, requests_df))
        .select(_RECOMMENDATION_COLUMNS)
    )


def recommend_other_songs(
    index_df: DataFrame, requests_df: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return within-cluster recommendations, excluding the requested song and keeping at most one release per song."""
    rule = OtherKinds(
        kind=LABEL, identity="id", seed_kind=SEED_LABEL, seed_identity=SEED_ID
    )
    return (
        build_neighbour_index(index_df, k, rule=rule)
        .search(requested_seeds(index_df, requests_df))
        .select(_RECOMMENDATION_COLUMNS)
    )


def recommend_all_tracks(index_df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return within-cluster recommendations for each distinct track id."""
    neighbours_df = build_neighbour_index(index_df, k, columns=["id"]).search(
        track_seeds(index_df)
    )
    return neighbours_df.select(SEED_ID, RANK, CLUSTER, "id", "dist")


def recommend_approximate(
    projected_df: DataFrame, k: int = DEFAULT_TOP_K, slack: float = APPROXIMATION_SLACK
) -> DataFrame:
    """Return `k` approximate nearest neighbours in the whole catalogue for each distinct track id.

    Each distance is at most `1 + slack` times that of the exact neighbour at the same rank.
    """
    neighbours_df = build_neighbour_index(
        projected_df, k, columns=["id"], within=None
    ).search(track_seeds(projected_df), slack=slack)
    return neighbours_df.select(SEED_ID, RANK, "id", "dist")


def build_request_playlists(
    index_df: DataFrame,
    neighbour_index: NeighbourIndex,
    metadata_df: DataFrame,
    requests_df: DataFrame,
) -> DataFrame:
    """Build a playlist with titles and cover URLs for each distinct request, searching each label only once."""
    seeds_df = requested_seeds(
        prefilter_by_join_keys(index_df, requests_df, LABEL), requests_df
    )
    recommendations_df = materialize(
        neighbour_index.search(seeds_df).select(_RECOMMENDATION_COLUMNS), "lists"
    )
    filtered_metadata_df = prefilter_by_join_keys(metadata_df, recommendations_df, "id")
    if filtered_metadata_df is metadata_df:
        # Fall back when there are too many ids to broadcast directly.
        filtered_metadata_df = prefilter_for_join(metadata_df, recommendations_df, "id")
    playlists_df = materialize(
        with_metadata(recommendations_df, filtered_metadata_df), "playlists"
    )
    joined_df = lookup_join(
        deduplicate_requests(requests_df).withColumnRenamed(LABEL, SEED_LABEL),
        playlists_df,
        SEED_LABEL,
    )
    return joined_df.select(
        "request_id", RANK, SEED_ID, "id", LABEL, "dist", "title", "cover_url"
    )


def build_listener_playlists(
    index_df: DataFrame,
    model: TrackModel,
    requests_df: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend the tracks nearest to each listener's profile vector, excluding songs they already requested.

    The profile is the mean seed vector of their distinct requests, and the search is limited to its cluster.
    Listeners who requested the same set of songs, which is common for popular songs, share one search.
    """
    history_df = materialize(
        requests_df.select("listener_id", LABEL).dropna().distinct(), "asked"
    )
    seeds_df = requested_seeds(index_df, history_df).select(
        F.col(SEED_LABEL).alias(LABEL), VECTOR
    )
    profile_exprs = [
        mean_vector(VECTOR, len(model.projection.score_names)).alias(VECTOR),
        set_digest(LABEL).alias("songs"),
    ]
    profiles_df = materialize(
        lookup_join(history_df, seeds_df, LABEL)
        .groupBy("listener_id")
        .agg(*profile_exprs),
        "tastes",
    )

    distinct_profiles_df = limit_per_group(profiles_df, ["songs"], ["listener_id"])
    clustered_df = kmeans.assign_clusters(
        distinct_profiles_df, F.col(VECTOR), model.centroids, CLUSTER
    ).drop("dist")
    neighbours_df = build_neighbour_index(
        index_df, k, rule=NotBarred(history_df, seed_key="listener_id", column=LABEL)
    ).search(clustered_df)
    playlists_df = lookup_join(
        profiles_df.select("listener_id", "songs"),
        neighbours_df.drop("listener_id"),
        "songs",
    )
    return playlists_df.select("listener_id", RANK, CLUSTER, "id", LABEL, "dist")
