"""Nearest-neighbour search over artists and externally supplied embeddings."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.vectors import is_complete_vector, mean_vector
from tonearm.operators import kmeans
from tonearm.operators.neighbours import VECTOR, NeighbourIndex
from tonearm.operators.pca import score_names
from tonearm.operators.ranking import RANK, top_n_per_group
from tonearm.plans.artists import explode_artists
from tonearm.sources.literals import create_local_dataframe
from tonearm.sources.scratch import materialize

# Mathematically equal means can differ by floating-point error, which must not affect the ranking.
ROUNDING_TOLERANCE = 1e-12

# Broadcast up to this many centroids. Above the limit, fall back to the nearest-neighbour join.
MAX_BROADCAST_CENTROIDS = 4096


def find_similar_artists(scored: DataFrame, k: int = 10) -> DataFrame:
    """Return each artist's `k` nearest other artists by mean PCA scores. Requires the artist list column."""
    score_cols = score_names(scored)
    mean_scores = F.array(*(F.avg(name) for name in score_cols))
    artist_vectors = materialize(
        explode_artists(scored).groupBy("artist").agg(mean_scores.alias(VECTOR)),
        "positions",
    )
    candidates = artist_vectors.withColumnRenamed("artist", "similar_artist")
    # Fetch one extra neighbour because the results usually include a self-match.
    index = NeighbourIndex(candidates, ["similar_artist"], len(score_cols), k + 1)
    neighbours = index.search(artist_vectors, tie_tolerance=ROUNDING_TOLERANCE)
    return top_n_per_group(
        neighbours.filter(F.col("artist") != F.col("similar_artist")),
        ["artist"],
        [RANK],
        k,
    )


def select_valid_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """Return `vec_id`, `label` and a double-precision `vector` for rows with a complete `embedding`."""
    valid = embeddings.filter(is_complete_vector(F.col("embedding"), dimensions))
    return valid.select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias(VECTOR)
    )


def search_supplied_index(
    embeddings: DataFrame, dimensions: int, k: int = 10
) -> DataFrame:
    """Return each labelled vector's `k` nearest neighbours with the same label, including self-matches."""
    vectors = select_valid_vectors(embeddings, dimensions).filter(
        F.col("label").isNotNull()
    )
    index = NeighbourIndex(vectors, ["vec_id"], dimensions, k, within="label")
    return index.search(vectors.withColumnRenamed("vec_id", "seed_id")).drop("label")


def assign_to_centroids(
    embeddings: DataFrame, dimensions: int, max_shipped: int = MAX_BROADCAST_CENTROIDS
) -> DataFrame:
    """Assign each vector to the nearest label centroid. `moved` is true if `cluster` differs from `label`."""
    vectors = select_valid_vectors(embeddings, dimensions)
    labelled = vectors.filter(F.col("label").isNotNull()).withColumnRenamed(
        "label", "cluster"
    )
    centroids = labelled.groupBy("cluster").agg(
        mean_vector(VECTOR, dimensions).alias(VECTOR)
    )
    centroid_rows = centroids.orderBy("cluster").take(max_shipped + 1)
    if len(centroid_rows) > max_shipped:
        nearest = NeighbourIndex(
            materialize(centroids, "centroids"), ["cluster"], dimensions, k=1
        ).search(vectors)
    else:
        assignments = kmeans.assign_clusters(
            vectors,
            F.col(VECTOR),
            np.array([row[VECTOR] for row in centroid_rows]),
            "number",
        )
        lookup_rows = enumerate(row.cluster for row in centroid_rows)
        cluster_lookup = create_local_dataframe(
            embeddings.sparkSession, lookup_rows, "number int, cluster int"
        )
        nearest = assignments.join(F.broadcast(cluster_lookup), "number", "left")
    is_reassigned = ~F.col("label").eqNullSafe(F.col("cluster"))
    return nearest.select(
        "vec_id", "label", "cluster", "dist", is_reassigned.alias("moved")
    )
