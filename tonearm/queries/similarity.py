"""Queries for artist similarity and vector search over an externally built index (`embeddings`)."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.plans import similarity
from tonearm.queries.inputs import build_scored_tracks
from tonearm.schema import ARTIST_LIST
from tonearm.sources.parquet import read_repartitioned, read_table

EMBEDDING_DIMENSIONS = 64

_VALID_VECTORS_CTE = f"""usable AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len(embedding) = {EMBEDDING_DIMENSIONS}
      AND len([x FOR x IN embedding IF isfinite(x)]) = {EMBEDDING_DIMENSIONS}
)"""


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten other artists most similar to each artist, based on their mean track features."""
    return similarity.find_similar_artists(
        build_scored_tracks(spark, data_dir, ARTIST_LIST)
    )


def search_supplied_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest in-cluster neighbors of each supplied vector."""
    return similarity.search_supplied_index(
        read_table(spark, data_dir, "embeddings"), EMBEDDING_DIMENSIONS
    )


SEARCH_SUPPLIED_INDEX_SQL = f"""
WITH {_VALID_VECTORS_CTE},
measured AS (
    SELECT seed.vec_id AS seed_id, other.vec_id, list_distance(seed.vector, other.vector) AS dist
    FROM usable seed JOIN usable other USING (label)
)
SELECT seed_id, CAST(row_number() OVER (PARTITION BY seed_id ORDER BY dist, vec_id) - 1 AS INTEGER) AS rank,
       vec_id, dist
FROM measured QUALIFY rank < 10
"""


def assign_to_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each supplied vector to its nearest centroid and flag whether its cluster changed."""
    return similarity.assign_to_centroids(
        read_repartitioned(spark, data_dir, "embeddings"), EMBEDDING_DIMENSIONS
    )


ASSIGN_TO_CENTROIDS_SQL = f"""
WITH {_VALID_VECTORS_CTE},
coordinates AS (SELECT vec_id, label, generate_subscripts(vector, 1) AS axis, unnest(vector) AS x FROM usable),
centroids AS (SELECT label AS cluster, axis, avg(x) AS mean FROM coordinates WHERE label IS NOT NULL GROUP BY ALL),
measured AS (
    SELECT vec_id, label, cluster, sqrt(sum((x - mean) ^ 2)) AS dist
    FROM coordinates JOIN centroids USING (axis) GROUP BY ALL
)
SELECT *, label IS DISTINCT FROM cluster AS moved
FROM measured QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY dist, cluster) = 1
"""
