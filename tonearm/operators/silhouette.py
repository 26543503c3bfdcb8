"""Exact silhouette scores using squared Euclidean distance, computed in linear time.

The mean squared distance from a point to the members of a cluster equals its squared distance to their
mean plus their variance, so two passes over the data replace a full pairwise comparison.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.operators.kmeans import MAX_CENTROID_VALUES
from tonearm.operators.matrices import as_matrix


def silhouette_by_cluster(
    df: DataFrame, feature_cols: Sequence[str], cluster_col: str
) -> DataFrame:
    """Return each cluster's size `n` and mean `silhouette`, which is null if there is only one cluster."""
    stats_df = df.groupBy(cluster_col).agg(
        F.count("*"),
        F.array(*(F.avg(name) for name in feature_cols)),
        sum(F.var_pop(name) for name in feature_cols),
    )
    max_clusters = MAX_CENTROID_VALUES // len(feature_cols)
    cluster_stats = [tuple(row) for row in stats_df.take(max_clusters + 1)]
    if len(cluster_stats) > max_clusters:
        raise ValueError(
            f"more than {max_clusters} clusters are too many to send to every task"
        )

    @F.arrow_udf("double")
    def silhouette(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        points = as_matrix(vectors)
        assignments = labels.to_numpy()
        intra_dist = np.full(len(points), np.nan)
        inter_dist = np.full(len(points), np.inf)
        for label, size, mean, variance in cluster_stats:
            mean_sq_dist = np.square(points - mean).sum(axis=1) + variance
            is_member = assignments == label
            np.minimum(inter_dist, mean_sq_dist, out=inter_dist, where=~is_member)
            if size > 1:
                intra_dist[is_member] = mean_sq_dist[is_member] * size / (size - 1)
        # Points in singleton clusters keep a NaN intra-cluster distance and score 0.
        max_dist = np.maximum(intra_dist, inter_dist)
        return pa.array(
            np.divide(
                inter_dist - intra_dist,
                max_dist,
                out=np.zeros(len(points)),
                where=max_dist > 0,
            )
        )

    score = (
        silhouette(cluster_col, F.array(*feature_cols))
        if len(cluster_stats) > 1
        else F.lit(None).cast("double")
    )
    scored_df = df.select(cluster_col, score.alias("score"))
    return scored_df.groupBy(cluster_col).agg(
        F.count("*").alias("n"), F.avg("score").alias("silhouette")
    )
