"""Embedding validation, and dot products that do not depend on how rows are batched."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and non-zero, with no null, NaN or infinite components."""
    # NaN sorts above infinity, so checking the minimum and maximum is enough.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    is_valid = (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & ~F.exists(vector, lambda value: value.isNull())
    )
    return F.coalesce(is_valid, F.lit(False))


def find_most_common_dimension(embeddings_df: DataFrame) -> tuple[int, int]:
    """Return the most common dimension among valid `embedding` values and its row count, or (0, 0) if none.

    Ties go to the largest dimension.
    """
    counts_df = (
        embeddings_df.filter(is_valid_vector(F.col("embedding")))
        .groupBy(F.size("embedding").alias("width"))
        .count()
    )
    return tuple(counts_df.orderBy(F.desc("count"), F.desc("width")).first() or (0, 0))


def is_valid_embedding_row(dimension: int) -> Column:
    """Check that a row has a non-null `vec_id` and a valid `embedding` of the given dimension."""
    return (
        F.col("vec_id").isNotNull()
        & is_valid_vector(F.col("embedding"))
        & (F.size("embedding") == dimension)
    )


def paired_dot_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute `left[i] @ right[j]` for each index pair, summing in axis order for bitwise reproducibility."""
    total = np.zeros(len(left_indices))
    for axis in range(left.shape[1]):
        total += left[left_indices, axis] * right[right_indices, axis]
    return total
