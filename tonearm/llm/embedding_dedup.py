"""Near-duplicate embedding detection using an exact, tiled cosine similarity join with early pruning.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and concentrates it in the
leading dimensions. Dot products are accumulated a few dimensions at a time. The remaining dimensions contribute at
most the product of the two suffix norms, so a pair is pruned once its upper bound falls below the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.llm.components import UnionFind, with_component_id
from tonearm.llm.tiles import group_by_tile_pairs
from tonearm.llm.vectors import (
    find_most_common_dimension,
    paired_dot_products,
    is_valid_embedding_row,
)
from tonearm.operators.joins import lookup_join
from tonearm.operators.matrices import as_matrix, reduce_batches
from tonearm.sources.scratch import materialize

COSINE_THRESHOLD = 0.93

# Approximate number of vector components per tile. A tile holds at least `_BLOCK_ROWS` vectors.
TILE_COMPONENTS = 1 << 20

_BLOCK_ROWS = 512
_STEPS = 8
# Switch from dense to per-pair products once at most this fraction of a block's pairs remains.
_SPARSE_FRACTION = 0.02
# Allows for rounding error in the rotation. Cosines this close to the threshold are recomputed without it.
_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    tile_rows: int | None = None,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` per row of `vectors` (`vec_id`, `embedding`, `label`).

    Two rows are linked if they have the same label and a cosine similarity of at least `threshold`; the search
    is exact. `n_links` is the number of other rows linked directly, `component_id` is the smallest `vec_id` in
    the connected component, and `kept` is true if that is the row's own id.

    A row has no links if its id or label is null, or if its vector is null, zero, has a null or non-finite
    component, or does not have the most common dimension. Duplicate rows are linked to each other. Other
    columns are ignored, and empty input gives empty output.

    Identical vectors are deduplicated before comparison. The cost is quadratic in the distinct vectors per label
    and is split into tasks of two tiles each. Tasks emit counts and a spanning forest instead of all pairs.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    rows = vectors.select("vec_id", "embedding", "label")
    dim, _ = find_most_common_dimension(rows)
    content_hash = F.concat_ws(
        "-",
        *(F.hex(F.xxhash64(F.lit(seed), "label", "embedding")) for seed in range(2)),
    )
    rows = rows.withColumn(
        "content",
        F.when(is_valid_embedding_row(dim) & F.col("label").isNotNull(), content_hash),
    )

    by_content = rows.filter(F.col("content").isNotNull()).groupBy(
        "content", "label", "embedding"
    )
    distinct_vectors = by_content.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    distinct_vectors = materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )

    matcher = _CosineMatcher(principal_axes(distinct_vectors, dim), threshold)
    tile_rows = tile_rows or max(_BLOCK_ROWS, TILE_COMPONENTS // max(1, dim))
    tiles = group_by_tile_pairs(
        distinct_vectors.select("label", "node", "copies", "embedding"),
        "label",
        F.col("node"),
        tile_rows,
    )
    links = tiles.applyInArrow(
        lambda key, table: matcher.link(table, key[1] != key[2]),
        "node long, root long, partners long",
    )
    links = materialize(links, "links")

    match_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    nodes = distinct_vectors.join(match_counts, "node", "left").select(
        "node", "first_id", "content", n_links
    )
    components = materialize(
        with_component_id(nodes, links).drop("node", "first_id"), "groups"
    )

    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(
        rows.select("vec_id", "content"), components, "content", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return the principal axes of the normalized vectors as orthonormal columns, by descending eigenvalue.

    The vectors are not centred, since that would change their cosine similarities.
    """
    if not dim:
        return np.zeros((0, 0))

    def compute_second_moments(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = _l2_normalize(_rescale(as_matrix(batch["embedding"])))
        return unit_vectors.T @ unit_vectors

    _, axes = np.linalg.eigh(
        reduce_batches(
            vectors.select("embedding"), compute_second_moments, np.zeros((dim, dim))
        )
    )
    return np.ascontiguousarray(axes[:, ::-1])


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and avoids overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1))[1][:, None])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class _CosineMatcher:
    axes: np.ndarray
    threshold: float

    def link(self, table: pa.Table, is_cross_tile: bool) -> pa.Table:
        """Return the local root and matching row count of each matched vector in a tile or tile pair."""
        table = table.sort_by("second")
        nodes = table["node"].to_numpy()
        copies = table["copies"].to_numpy()
        split_index = (
            len(nodes) - int(table["second"].to_numpy().sum())
            if is_cross_tile
            else None
        )
        union_find = UnionFind(len(nodes))
        match_counts = np.zeros(len(nodes), np.int64)
        for src, dst in self._close_pairs(
            _rescale(as_matrix(table["embedding"])), split_index
        ):
            np.add.at(match_counts, src, copies[dst])
            np.add.at(match_counts, dst, copies[src])
            union_find.link(src, dst)
        matched = match_counts > 0
        return pa.table(
            {
                "node": nodes[matched],
                "root": nodes[union_find.roots[matched]],
                "partners": match_counts[matched],
            }
        )

    def _close_pairs(
        self, vectors: np.ndarray, split_index: int | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching index pairs block by block. If `split_index` is set, only compare pairs that span it."""
        num_vectors = len(vectors)
        norms = np.sqrt(
            paired_dot_products(
                vectors, np.arange(num_vectors), vectors, np.arange(num_vectors)
            )
        )
        rotated = (vectors / norms[:, None]) @ self.axes
        suffix_norms = np.pad(
            np.sqrt(np.cumsum(np.square(rotated[:, ::-1]), 1))[:, ::-1],
            ((0, 0), (0, 1)),
        )
        row_stop = num_vectors if split_index is None else split_index
        for row_start in range(0, row_stop, _BLOCK_ROWS):
            for col_start in range(
                row_start if split_index is None else split_index,
                num_vectors,
                _BLOCK_ROWS,
            ):
                block = slice(row_start, min(row_start + _BLOCK_ROWS, row_stop)), slice(
                    col_start, col_start + _BLOCK_ROWS
                )
                src, dst, cosines = self._survivors(rotated, suffix_norms, *block)
                if (is_borderline := cosines < self.threshold + _TOLERANCE).any():
                    i, j = src[is_borderline], dst[is_borderline]
                    cosines[is_borderline] = paired_dot_products(
                        vectors, i, vectors, j
                    ) / (norms[i] * norms[j])
                is_match = (cosines >= self.threshold) & (src < dst)
                yield src[is_match], dst[is_match]

    def _survivors(
        self, rotated: np.ndarray, suffix_norms: np.ndarray, rows: slice, columns: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pairs in a block that remain after upper-bound pruning, with their cosine similarities."""
        dim = rotated.shape[1]
        min_cosine = self.threshold - _TOLERANCE
        step = -(-dim // _STEPS)
        prefix_len = 0
        stop = min(dim, 2 * step)
        partial_sums = 0
        while True:
            partial_sums = (
                partial_sums
                + rotated[rows, prefix_len:stop] @ rotated[columns, prefix_len:stop].T
            )
            is_candidate = (
                partial_sums
                + np.outer(suffix_norms[rows, stop], suffix_norms[columns, stop])
                >= min_cosine
            )
            prefix_len, stop = stop, min(dim, stop + step)
            if (
                prefix_len == dim
                or np.count_nonzero(is_candidate)
                <= _SPARSE_FRACTION * is_candidate.size
            ):
                break
        src, dst = np.nonzero(is_candidate)
        src = src + rows.start
        dst = dst + columns.start
        partial_sums = partial_sums[is_candidate]
        for start in range(prefix_len, dim, step):
            stop = min(dim, start + step)
            partial_sums += np.einsum(
                "ij,ij->i", rotated[src, start:stop], rotated[dst, start:stop]
            )
            is_candidate = (
                partial_sums + suffix_norms[src, stop] * suffix_norms[dst, stop]
                >= min_cosine
            )
            src = src[is_candidate]
            dst = dst[is_candidate]
            partial_sums = partial_sums[is_candidate]
        return src, dst, partial_sums
