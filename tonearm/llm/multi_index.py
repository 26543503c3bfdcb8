"""Approximate maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each vector are quantised by separate codebooks, and the centroid pair identifies its cell. A
query uses a heap to probe cells in order of summed half distance until it has enough candidates, which are then
reranked by exact inner product. The distance threshold at which probing stopped (`horizon`) identifies all probed
cells, so each query is stored once and shuffled without a list of cells.

The distance from a half vector to a centroid is their negated inner product. Up to a constant, this is half the mean
squared distance to the centroid's vectors after padding them to a common norm, so it also handles unequal norms.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.llm.arrays import Ragged, sizes_to_offsets, concat_ranges, is_run_start
from tonearm.llm.vectors import (
    find_most_common_dimension,
    paired_dot_products,
    is_valid_embedding_row,
)
from tonearm.operators.joins import lookup_join
from tonearm.operators.matrices import as_matrix
from tonearm.sources.literals import empty_table
from tonearm.sources.scratch import materialize

NEIGHBOURS = "query_id long, rank int, vec_id long, score double"

CELL_ROWS = 32
MAX_CENTROIDS = 1024
TRAINING_ROWS = 32_768
TARGET_RECALL = 0.96
PILOT_QUERIES = 256

# Each task reranks one shard of entries for one block of queries; each holds about this many vector components.
TASK_COMPONENTS = 1 << 20

_SCORED = "query_id long, vec_id long, score double, cell int"
_LLOYD_ROUNDS = 12
_ROUNDING = 1e-12
_SCORES_AT_ONCE = 1 << 22
_SEED = 7


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the front and back vector halves. Cell `i * len(back) + j` pairs centroids `i` and `j`."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int) -> "Codebooks":
        return cls(
            *(
                _fit_kmeans(half, centroids)
                for half in np.split(sample, [sample.shape[1] // 2], axis=1)
            )
        )

    @property
    def width(self) -> int:
        return self.front.shape[1] + self.back.shape[1]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        front, back = np.split(vectors, [self.front.shape[1]], axis=1)
        return (
            _nearest(front, self.front) * len(self.back) + _nearest(back, self.back)
        ).astype(np.int32)

    def half_distances(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances to the front and back centroids, for a single query or each row of a matrix."""
        front_dim = self.front.shape[1]
        return -(queries[..., :front_dim] @ self.front.T), -(
            queries[..., front_dim:] @ self.back.T
        )

    def cells_within(self, query: np.ndarray, threshold: float) -> np.ndarray:
        """Return the cells whose summed distance is at most `threshold`, without scanning the rest."""
        front_dists, back_dists = self.half_distances(query)
        columns = np.argsort(back_dists)
        counts = np.searchsorted(back_dists[columns], threshold - front_dists, "right")
        rows = np.repeat(np.arange(len(counts)), counts)
        return (
            rows * len(columns) + columns[concat_ranges(np.zeros_like(counts), counts)]
        )

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending summed distance. The heap holds only the search frontier."""
        front_dists, back_dists = self.half_distances(query)
        rows = np.argsort(front_dists, kind="stable")
        columns = np.argsort(back_dists, kind="stable")
        row_distances = front_dists[rows].tolist()
        column_distances = back_dists[columns].tolist()
        row_cells = (rows * len(columns)).tolist()
        column_cells = columns.tolist()
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield row_cells[row] + column_cells[column]
            if column + 1 < len(column_cells):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(row_cells):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index over `entries` (`vec_id`, `embedding`, `cell`), with per-cell counts in `cell_sizes`."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    entries: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, training_rows: int = TRAINING_ROWS
    ) -> "MultiIndex":
        """Index the valid rows of `vectors` (`vec_id`, `embedding`); other columns are ignored.

        A row is skipped if its id is null, or its vector is null, zero, has a null or non-finite component, or
        does not have the most common dimension. The codebooks are fitted on the `training_rows` rows with the
        smallest id hashes, and scale with the row count, up to `MAX_CENTROIDS` centroids each.
        """
        rows = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
            F.col("vec_id").isNotNull()
        )
        dimension, row_count = find_most_common_dimension(rows)
        rows = rows.filter(is_valid_embedding_row(dimension))
        sample = _sample_rows(rows, training_rows)["embedding"]
        num_centroids = min(MAX_CENTROIDS, max(2, math.isqrt(row_count // CELL_ROWS)))
        codebooks = Codebooks.fit(
            as_matrix(sample) if row_count else np.zeros((1, 0)), num_centroids
        )

        @F.arrow_udf("int")
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells_of(as_matrix(embeddings)))

        entries = materialize(
            rows.withColumn("cell", assign_cells("embedding")), "entries"
        )
        counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(len(codebooks.front) * len(codebooks.back), np.int64)
        cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        return cls(codebooks, cell_sizes, entries)

    def search(
        self,
        queries: DataFrame,
        k: int,
        candidates: int | None = None,
        task_rows: int | None = None,
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and `score`.

        `queries` has the same columns and validity rules as the indexed table. Entries with the query's own id are
        excluded. `score` is the exact inner product, and ties go to the smaller `vec_id`. If there are fewer than
        `k` other entries, all are returned. Ids should be unique: a duplicate entry is listed once per occurrence,
        and queries with the same id share one result list. If either side is empty, so is the result.

        Each query reranks whole cells until it reaches `candidates` entries, which defaults to the estimate from
        `calibrate`. `task_rows` only affects how the work is partitioned.
        """
        if k < 1:
            raise ValueError("k must be positive")
        if not self.cell_sizes.any():
            return empty_table(queries.sparkSession, NEIGHBOURS)
        candidates = max(k + 1, candidates or self.calibrate(queries, k))
        task_rows = task_rows or max(1, TASK_COMPONENTS // self.codebooks.width)
        router = _ShardRouter(
            self.codebooks, sizes_to_offsets(self.cell_sizes), task_rows, candidates
        )

        num_partitions = max(
            queries.sparkSession.sparkContext.defaultParallelism, router.shards
        )
        valid = self._usable(queries).repartition(num_partitions, "vec_id")
        bounded = materialize(
            valid.withColumn(
                "horizon", F.arrow_udf(router.horizons, "double")("embedding")
            ),
            "walks",
        )
        # Probes can far outnumber queries, so recompute them after counting instead of materializing them.
        probed_shards = F.arrow_udf(router.shards_within, "array<long>")(
            "embedding", "horizon"
        )
        probes = bounded.repartition(num_partitions, "vec_id").withColumn(
            "shard", F.explode(probed_shards)
        )
        loads = materialize(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / task_rows).alias("blocks")
            ),
            "loads",
        )

        shard = F.arrow_udf(router.shards_of, "long")("cell", F.xxhash64("vec_id"))
        entries = lookup_join(self.entries.withColumn("shard", shard), loads, "shard")
        entries = entries.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        ).drop("blocks")
        probes = lookup_join(probes, loads, "shard").withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), "blocks")
        )
        cogrouped = probes.groupBy("shard", "block").cogroup(
            entries.groupBy("shard", "block")
        )
        scored = cogrouped.applyInArrow(
            lambda left, right: _rerank(left, right, k, router.codebooks), _SCORED
        )
        return _select_top_k(scored.drop("cell"), k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = TARGET_RECALL,
        sample_size: int = PILOT_QUERIES,
    ) -> int:
        """Estimate how many candidates each query must rerank to reach the target `recall`.

        Runs a brute-force search for up to `sample_size` queries, then finds the depth of each true neighbour
        in its query's probe order.
        """
        sample = _sample_rows(self._usable(queries), sample_size)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _rerank(sample, pa.table(batch), k).to_batches()

        ground_truth = _select_top_k(
            self.entries.mapInArrow(search_brute_force, _SCORED), k
        ).toArrow()
        if not len(ground_truth):
            return 0
        depths = []
        entries_before = np.zeros_like(self.cell_sizes)
        for query_id, query in zip(
            sample["vec_id"].to_numpy(), as_matrix(sample["embedding"]), strict=True
        ):
            cells = ground_truth["cell"].to_numpy()[
                ground_truth["query_id"].to_numpy() == query_id
            ]
            remaining = set(cells.tolist())
            probe_order = self.codebooks.traverse(query)
            probed = []
            while remaining:
                probed.append(next(probe_order))
                remaining.discard(probed[-1])
            entries_before[probed] = sizes_to_offsets(self.cell_sizes[probed])[:-1]
            depths.append(entries_before[cells])
        return int(np.quantile(np.concatenate(depths), recall, method="higher")) + 1

    def _usable(self, queries: DataFrame) -> DataFrame:
        return queries.select(F.col("vec_id").cast("long"), "embedding").filter(
            is_valid_embedding_row(self.codebooks.width)
        )


@dataclass(frozen=True)
class _ShardRouter:
    """Range-partitions entries by cell into shards of `shard_rows` rows, so a large cell spans several shards."""

    codebooks: Codebooks
    cell_offsets: np.ndarray
    shard_rows: int
    candidates: int

    @property
    def shards(self) -> int:
        return math.ceil(self.cell_offsets[-1] / self.shard_rows)

    def shards_of(self, cells: pa.Array, id_hashes: pa.Array) -> pa.Array:
        starts = self.cell_offsets[cells.to_numpy()]
        stops = self.cell_offsets[cells.to_numpy() + 1]
        return pa.array(
            (starts + id_hashes.to_numpy() % (stops - starts)) // self.shard_rows
        )

    def horizons(self, embeddings: pa.Array) -> pa.Array:
        """Return each query's threshold: the summed distance of the cell at which it has enough candidates.

        A generous floating-point tolerance keeps that cell within the threshold regardless of summation order.
        """
        codebooks = self.codebooks
        cell_sizes = np.diff(self.cell_offsets).tolist()
        thresholds = []
        max_component = max(
            np.abs(half).max(initial=0) for half in (codebooks.front, codebooks.back)
        )
        for query in as_matrix(embeddings):
            num_candidates = 0
            for cell in codebooks.traverse(query):
                num_candidates += cell_sizes[cell]
                if num_candidates >= self.candidates:
                    break
            (front_dists, back_dists), (row, col) = codebooks.half_distances(
                query
            ), divmod(cell, len(codebooks.back))
            thresholds.append(
                front_dists[row]
                + back_dists[col]
                + _ROUNDING * max_component * np.abs(query).sum()
            )
        return pa.array(thresholds, pa.float64())

    def shards_within(self, embeddings: pa.Array, thresholds: pa.Array) -> pa.Array:
        """Return, for each query, the shards that hold entries of cells within its distance threshold."""
        shard_ids = []
        for query, threshold in zip(
            as_matrix(embeddings), thresholds.to_numpy(), strict=True
        ):
            cells = self.codebooks.cells_within(query, threshold)
            starts = self.cell_offsets[cells]
            stops = self.cell_offsets[cells + 1]
            first_shards = starts // self.shard_rows
            shard_counts = np.where(
                stops > starts, (stops - 1) // self.shard_rows - first_shards + 1, 0
            )
            shard_ids.append(np.unique(concat_ranges(first_shards, shard_counts)))
        return Ragged(
            np.concatenate(shard_ids), sizes_to_offsets(list(map(len, shard_ids)))
        ).to_lists()


def _rerank(
    queries: pa.Table, entries: pa.Table, k: int, codebooks: Codebooks | None = None
) -> pa.Table:
    """Return each query's top `k` entries within its `horizon` threshold, or over all entries without `codebooks`."""
    hits = [
        pa.record_batch(
            {
                "query_id": np.zeros(0, np.int64),
                "entry": np.zeros(0, np.int64),
                "score": np.zeros(0),
            }
        )
    ]
    entries = entries.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    if len(queries) and len(entries):
        entries = entries.filter(
            _count_prior_duplicates(as_matrix(entries["embedding"])) <= k
        )
        vectors = as_matrix(entries["embedding"])
        ids = entries["vec_id"].to_numpy()
        cells = entries["cell"].to_numpy()
        for block in queries.combine_chunks().to_batches(
            max(1, _SCORES_AT_ONCE // max(len(ids), MAX_CENTROIDS))
        ):
            hits.append(_find_top_k_entries(block, vectors, ids, cells, k, codebooks))
    top_k = pa.Table.from_batches(hits)
    matched = entries.select(["vec_id", "cell"]).take(top_k["entry"])
    return pa.table(
        {
            "query_id": top_k["query_id"],
            "vec_id": matched["vec_id"],
            "score": top_k["score"],
            "cell": matched["cell"],
        }
    )


def _find_top_k_entries(
    block: pa.RecordBatch,
    vectors: np.ndarray,
    ids: np.ndarray,
    cells: np.ndarray,
    k: int,
    codebooks: Codebooks | None,
) -> pa.RecordBatch:
    queries = as_matrix(block["embedding"])
    query_ids = block["vec_id"].to_numpy()
    if codebooks:
        scores = _score_probed_cells(
            queries, block["horizon"].to_numpy(), vectors, cells, codebooks
        )
    else:
        scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = -np.inf

    # Rounding error in matrix products varies by position, so rescore everything within tolerance of the k-th score.
    kth_score = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
    tolerance = _ROUNDING * np.linalg.norm(queries, axis=1) * np.abs(vectors).max()
    query_idx, entry_idx = np.nonzero(
        (scores >= (kth_score - tolerance)[:, None]) & (scores > -np.inf)
    )
    exact = paired_dot_products(queries, query_idx, vectors, entry_idx)
    order = np.lexsort((ids[entry_idx], -exact, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_k]],
            "entry": entry_idx[top_k],
            "score": exact[top_k],
        }
    )


def _score_probed_cells(
    queries: np.ndarray,
    thresholds: np.ndarray,
    vectors: np.ndarray,
    cells: np.ndarray,
    codebooks: Codebooks,
) -> np.ndarray:
    """Compute each query's inner products with entries in cells within its threshold; other entries score `-inf`."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    front_dists, back_dists = codebooks.half_distances(queries)
    starts = np.flatnonzero(is_run_start(cells))
    rows, columns = np.divmod(cells[starts], len(codebooks.back))
    is_probed = front_dists.T[rows] + back_dists.T[columns] <= thresholds
    for query_idx, start, stop in zip(
        map(np.flatnonzero, is_probed), starts, [*starts[1:], len(cells)], strict=True
    ):
        scores[query_idx, start:stop] = queries[query_idx] @ vectors[start:stop].T
    return scores


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the identical vectors preceding each vector. One with more than `k` can never rank in the top `k`."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    prior_counts = np.empty(len(group_ids), np.int64)
    prior_counts[order] = np.arange(len(group_ids)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return prior_counts


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored.withColumn("rank", rank).filter(F.col("rank") <= k)


def _sample_rows(df: DataFrame, size: int) -> pa.Table:
    return (
        df.orderBy(F.xxhash64(F.lit(_SEED), "vec_id"), "vec_id").limit(size).toArrow()
    )


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(1) / 2
    blocks = np.array_split(
        points, math.ceil(len(points) * len(centroids) / _SCORES_AT_ONCE)
    )
    return np.concatenate(
        [(block @ centroids.T - half_sq_norms).argmax(1) for block in blocks]
    )


def _fit_kmeans(points: np.ndarray, count: int) -> np.ndarray:
    unique_points = np.unique(points, axis=0)
    centroids = unique_points[
        np.random.default_rng(_SEED).permutation(len(unique_points))[:count]
    ]
    for _ in range(_LLOYD_ROUNDS):
        assignments = _nearest(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
