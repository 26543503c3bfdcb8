"""Task-level nearest-neighbour search over the queries and candidates of one block."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonearm.operators.matrices import as_matrix
from tonearm.operators.neighbours.cells import VECTOR
from tonearm.operators.neighbours.rules import CandidateFilterFactory
from tonearm.operators.neighbours.scan import NO_ROW, CellScan, SearchTolerance
from tonearm.operators.neighbours.tree import KdTree

RADIUS, FOUND = "_radius", "_found"

RESULTS_PER_BATCH = 1 << 16
_SEED_GROUP_SIZE = 64

BlockFunction = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class BlockSearch:
    """Builds per-block task functions. Each computes the last output column and copies the rest from the query row."""

    columns: list[str]
    k: int
    precision: SearchTolerance
    make_screen: CandidateFilterFactory | None
    once_per: str | None

    def radii(self, schema: pa.Schema) -> BlockFunction:
        """Return a function that computes each query's search radius, beyond which nothing can improve its top k."""

        def compute_radii(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            radii = (
                self._scan(queries, candidates)[2][:, -1] + self.precision.tie_tolerance
            )
            return pa.table(
                [*queries.select(schema.names[:-1]).columns, radii], schema=schema
            )

        return compute_radii

    def lists(self, schema: pa.Schema) -> BlockFunction:
        """Return a function that finds each query's top k neighbours among the block and any previous results."""

        def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            candidates, neighbour_indices, dists = self._scan(queries, candidates)
            passthrough = queries.select(schema.names[:-1]).combine_chunks()
            results = [schema.empty_table()]
            previous = (
                queries[FOUND].combine_chunks()
                if FOUND in queries.column_names
                else None
            )
            for batch_indices in _batch_by_proximity(
                queries, max(1, RESULTS_PER_BATCH // self.k)
            ):
                query_indices, ranks = np.nonzero(
                    neighbour_indices[batch_indices] != NO_ROW
                )
                positions = batch_indices[query_indices], ranks
                neighbours = candidates.take(
                    neighbour_indices[positions]
                ).append_column("dist", [dists[positions]])
                if previous is not None:
                    query_indices, neighbours = self._merged(
                        query_indices, neighbours, previous.take(batch_indices)
                    )
                columns = [column.combine_chunks() for column in neighbours.columns]
                structs = pa.StructArray.from_arrays(columns, neighbours.column_names)
                neighbour_lists = pa.ListArray.from_arrays(
                    np.searchsorted(query_indices, np.arange(len(batch_indices) + 1)),
                    structs,
                )
                results.append(
                    pa.table(
                        [*passthrough.take(batch_indices).columns, neighbour_lists],
                        schema=schema,
                    )
                )
            return pa.concat_tables(results[1:] or results)

        return search_block

    def _scan(
        self, queries: pa.Table, candidates: pa.Table
    ) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Return the candidates' output columns in tie-break order, and the result of `CellScan.search` on them."""
        if not (queries.num_rows and candidates.num_rows):
            shape = (queries.num_rows, 1)
            return (
                candidates.select(self.columns),
                np.full(shape, NO_ROW),
                np.full(shape, np.inf),
            )
        if self.columns:
            candidates = candidates.sort_by(
                [(name, "ascending") for name in self.columns]
            )
        candidate_filter = (
            self.make_screen(queries, candidates) if self.make_screen else None
        )
        scan = CellScan(
            as_matrix(candidates[VECTOR]), self.k, self.precision, candidate_filter
        )
        return candidates.select(self.columns), *scan.search(
            as_matrix(queries[VECTOR]), queries[RADIUS].to_numpy()
        )

    def _merged(
        self, query_indices: np.ndarray, neighbours: pa.Table, previous: pa.ListArray
    ) -> tuple[np.ndarray, pa.Table]:
        """Merge each query's new `neighbours` with its `previous` results and return the top `k` in rank order."""
        query_indices = np.concatenate(
            [query_indices, pc.list_parent_indices(previous).to_numpy()]
        )
        neighbours = pa.concat_tables(
            [
                neighbours,
                pa.table(previous.flatten().flatten(), schema=neighbours.schema),
            ]
        )
        dists = neighbours["dist"].to_numpy()
        tie_groups = np.zeros(len(query_indices), np.int64)
        order = np.lexsort((dists, query_indices))
        is_farther = dists[order[1:]] > dists[order[:-1]] + self.precision.tie_tolerance
        tie_groups[order[1:]] = np.cumsum(
            is_farther | (np.diff(query_indices[order]) > 0)
        )
        sort_keys = [(name, "ascending") for name in ["_tie", *self.columns]]
        order = pc.sort_indices(
            neighbours.append_column("_tie", [tie_groups]),
            sort_keys,
            null_placement="at_start",
        ).to_numpy()
        if self.once_per:
            dedup_keys = pc.index_in(
                neighbours[self.once_per], pc.unique(neighbours[self.once_per])
            ).to_numpy()
            order = order[
                np.sort(
                    np.unique(
                        (query_indices[order] << 32) | dedup_keys[order],
                        return_index=True,
                    )[1]
                )
            ]
        order = order[
            np.arange(len(order))
            - np.searchsorted(query_indices[order], query_indices[order])
            < self.k
        ]
        return query_indices[order], neighbours.take(order)


def _batch_by_proximity(queries: pa.Table, batch_size: int) -> list[np.ndarray]:
    """Split row indices into batches, grouping nearby queries because their overlapping results compress well."""
    if not queries.num_rows:
        return []
    depth = max(0, math.ceil(math.log2(queries.num_rows / _SEED_GROUP_SIZE)))
    order = np.concatenate(KdTree.build(as_matrix(queries[VECTOR]), depth)[1])
    return np.split(order, range(batch_size, len(order), batch_size))
