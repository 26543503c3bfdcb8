"""Task-local nearest-neighbour search of one cell's candidates for the seeds that probe it."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tonearm.operators.matrices import euclidean_norms
from tonearm.operators.neighbours.tree import KdTree

LEAF_ROWS = 512
SEEDS_PER_CHUNK = 1 << 14
SEEDS_PER_MATMUL = 192

NO_ROW = np.iinfo(np.int32).max
_ROUNDING_ALLOWANCE = 1e-12


@dataclass(frozen=True)
class SearchTolerance:
    """Tolerances for comparing distances.

    Distances up to `tie_tolerance` apart count as tied. A positive `slack` prunes regions that could only
    slightly improve a neighbour list; each returned distance is then at most `1 + slack` times the true one.
    """

    tie_tolerance: float = 0.0
    slack: float = 0.0


@dataclass(frozen=True)
class CandidateFilter:
    """`admits` returns a mask of eligible (seed, candidate) index pairs. `kinds` deduplicates neighbours by kind."""

    admits: Callable[[np.ndarray, np.ndarray], np.ndarray]
    kinds: np.ndarray | None = None


@dataclass(frozen=True)
class _SeedChunk:
    """A batch of seeds and their current top-k lists. Empty slots hold `NO_ROW` with the seed's radius as distance."""

    numbers: np.ndarray
    homes: np.ndarray
    rows: np.ndarray
    dists: np.ndarray


class CellScan:
    """Finds the `k` nearest `points` within each seed's radius, breaking ties by lowest point index."""

    def __init__(
        self,
        points: np.ndarray,
        k: int,
        tolerance: SearchTolerance,
        row_filter: CandidateFilter | None = None,
    ):
        self._points = points
        self._k = k
        self._precision = tolerance
        self._screen = row_filter
        depth = max(0, math.ceil(math.log2(len(points) / LEAF_ROWS)))
        self._tree, self._leaves = KdTree.build(points, depth)
        self._low = _aggregate_bottom_up(
            np.minimum, [points[rows].min(axis=0)[:, None] for rows in self._leaves]
        )
        self._high = _aggregate_bottom_up(
            np.maximum, [points[rows].max(axis=0)[:, None] for rows in self._leaves]
        )
        self._first_row = _aggregate_bottom_up(
            np.minimum, [rows.min() for rows in self._leaves]
        )

    def search(
        self, seeds: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices (padded with `NO_ROW`) and distances, each shaped `(len(seeds), k)`, nearest first."""
        rows = np.full((len(seeds), self._k), NO_ROW)
        dists = np.repeat(radii[:, None], self._k, axis=1)
        home_leaves = self._tree.locate(seeds)
        for seed_idx in np.array_split(
            np.argsort(home_leaves), math.ceil(len(seeds) / SEEDS_PER_CHUNK)
        ):
            chunk = _SeedChunk(
                seed_idx, home_leaves[seed_idx], rows[seed_idx], dists[seed_idx]
            )
            local_idx = np.arange(len(seed_idx))
            coords = np.ascontiguousarray(seeds[seed_idx].T)
            # Scan each seed's home leaf first, because its matches prune most other leaves.
            for leaf_seeds in np.split(
                local_idx, np.flatnonzero(np.diff(chunk.homes)) + 1
            ):
                self._scan_leaf(
                    chunk.homes[leaf_seeds[0]], chunk, leaf_seeds, coords[:, leaf_seeds]
                )
            self._descend(0, chunk, local_idx, coords)
            rows[seed_idx], dists[seed_idx] = chunk.rows, chunk.dists
        return rows, dists

    def _descend(
        self, node: int, chunk: _SeedChunk, seeds: np.ndarray, coords: np.ndarray
    ) -> None:
        """Search the subtree at `node` for seeds whose lists it could improve. `coords` has one column per seed."""
        min_dists = euclidean_norms(
            (coords - coords.clip(self._low[node], self._high[node])).T
        )
        margin = chunk.dists[:, -1][seeds] - min_dists * (1 + self._precision.slack)
        wins_tie = self._first_row[node] < chunk.rows[:, -1][seeds]
        tolerance = self._precision.tie_tolerance
        can_improve = (margin > tolerance) | (wins_tie & (margin >= -tolerance))
        leaf = node - len(self._tree.cuts)
        can_improve &= chunk.homes[seeds] != leaf
        if not can_improve.any():
            return
        seeds = seeds[can_improve]
        coords = coords.compress(can_improve, axis=1)
        if leaf >= 0:
            self._scan_leaf(leaf, chunk, seeds, coords)
        else:
            self._descend(2 * node + 1, chunk, seeds, coords)
            self._descend(2 * node + 2, chunk, seeds, coords)

    def _scan_leaf(
        self, leaf: int, chunk: _SeedChunk, seeds: np.ndarray, coords: np.ndarray
    ) -> None:
        rows = self._leaves[leaf]
        points = self._points[rows].T
        seed_idx, row_idx = self._shortlist(
            coords - points[:, :1], points - points[:, :1], chunk.dists[:, -1][seeds]
        )
        if self._screen:
            is_eligible = self._screen.admits(
                chunk.numbers[seeds[seed_idx]], rows[row_idx]
            )
            seed_idx = seed_idx[is_eligible]
            row_idx = row_idx[is_eligible]
        if len(seed_idx):
            dists = euclidean_norms(
                (coords.take(seed_idx, axis=1) - points.take(row_idx, axis=1)).T
            )
            self._merge(chunk, seeds[seed_idx], rows[row_idx], dists)

    def _shortlist(
        self, coords: np.ndarray, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Conservatively select the (seed, point) pairs that may be in range, using cache-sized matrix products."""
        seed_sq_norms = np.square(coords).sum(axis=0)
        point_sq_norms = np.square(points).sum(axis=0)
        left = np.vstack([coords, seed_sq_norms, np.ones_like(seed_sq_norms)]).T
        right = np.vstack([-2 * points, np.ones_like(point_sq_norms), point_sq_norms])
        rounding_margin = _ROUNDING_ALLOWANCE * (seed_sq_norms + point_sq_norms.max())
        can_tighten_bounds = (
            self._screen is None
            and len(point_sq_norms) >= self._k
            and np.isinf(radii).any()
        )
        pairs = []
        for start in range(0, len(left), SEEDS_PER_MATMUL):
            batch = slice(start, start + SEEDS_PER_MATMUL)
            sq_dists = left[batch] @ right
            bounds = radii[batch]
            if can_tighten_bounds:
                bounds = np.minimum(
                    bounds,
                    np.sqrt(
                        np.abs(np.partition(sq_dists, self._k - 1)[:, self._k - 1])
                    ),
                )
            thresholds = (
                np.square(bounds + self._precision.tie_tolerance)
                + rounding_margin[batch]
            )
            pairs.append(
                np.flatnonzero(sq_dists <= thresholds[:, None])
                + start * len(point_sq_norms)
            )
        return np.divmod(np.concatenate(pairs), len(point_sq_norms))

    def _merge(
        self, chunk: _SeedChunk, seeds: np.ndarray, rows: np.ndarray, dists: np.ndarray
    ) -> None:
        """Merge new matches, which must be sorted by seed, into the top-k lists."""
        updated_seeds = seeds[np.diff(seeds, prepend=-1) > 0]
        seeds = np.concatenate([np.repeat(updated_seeds, self._k), seeds])
        rows = np.concatenate([chunk.rows[updated_seeds].ravel(), rows])
        dists = np.concatenate([chunk.dists[updated_seeds].ravel(), dists])

        order = np.argsort(dists)
        order = order[np.argsort(seeds[order].astype(np.uint16), kind="stable")]
        seed_key, dist_key = seeds[order], dists[order]
        is_boundary = (seed_key[1:] != seed_key[:-1]) | (
            dist_key[1:] > dist_key[:-1] + self._precision.tie_tolerance
        )
        tie_groups = np.concatenate([[0], np.cumsum(is_boundary)])
        order = order[np.argsort((tie_groups << 32) | rows[order], kind="stable")]
        if self._screen and self._screen.kinds is not None:
            kinds = self._screen.kinds.take(rows[order], mode="clip")
            keep_mask = rows[order] == NO_ROW
            keep_mask[np.unique((seed_key << 32) | kinds, return_index=True)[1]] = True
            order = order[keep_mask]
            seed_key = seed_key[keep_mask]

        top_k = order[
            np.searchsorted(seed_key, updated_seeds)[:, None] + np.arange(self._k)
        ]
        chunk.rows[updated_seeds], chunk.dists[updated_seeds] = (
            rows[top_k],
            dists[top_k],
        )


def _aggregate_bottom_up(
    combine: np.ufunc, leaf_values: list[np.ndarray]
) -> np.ndarray:
    """Return a value for every tree node in heap order, computing each parent from its two children."""
    levels = [np.array(leaf_values)]
    while len(levels[0]) > 1:
        levels.insert(0, combine(levels[0][0::2], levels[0][1::2]))
    return np.concatenate(levels)
