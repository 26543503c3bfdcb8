"""A balanced k-d tree, used both to partition a table into cells and to search within a cell."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tonearm.operators.matrices import euclidean_norms

_VARIANCE_SAMPLE_SIZE = 256


@dataclass(frozen=True)
class KdTree:
    """A complete binary tree in heap order. A point goes left if it is at most the split value on the node's axis."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def uncut(cls, depth: int = 0) -> "KdTree":
        """Create a tree that maps every point to its first leaf."""
        return cls(
            np.zeros(2**depth - 1, dtype=np.int16), np.full(2**depth - 1, np.inf)
        )

    @classmethod
    def build(cls, points: np.ndarray, depth: int) -> tuple["KdTree", list[np.ndarray]]:
        """Split `points` at the median `depth` times, returning the tree and the row indices in each leaf.

        Duplicate points are distributed across leaves in row index order.
        """
        tree = cls.uncut(depth)
        level = [np.arange(len(points))]
        for _ in range(depth):
            next_level = []
            for node, indices in enumerate(level, start=len(level) - 1):
                mid = (len(indices) + 1) // 2
                if len(indices):
                    axis = (
                        points[indices[:: 1 + len(indices) // _VARIANCE_SAMPLE_SIZE]]
                        .var(axis=0)
                        .argmax()
                    )
                    indices = indices[np.argsort(points[indices, axis], kind="stable")]
                    tree.axes[node], tree.cuts[node] = (
                        axis,
                        points[indices[mid - 1], axis],
                    )
                next_level += [indices[:mid], indices[mid:]]
            level = next_level
        return tree, level

    @property
    def depth(self) -> int:
        """The number of splits from the root to any leaf."""
        return len(self.cuts).bit_length()

    def extended(self, subtrees: Sequence["KdTree"]) -> "KdTree":
        """Return a new tree with the leaves replaced, left to right, by `subtrees` of equal depth."""
        levels = [
            slice(2**level - 1, 2 ** (level + 1) - 1)
            for level in range(subtrees[0].depth)
        ]
        axes = [subtree.axes[level] for level in levels for subtree in subtrees]
        splits = [subtree.cuts[level] for level in levels for subtree in subtrees]
        return KdTree(
            np.concatenate([self.axes, *axes]), np.concatenate([self.cuts, *splits])
        )

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each point."""
        indices = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.intp)
        for _ in range(self.depth):
            nodes = (
                2 * nodes + 1 + (points[indices, self.axes[nodes]] > self.cuts[nodes])
            )
        return nodes - len(self.cuts)

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf whose region is within the radius of any point, along with those points' indices."""
        stack = [(0, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, indices, axis_dists = stack.pop()
            if node >= len(self.cuts):
                yield node - len(self.cuts), indices
                continue
            axis = self.axes[node]
            split_offset = points[indices, axis] - self.cuts[node]
            for child, offset in (
                (2 * node + 2, -split_offset),
                (2 * node + 1, split_offset),
            ):
                child_axis_dists = axis_dists.copy()
                child_axis_dists[:, axis] = np.maximum(axis_dists[:, axis], offset)
                within_radius = euclidean_norms(child_axis_dists) <= radii[indices]
                if within_radius.any():
                    stack.append(
                        (child, indices[within_radius], child_axis_dists[within_radius])
                    )
