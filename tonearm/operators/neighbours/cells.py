"""Spatial partitioning of large vector groups into compact cells that each fit in one task."""

import math
from collections.abc import Hashable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonearm.functions.hashes import hash_fraction
from tonearm.operators.matrices import as_matrix
from tonearm.operators.neighbours.tree import KdTree
from tonearm.sources.literals import create_local_dataframe

VECTOR = "vector"
GROUP = "_group"
CELL = "_cell"

# The trees are serialized with every task at ten bytes per cell, so their total size is capped.
MAX_CELLS = 1 << 22
LEVELS_PER_STEP = 11
SAMPLE_ROWS_PER_CELL = 64


@dataclass(frozen=True)
class CellMap:
    """Maps vectors to cells using one k-d tree per partitioned group. Other groups have a single cell, 0."""

    trees: dict[Hashable, KdTree]

    @classmethod
    def fit(
        cls, df: DataFrame, group_sizes: dict[Hashable, int], cell_rows: int
    ) -> "CellMap":
        """Partition the given groups into cells of roughly `cell_rows / 2` to `cell_rows` rows.

        The trees are built iteratively. In each step, one task per existing cell splits a bounded sample of that
        cell, so only the splits are collected to the driver. One step creates up to 2,048 cells per group.
        """
        cell_rows = max(cell_rows, 2 * sum(group_sizes.values()) // MAX_CELLS)
        depths = {
            group: math.ceil(math.log2(size / cell_rows))
            for group, size in group_sizes.items()
        }
        cell_map = cls(
            {group: KdTree.uncut() for group, depth in depths.items() if depth > 0}
        )
        for current_depth in range(0, max(depths.values(), default=0), LEVELS_PER_STEP):
            remaining = {
                group: depth - current_depth
                for group, depth in depths.items()
                if depth > current_depth
            }
            levels = {
                group: min(count, LEVELS_PER_STEP) for group, count in remaining.items()
            }
            cell_map = cell_map._deepened(df, levels, group_sizes)
        return cell_map

    @property
    def has_cuts(self) -> bool:
        """Whether any group has more than one cell."""
        return any(tree.depth for tree in self.trees.values())

    def home_cell(self) -> Column:
        """Return the ID of the cell that contains each row's vector."""
        if not self.has_cuts:
            return F.lit(0)

        @F.arrow_udf("int")
        def home_cell(groups: pa.Array, vectors: pa.Array) -> pa.Array:
            points = as_matrix(vectors)
            cell_ids = np.zeros(len(groups), dtype=np.int32)
            for tree, indices in self._by_tree(groups):
                cell_ids[indices] = tree.locate(points[indices])
            return pa.array(cell_ids)

        # A nullable join key would add a null check that evaluates the UDF in a second Python worker.
        return F.coalesce(home_cell(GROUP, VECTOR), F.lit(0))

    def cells_within(self, radius: Column) -> Column:
        """Return an array of the cells within `radius` of each row's vector, including its home cell."""
        if not self.has_cuts:
            return F.array(F.lit(0))

        @F.arrow_udf("array<int>")
        def cells_within(
            groups: pa.Array, vectors: pa.Array, radii: pa.Array
        ) -> pa.Array:
            points = as_matrix(vectors)
            search_radii = radii.to_numpy()
            parent_chunks, cell_chunks = [], []
            for tree, indices in self._by_tree(groups):
                for cell, matched in tree.leaves_within(
                    points[indices], search_radii[indices]
                ):
                    parent_chunks.append(indices[matched])
                    cell_chunks.append(np.full(len(matched), cell, dtype=np.int32))
            parent_indices = np.concatenate(parent_chunks)
            offsets = np.concatenate(
                [[0], np.bincount(parent_indices, minlength=len(groups)).cumsum()]
            )
            return pa.ListArray.from_arrays(
                offsets, np.concatenate(cell_chunks)[np.argsort(parent_indices)]
            )

        return cells_within(GROUP, VECTOR, radius)

    def _by_tree(self, groups: pa.Array) -> Iterator[tuple[KdTree, np.ndarray]]:
        encoded = groups.dictionary_encode()
        codes = encoded.indices.to_numpy()
        group_indices = np.split(
            np.argsort(codes, kind="stable"), np.bincount(codes).cumsum()[:-1]
        )
        for group, indices in zip(
            encoded.dictionary.to_pylist(), group_indices, strict=True
        ):
            yield self.trees.get(group) or KdTree.uncut(), indices

    def _deepened(
        self, df: DataFrame, levels: dict[Hashable, int], sizes: dict[Hashable, int]
    ) -> "CellMap":
        def split_cell(key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
            tree, _ = KdTree.build(as_matrix(sample[VECTOR]), levels[key[0].as_py()])
            key_row = sample.select([GROUP, CELL]).slice(0, 1)
            return key_row.append_column("axes", [[tree.axes]]).append_column(
                "cuts", [[tree.cuts]]
            )

        cell_counts = {
            group: 2 ** (self.trees[group].depth + added_levels)
            for group, added_levels in levels.items()
        }
        rates = [
            (group, SAMPLE_ROWS_PER_CELL * cell_counts[group] / sizes[group])
            for group in levels
        ]
        rates_df = create_local_dataframe(
            df.sparkSession,
            rates,
            StructType([df.schema[GROUP]]).add("_rate", "double"),
        )
        with_rates = df.join(F.broadcast(rates_df), GROUP)
        # Deduplicate the sample, since no split can separate identical vectors.
        distinct_vectors = (
            with_rates.filter(hash_fraction(VECTOR) < F.col("_rate"))
            .select(GROUP, VECTOR)
            .distinct()
        )
        sample = distinct_vectors.withColumn(CELL, self.home_cell())
        schema = f"{sample.select(GROUP, CELL).schema.toDDL()}, axes array<smallint>, cuts array<double>"
        subtrees = {
            (group, cell): KdTree(np.array(axes, dtype=np.int16), np.array(splits))
            for group, cell, axes, splits in sample.groupBy(GROUP, CELL)
            .applyInArrow(split_cell, schema)
            .collect()
        }

        def extend_tree(group: Hashable, tree: KdTree) -> KdTree:
            default_subtree = KdTree.uncut(levels[group])
            return tree.extended(
                [
                    subtrees.get((group, cell), default_subtree)
                    for cell in range(2**tree.depth)
                ]
            )

        return CellMap(
            {
                **self.trees,
                **{group: extend_tree(group, self.trees[group]) for group in levels},
            }
        )
