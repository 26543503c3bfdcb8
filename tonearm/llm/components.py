"""Connected components of a graph stored as an edge list.

Each iteration contracts a bounded number of edges per task into stars, then applies the large-star and
small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which converge in a
polylogarithmic number of iterations. Edges stay in scratch tables; only counts are collected to the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.operators.joins import lookup_join
from tonearm.sources.scratch import materialize

LINKS_SCHEMA = "node long, root long"
LINKS_PER_TASK = 500_000


class UnionFind:
    """Union-find over the indices in `range(size)`. `roots[i]` is the smallest index connected to `i`."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        while True:
            src, dst = self.roots[src], self.roots[dst]
            roots_differ = src != dst
            if not roots_differ.any():
                return
            src, dst = src[roots_differ], dst[roots_differ]
            np.minimum.at(self.roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links_between(self, nodes: np.ndarray) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, using `nodes` to map indices to node ids."""
        leaves = np.flatnonzero(self.roots != np.arange(len(nodes)))
        return pa.record_batch(
            {"node": nodes[leaves], "root": nodes[self.roots[leaves]]}
        )


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each linked `node` to its `root`, the smallest node in its component. Roots get no row of their own.

    `links` holds undirected edges in the columns `node` and `root`. Duplicate edges and self-loops are allowed.
    """
    while True:
        links = materialize(links.select("node", "root"), "links")
        num_partitions = max(1, math.ceil(links.count() / links_per_task))
        contracted = links.coalesce(num_partitions).mapInArrow(
            lambda batches: _contract_partition(batches, links_per_task), LINKS_SCHEMA
        )
        stars = materialize(contracted, "stars")
        if _are_disjoint_stars(stars):
            return stars
        links = _small_star(materialize(_large_star(stars), "links"))


def with_component_id(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest `first_id` reachable through `links`, to `nodes` (`node`, `first_id`, ...)."""
    with_roots = nodes.join(connected_components(links), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    with_roots = materialize(with_roots, "rooted")
    component_ids = materialize(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "components",
    )
    return lookup_join(with_roots, component_ids, "root").drop("root")


def _contract_partition(
    batches: Iterator[pa.RecordBatch], buffer_limit: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(
            np.column_stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        )
        if sum(map(len, buffer)) >= buffer_limit:
            yield _to_star_links(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _to_star_links(np.concatenate(buffer))


def _to_star_links(pairs: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(pairs, return_inverse=True)
    union_find = UnionFind(len(nodes))
    union_find.link(*node_indices.reshape(-1, 2).T)
    return union_find.links_between(nodes)


def _symmetrize_links(links: DataFrame) -> DataFrame:
    return links.unionByName(
        links.select(F.col("root").alias("node"), F.col("node").alias("root"))
    )


def _are_disjoint_stars(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_links(links)
        .groupBy("node")
        .agg(F.min("root").alias("least"), F.count("*").alias("degree"))
    )
    return (
        node_stats.filter(
            (F.col("least") < F.col("node")) & (F.col("degree") > 1)
        ).count()
        == 0
    )


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return materialize(
        links.groupBy("node").agg(F.least(F.min("root"), "node").alias("least")),
        "least",
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node to the minimum node in the neighbourhood of each of its smaller neighbours."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "root")
    return lookup_join(links, min_neighbours, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _find_min_neighbours(links)
    relinked = lookup_join(links, min_neighbours, "node").select(
        F.col("root").alias("node"), "least"
    )
    return (
        relinked.unionByName(min_neighbours)
        .filter(F.col("node") != F.col("least"))
        .distinct()
        .toDF("node", "root")
    )
