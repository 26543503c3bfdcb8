"""The k-nearest-neighbour join.

Candidates are partitioned into compact cells of bounded size, and a search has three passes:

1. Each seed (query row) probes its home cell. The k-th distance there is an upper bound on its true k-th distance.
2. Each seed probes the other cells within that bound, and the matches are shuffled to its home cell.
3. The home cell is searched again and its matches are merged with those from the other cells.

Searching the home cell twice avoids writing and shuffling full neighbour lists, which are several times
larger than the vectors. A group that fits in one task only needs the last pass.

The result is exact. In low dimensions a seed probes only a few cells regardless of table size, so
compute and shuffle scale linearly. In high dimensions little can be pruned, and the join becomes a
blocked matrix product in which each task emits only k matches per probe.

Task size stays bounded under skew. A cell with many duplicates of one vector is first pruned to those that
could appear in a neighbour list; if it is still too large it is split into shards, all of which are probed. A
block (one shard of a cell) with too many probes is replicated, and the probes are salted across the replicas.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tonearm.operators.neighbours.blocks import (
    FOUND,
    RADIUS,
    BlockFunction,
    BlockSearch,
)
from tonearm.operators.neighbours.cells import CELL, GROUP, VECTOR, CellMap
from tonearm.operators.neighbours.parts import (
    PARTS,
    compute_salt_counts,
    explode_salts,
    assign_salt,
    with_salt_count,
)
from tonearm.operators.neighbours.rules import AnyCandidate
from tonearm.operators.neighbours.scan import SearchTolerance
from tonearm.operators.ranking import RANK
from tonearm.sources.literals import empty_table
from tonearm.sources.lookups import prefilter_by_join_keys
from tonearm.sources.scratch import materialize

MIN_CELL_ROWS = 8192
MAX_CELL_ROWS = 150_000
MAX_CELL_VALUES = 1 << 23
CELLS_PER_CORE = 2
MAX_PARTITIONS = 1 << 16

# A task holds its candidates, probes and all their matches in memory at once; the matches use the most.
MAX_TASK_ROWS = 200_000
MAX_TASK_FINDS = 1 << 20

# Only the largest groups are split into cells, to bound the data collected. Other large groups are sharded.
MAX_CUT_GROUPS = 4096

_SHARD = "_shard"
_SLICE = "_slice"
_HOME = "_home"
_IS_SEED = "_is_seed"
_CELL_KEY = [GROUP, CELL]
_BLOCK_KEY = [GROUP, CELL, _SHARD]
_TASK_KEY = [GROUP, CELL, _SHARD, _SLICE]


class NeighbourIndex:
    """A partitioned index of candidates that can be reused across searches.

    `candidates` needs a `vector` of `dimensions` finite doubles. It is read several times, so pass a table scan.
    `columns` are returned for each neighbour and break distance ties in ascending order. With
    `within`, a seed only matches candidates with the same value in that non-null column. `rule` filters
    the candidates further. `cell_rows` overrides the cell size, which is otherwise derived from the core count.
    """

    def __init__(
        self,
        candidates: DataFrame,
        columns: Sequence[str],
        dimensions: int,
        k: int,
        *,
        within: str | None = None,
        rule: AnyCandidate | None = None,
        cell_rows: int | None = None,
    ):
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        self._columns = list(columns)
        self._k = k
        self._rule = rule or AnyCandidate()
        self._group = F.col(within) if within else F.lit(0)
        grouped = candidates.select(self._group.alias(GROUP), VECTOR, *columns)

        large_groups = (
            grouped.groupBy(GROUP)
            .count()
            .where(F.col("count") > (cell_rows or MIN_CELL_ROWS))
        )
        sizes = dict(
            large_groups.orderBy(F.desc("count")).limit(MAX_CUT_GROUPS).collect()
        )
        cores = candidates.sparkSession.sparkContext.defaultParallelism
        target_rows = sum(sizes.values()) // (CELLS_PER_CORE * cores)
        cell_rows = cell_rows or max(
            MIN_CELL_ROWS,
            min(target_rows, MAX_CELL_ROWS, MAX_CELL_VALUES // dimensions),
        )
        self._task_rows = max(cell_rows, min(2 * cell_rows, MAX_TASK_ROWS))
        self._task_visits = max(1, min(self._task_rows, MAX_TASK_FINDS // k))

        oversized = {
            group: size for group, size in sizes.items() if size > self._task_rows
        }
        self._cells = CellMap.fit(grouped, oversized, cell_rows)
        self._candidates = grouped.withColumns(
            {CELL: self._cells.home_cell(), _SHARD: F.lit(0)}
        )
        self._shards: DataFrame | None = None
        # Cells are few and large, so use about one partition per cell instead of the session default.
        self._partitions = (
            max(cores, min(2 * sum(sizes.values()) // cell_rows, MAX_PARTITIONS))
            if sizes
            else None
        )
        if oversized:
            self._relieve_crowded_cells()

    def search(
        self, seeds: DataFrame, *, tie_tolerance: float = 0.0, slack: float = 0.0
    ) -> DataFrame:
        """Return up to `k` rows per seed: its columns except `vector`, then `rank`, the candidate columns and `dist`.

        Those seed columns must uniquely identify each seed. Distances up to `tie_tolerance` apart count as
        tied. A positive `slack` trades accuracy for speed: each returned distance is at most `1 + slack`
        times the true distance at that rank.
        """
        tolerance = SearchTolerance(tie_tolerance, slack)
        search = BlockSearch(
            self._columns,
            self._k,
            tolerance,
            self._rule.screen_maker(),
            self._rule.once_per(),
        )
        seed_cols = [name for name in seeds.columns if name != VECTOR]
        home_exprs = {
            CELL: self._cells.home_cell(),
            _SHARD: F.lit(0),
            RADIUS: F.lit(math.inf),
        }
        probes = materialize(
            seeds.withColumn(GROUP, self._group).withColumns(home_exprs), "visits"
        )
        is_split = self._cells.has_cuts or self._shards is not None
        if is_split:
            probes = self._bounded(probes, seed_cols, search)

        # Remote (non-home) probes can far outnumber the seeds, so they are recomputed after counting, not materialized.
        remote = (
            self._further_visits(probes, tolerance)
            if is_split
            else probes.withColumn(_HOME, F.lit(0)).limit(0)
        )
        # The last two passes use the same salt count per block, so they share one shuffle of the candidates.
        load = F.greatest(F.count(_HOME), F.count_if(F.isnull(_HOME)))
        all_probes = probes.unionByName(remote, allowMissingColumns=True)
        salt_counts = compute_salt_counts(
            all_probes, _BLOCK_KEY, self._task_visits, at_least=1, load=load
        )
        schema = self._list_schema(probes, seed_cols)
        if salt_counts is None:
            return _explode_neighbours(
                empty_table(seeds.sparkSession, schema), seed_cols
            )

        # Reset the radius: with slack, starting from it would skip some of the matches that produced it.
        home_probes = self._rule.prepare(
            probes.withColumn(RADIUS, home_exprs[RADIUS]), self._candidates, _BLOCK_KEY
        )
        if is_split:
            matches = self._finds_elsewhere(remote, salt_counts, seed_cols, search)
            combined = self._dealt(
                home_probes.unionByName(matches, allowMissingColumns=True),
                salt_counts,
                seed_cols,
            )
            salted = self._with_best_finds(combined, seed_cols, tie_tolerance)
        else:
            salted = self._dealt(home_probes, salt_counts, seed_cols)
        return _explode_neighbours(
            self._visit(salted, salt_counts, self._columns, search.lists, schema),
            seed_cols,
        )

    def _relieve_crowded_cells(self) -> None:
        skewed_cells = compute_salt_counts(
            self._candidates, _CELL_KEY, self._task_rows, at_least=2
        )
        if skewed_cells is None:
            return
        skewed_rows = self._candidates.join(skewed_cells, _CELL_KEY, "left_semi")
        unskewed_rows = self._candidates.join(skewed_cells, _CELL_KEY, "left_anti")
        pruned = materialize(
            self._rule.thin(skewed_rows, [GROUP, VECTOR], self._columns, self._k),
            "thinned",
        )
        self._shards = compute_salt_counts(
            pruned, _CELL_KEY, self._task_rows, at_least=2
        )
        sharded = with_salt_count(pruned, self._shards).withColumn(
            _SHARD, assign_salt([VECTOR, *self._columns])
        )
        self._candidates = unskewed_rows.unionByName(sharded.drop(PARTS))

    def _bounded(
        self, probes: DataFrame, seed: Sequence[str], search: BlockSearch
    ) -> DataFrame:
        """Set each home probe's search radius from its home block, if its group spans multiple blocks."""
        is_split = F.col(GROUP).isin(list(self._cells.trees)) | (F.col(PARTS) > 1)
        split, unsplit = (
            with_salt_count(probes, self._shards).where(c).drop(PARTS)
            for c in (is_split, ~is_split)
        )
        salt_counts = compute_salt_counts(
            split, _BLOCK_KEY, self._task_rows, at_least=1
        )
        if salt_counts is None:
            return probes
        if search.make_screen is None and search.precision == SearchTolerance():
            # With no filter or tolerance, the k-th distance depends only on the vectors.
            search = replace(search, columns=[])
        salted = self._dealt(
            self._rule.prepare(split, self._candidates, _BLOCK_KEY), salt_counts, seed
        )
        bounded = self._visit(
            salted,
            salt_counts,
            search.columns,
            search.radii,
            probes.schema.toNullable(),
        )
        return materialize(bounded, "bounds").unionByName(unsplit)

    def _further_visits(
        self, probes: DataFrame, tolerance: SearchTolerance
    ) -> DataFrame:
        """Generate a probe for each non-home block that could improve the seed's neighbour list."""
        nearby_cells = self._cells.cells_within(F.col(RADIUS) / (1 + tolerance.slack))
        cell_probes = probes.withColumnRenamed(CELL, _HOME).withColumn(
            CELL, F.explode(nearby_cells)
        )
        block_probes = with_salt_count(cell_probes, self._shards).withColumn(
            _SHARD, explode_salts()
        )
        return block_probes.where(
            (F.col(CELL) != F.col(_HOME)) | (F.col(_SHARD) > 0)
        ).drop(PARTS)

    def _finds_elsewhere(
        self,
        remote_probes: DataFrame,
        salt_counts: DataFrame,
        seed: Sequence[str],
        search: BlockSearch,
    ) -> DataFrame:
        """Return the non-empty match arrays of the remote probes, rekeyed to each seed's home block."""
        salted = self._dealt(
            self._rule.prepare(remote_probes, self._candidates, _BLOCK_KEY),
            salt_counts,
            seed,
        )
        schema = self._list_schema(remote_probes, [*seed, GROUP, _HOME])
        matches = self._visit(
            salted, salt_counts, self._columns, search.lists, schema
        ).where(F.array_size(FOUND) > 0)
        return matches.withColumnRenamed(_HOME, CELL).withColumn(_SHARD, F.lit(0))

    def _with_best_finds(
        self, combined: DataFrame, seed: Sequence[str], tie_tolerance: float
    ) -> DataFrame:
        """Given a union of home probes and remote matches, return each probe with its top `k` remote matches.

        Every window's partition key starts with the task key, so the existing partitioning is reused.
        """
        df = (
            combined.withColumn(_IS_SEED, F.isnull(FOUND))
            .select("*", F.inline_outer(FOUND))
            .drop(FOUND)
        )
        probe_key = [*_TASK_KEY, *seed]
        df = self._rule.reconcile(df, [*probe_key, _IS_SEED], ["dist", *self._columns])
        seed_window = Window.partitionBy(*probe_key, _IS_SEED)
        sort_key = F.col("dist")
        if tie_tolerance:
            dist_window = seed_window.orderBy("dist")
            sort_key = F.count_if(
                sort_key > F.lag("dist").over(dist_window) + tie_tolerance
            ).over(dist_window)
        rank = F.row_number().over(seed_window.orderBy("_nearness", *self._columns))
        ranked = df.withColumn("_nearness", sort_key).withColumn("_place", rank)
        top_k = F.when(
            ~F.col(_IS_SEED) & (F.col("_place") <= self._k),
            F.struct(*self._columns, "dist"),
        )
        with_matches = ranked.withColumn(
            FOUND, F.collect_list(top_k).over(Window.partitionBy(*probe_key))
        )
        return with_matches.where(_IS_SEED).select(combined.columns)

    def _list_schema(self, probes: DataFrame, probe_cols: Sequence[str]) -> StructType:
        neighbour = StructType(
            [self._candidates.schema[name] for name in self._columns]
        ).add("dist", DoubleType())
        return (
            StructType([probes.schema[name] for name in probe_cols])
            .add(FOUND, ArrayType(neighbour))
            .toNullable()
        )

    def _dealt(
        self, probes: DataFrame, salt_counts: DataFrame, seed: Sequence[str]
    ) -> DataFrame:
        return self._by_task(
            _join_on_block_key(probes, salt_counts)
            .withColumn(_SLICE, assign_salt(seed))
            .drop(PARTS)
        )

    def _by_task(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._partitions, *_TASK_KEY) if self._partitions else df

    def _visit(
        self,
        salted_probes: DataFrame,
        salt_counts: DataFrame,
        columns: Sequence[str],
        make_function: Callable[[pa.Schema], BlockFunction],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup salted probes with their block's candidate vectors and `columns`, then apply a function per group."""
        blocks = prefilter_by_join_keys(
            self._candidates.select(*_BLOCK_KEY, VECTOR, *columns), salt_counts, GROUP
        )
        replicas = self._by_task(
            _join_on_block_key(blocks, salt_counts)
            .withColumn(_SLICE, explode_salts())
            .drop(PARTS)
        )
        cogrouped = salted_probes.groupBy(*_TASK_KEY).cogroup(
            replicas.groupBy(*_TASK_KEY)
        )
        return cogrouped.applyInArrow(make_function(to_arrow_schema(schema)), schema)


def _join_on_block_key(df: DataFrame, salt_counts: DataFrame) -> DataFrame:
    # Take the join key from a fresh copy of `salt_counts`. Literals in `df` would be folded into it, adding a shuffle.
    return salt_counts.toDF(*salt_counts.columns).join(df, _BLOCK_KEY)


def _explode_neighbours(df: DataFrame, seed: Sequence[str]) -> DataFrame:
    return df.select(*seed, F.posexplode(FOUND).alias(RANK, FOUND)).select(
        *seed, RANK, f"{FOUND}.*"
    )
