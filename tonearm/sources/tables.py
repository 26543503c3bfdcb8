"""Mutable Parquet tables that stay readable if a write fails partway through."""

from collections.abc import Callable, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonearm.operators.layout import write_partition_id
from tonearm.operators.ranking import latest_per_key
from tonearm.sources import files
from tonearm.sources.commits import Commit, CommitLog, AppendLog
from tonearm.sources.lookups import prefilter_by_join_keys, write_for_lookup
from tonearm.sources.scratch import materialize

BASE = "base"
CHANGES = "changes"

COMPACTION_CHECK_INTERVAL = 16
COMPACTION_SHARE = 0.25
MAX_CHANGE_SETS = 2048


class MergeTable:
    """A merge-on-read table that keeps the latest version of each key.

    A merge writes only the incoming rows, which are applied to the base at read time, so a small update never
    rewrites a large table. Merges are idempotent and order-independent. Unversioned base rows may have
    duplicate or null keys; the first update of a key replaces all of its duplicates.
    Each file is optimized for lookups by the key, or by the `lookup` column. If `lookup` is given, an unpartitioned
    base is also range-partitioned by it, so that each value is stored in a single file.
    """

    KIND = "merged"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        version: Sequence[str],
        partition_by: Sequence[str] = (),
        lookup: str | None = None,
    ):
        self._log = CommitLog(spark, path)
        self._schema = schema
        self._key = key
        self._version = version
        self._partition_by = partition_by
        self._lookup = lookup or key
        self._is_ranged = lookup is not None
        settings = {
            "key": key,
            "version": version,
            "partition_by": partition_by,
            "lookup": lookup,
        }
        self._note = _note(self.KIND, schema, **settings)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._log.newest() is not None

    def replace(
        self,
        df: DataFrame,
        split_by: Sequence[str] = (),
        derive: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite the table with `df`. Missing version columns are filled with nulls.

        `split_by` names helper columns used to split a partition across several write tasks.
        `derive` adds derived columns; it runs after the shuffle, so they don't have to be shuffled.
        """
        missing_cols = [name for name in self._version if name not in df.columns]
        output_df = df.withColumns(
            {
                name: F.lit(None).cast(self._schema[name].dataType)
                for name in missing_cols
            }
        )
        if self._partition_by:
            # Rebalancing keeps the file count per partition low while still splitting skewed partitions.
            output_df = output_df.hint("rebalance", *self._partition_by, *split_by)
        elif self._is_ranged:
            output_df = output_df.repartitionByRange(self._lookup)
        if derive:
            output_df = derive(output_df)
        with self._log.commit(BASE, self._note) as folder:
            write_for_lookup(
                output_df.select(self._schema.names),
                folder,
                self._lookup,
                self._partition_by,
            )

    def merge(self, df: DataFrame) -> None:
        """Upsert `df`, whose keys must be non-null, and compact once enough changes have accumulated."""
        with self._log.commit(CHANGES, self._note) as folder:
            self._write_changes(df.select(self._schema.names), folder)
        if (
            self._log.newest().number % COMPACTION_CHECK_INTERVAL == 0
            and self._is_worth_compacting()
        ):
            self.compact()

    def compact(self) -> None:
        """Compact all changes into a new base. Large partitions are split across several write tasks."""
        df = self.read()
        writer_id = (
            write_partition_id(df, self._partition_by)
            if self._partition_by
            else F.lit(0)
        )
        self.replace(df.withColumn("_writer", writer_id), split_by=["_writer"])

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        base_commits, change_commits = self._current()
        base = self._log.read(base_commits, self._schema).select(self._schema.names)
        if not change_commits:
            return base
        changes = self._log.read(change_commits, self._schema)
        # Spark broadcasts small key sets. For larger ones, adaptive execution splits skewed keys in the base,
        # but only if the other side of the join is a plain scan, so the keys are not deduplicated.
        keys = changes.select(self._key)
        unchanged = base.join(keys, self._key, "left_anti")
        matched = base.filter(F.col(self._version[-1]).isNotNull()).join(
            keys, self._key, "left_semi"
        )
        latest = latest_per_key(changes.unionByName(matched), self._key, self._version)
        return unchanged.unionByName(latest).select(self._schema.names)

    def read_keys(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key in `df`. For small key sets, most other data is skipped."""
        base, changes = (
            self._log.read(commits, self._schema) for commits in self._current()
        )
        versions = prefilter_by_join_keys(base.unionByName(changes), df, self._key)
        return latest_per_key(
            versions.join(df.select(self._key), self._key, "left_semi"),
            self._key,
            self._version,
        )

    def superseded_folders(self) -> list[str]:
        """List directories that new readers no longer need. Deleting them is left to a retention job."""
        base, _ = self._current()
        return self._log.older_than(base[0]) if base else []

    def _write_changes(self, df: DataFrame, folder: str) -> None:
        write_for_lookup(
            latest_per_key(df, self._key, self._version), folder, self._lookup
        )

    def _current(self) -> tuple[list[Commit], list[Commit]]:
        """Return the latest base commit, if any, and the change commits made after it."""
        changes = []
        for commit in self._log.newest_first():
            if commit.tag == BASE:
                return [commit], changes
            changes.append(commit)
        return [], changes

    def _is_worth_compacting(self) -> bool:
        base, changes = self._current()
        return len(changes) >= MAX_CHANGE_SETS or self._size(
            changes
        ) >= COMPACTION_SHARE * self._size(base)

    def _size(self, commits: Sequence[Commit]) -> int:
        return sum(
            files.size_in_bytes(self._log.spark, commit.path) for commit in commits
        )


class MergeOnWriteTable(MergeTable):
    """A `MergeTable` for read-heavy workloads, which resolves versions at write time.

    Each merge writes the latest version of every key changed since the base, plus delete markers for the base rows
    they supersede. Both use the base's layout, so a filter on a partition column or on `lookup` prunes all three.
    """

    KIND = "served"

    def read(self) -> DataFrame:
        return self._overlaid([self._key])

    def read_placed(self) -> DataFrame:
        """Read rows with non-null key, partition and `lookup` values, optimized for pruning on those columns."""
        return self._overlaid(self._place).dropna(subset=self._place)

    @property
    def _place(self) -> list[str]:
        return list(dict.fromkeys([self._key, self._lookup, *self._partition_by]))

    def _overlaid(self, join_keys: list[str]) -> DataFrame:
        base_commits, change_commits = self._current()
        df = self._log.read(base_commits, self._schema)
        if change_commits:
            deletes, latest = (
                self._log.read(change_commits, self._schema, subdir)
                for subdir in ("displaced", "won")
            )
            df = df.join(deletes.select(join_keys), join_keys, "left_anti").unionByName(
                latest
            )
        return df.select(self._schema.names)

    def _write_changes(self, df: DataFrame, folder: str) -> None:
        base_commits, change_commits = self._current()
        changes = materialize(
            df.unionByName(self._log.read(change_commits, self._schema, "won")),
            "arrived",
        )
        matched = self._log.read(base_commits, self._schema).join(
            changes.select(self._key), self._key, "left_semi"
        )
        matched = materialize(matched, "touched")
        latest = latest_per_key(changes.unionByName(matched), self._key, self._version)
        for subdir, output_df in {
            "won": latest,
            "displaced": matched.select(self._place).distinct(),
        }.items():
            rebalanced = output_df.hint("rebalance", *self._partition_by)
            write_for_lookup(
                rebalanced, f"{folder}/{subdir}", self._lookup, self._partition_by
            )

    def _current(self) -> tuple[list[Commit], list[Commit]]:
        base, changes = super()._current()
        if changes and self._log.note_of(changes[0]).get("kind") != self.KIND:
            raise ValueError(
                f"{changes[0].path} holds changes in another layout; build the table anew"
            )
        return base, changes[:1]

    def _is_worth_compacting(self) -> bool:
        return (
            len(super()._current()[1]) >= MAX_CHANGE_SETS
            or super()._is_worth_compacting()
        )


class AppendTable:
    """An append-only table written in named batches. A batch replayed after a restart is ignored."""

    KIND = "appended"

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._log = AppendLog(spark, path)
        self._schema = schema

    def append(self, df: DataFrame, batch: str) -> None:
        """Append `df`, unless `batch` is the name of the last committed batch."""
        if not _is_latest_commit(self._log, batch):
            with self._log.extend(batch, _note(self.KIND, self._schema)) as (
                folder,
                to_compact,
            ):
                df.select(self._schema.names).union(
                    self._log.read(to_compact, self._schema)
                ).write.parquet(folder)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._log.read(self._log.live(), self._schema)

    def superseded_folders(self) -> list[str]:
        """List directories whose rows have been compacted into a later commit."""
        return self._log.superseded_folders()


class RunningTotalsTable:
    """Running totals per key, for key sets small enough to rewrite with every batch."""

    KIND = "totals"

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self._log = CommitLog(spark, path)
        self._schema = schema
        self._keys = keys

    def add(self, increments: DataFrame, batch: str) -> None:
        """Add `increments` to the totals, unless `batch` is the name of the last committed batch."""
        if not _is_latest_commit(self._log, batch):
            sums = [
                F.sum(name).alias(name)
                for name in self._schema.names
                if name not in self._keys
            ]
            totals = self.read().unionByName(increments).groupBy(*self._keys).agg(*sums)
            with self._log.commit(
                batch, _note(self.KIND, self._schema, keys=self._keys)
            ) as folder:
                totals.write.parquet(folder)

    def read(self) -> DataFrame:
        """Read the totals as of the last committed batch."""
        return self._log.read(islice(self._log.newest_first(), 1), self._schema)


def open_table(
    spark: SparkSession, path: str
) -> MergeTable | AppendTable | RunningTotalsTable:
    """Open the table at `path` using the class that wrote its latest commit."""
    log = CommitLog(spark, path)
    metadata = log.note_of(log.newest())
    for table_cls in (MergeTable, MergeOnWriteTable, AppendTable, RunningTotalsTable):
        if metadata.get("kind") == table_cls.KIND:
            return table_cls(
                spark,
                path,
                StructType.fromJson(metadata["schema"]),
                **metadata["settings"],
            )
    raise ValueError(
        f"{path} holds no table of a known kind; read it through the job that wrote it"
    )


def _note(kind: str, schema: StructType, **settings: object) -> dict:
    return {"kind": kind, "schema": schema.jsonValue(), "settings": settings}


def _is_latest_commit(log: CommitLog, tag: str) -> bool:
    latest_commit = log.newest()
    return latest_commit is not None and latest_commit.tag == tag
