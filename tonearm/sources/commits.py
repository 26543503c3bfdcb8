"""Atomic commits stored as numbered directories that become visible to readers only when complete.

A writer writes to a new directory and then adds a commit marker. An interrupted write leaves an
uncommitted directory, which readers ignore, and earlier commits remain readable. Nothing is renamed
or deleted, so the protocol is also safe on object stores. Assumes a single writer at a time.
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonearm.sources import files
from tonearm.sources.literals import empty_table

MARKER = "_COMMITTED"
NOTE = "_NOTE.json"

# An append log compacts this many directories into one once they are at the same compaction level.
FOLDERS_PER_MERGE = 16

_DIGITS = 9


@dataclass(frozen=True)
class Commit:
    """A committed directory, with its sequence number and writer-assigned tag."""

    path: str
    number: int
    tag: str


@dataclass(frozen=True)
class CommitLog:
    """A log of commits stored as `<number>-<tag>` directories under `path`."""

    spark: SparkSession
    path: str

    @contextmanager
    def commit(self, tag: str, metadata: Mapping | None = None) -> Iterator[str]:
        """Yield a new directory to write to, and commit it with optional `metadata` if the block succeeds."""
        last_name = next(self._names_last_first(), None)
        number = int(last_name.partition("-")[0]) + 1 if last_name else 0
        commit_dir = f"{self.path}/{number:0{_DIGITS}d}-{tag}"
        yield commit_dir
        if metadata:
            files.write_text(self.spark, f"{commit_dir}/{NOTE}", json.dumps(metadata))
        files.write_text(self.spark, f"{commit_dir}/{MARKER}", "")

    def newest_first(self) -> Iterator[Commit]:
        """Yield commits from newest to oldest, checking commit markers lazily."""
        for name in self._names_last_first():
            if files.exists(self.spark, f"{self.path}/{name}/{MARKER}"):
                yield self._commit_named(name)

    def newest(self) -> Commit | None:
        """Return the latest commit, or `None` if nothing has been committed."""
        return next(self.newest_first(), None)

    def note_of(self, commit: Commit | None) -> dict:
        """Return the metadata stored with `commit`, or an empty dict if there is none."""
        has_metadata = commit is not None and files.exists(
            self.spark, f"{commit.path}/{NOTE}"
        )
        return (
            json.loads(files.read_text(self.spark, f"{commit.path}/{NOTE}"))
            if has_metadata
            else {}
        )

    def older_than(self, commit: Commit) -> list[str]:
        """Return the paths of all directories older than `commit`, including uncommitted ones."""
        return [
            path
            for name in self._names_last_first()
            if (path := f"{self.path}/{name}") < commit.path
        ]

    def read(
        self, commits: Iterable[Commit], schema: StructType, part: str = ""
    ) -> DataFrame:
        """Read the Parquet data in `commits`. If `part` is given, read only that subdirectory, where it exists."""
        paths = [f"{commit.path}/{part}" for commit in commits]
        existing_paths = [
            path for path in paths if not part or files.exists(self.spark, path)
        ]
        return (
            self.spark.read.schema(schema).parquet(*existing_paths)
            if existing_paths
            else empty_table(self.spark, schema)
        )

    def _commit_named(self, name: str) -> Commit:
        number, _, tag = name.partition("-")
        return Commit(f"{self.path}/{name}", int(number), tag)

    def _names_last_first(self) -> Iterator[str]:
        return files.names_last_first(self.spark, self.path, "[0-9]" * _DIGITS + "-*")


class AppendLog(CommitLog):
    """An append-only log with tiered compaction. The latest commit lists the other O(log n) live commits."""

    @contextmanager
    def extend(
        self, tag: str, metadata: Mapping | None = None
    ) -> Iterator[tuple[str, list[Commit]]]:
        """Like `commit`, but also yield the commits to compact. The caller must copy their rows into the new directory."""
        retained, to_compact, level = self._levels(), [], 0
        while (
            len(same_level := [name for name in retained if retained[name] == level])
            >= FOLDERS_PER_MERGE - 1
        ):
            retained, to_compact, level = (
                {name: lvl for name, lvl in retained.items() if lvl > level},
                to_compact + same_level,
                level + 1,
            )
        with self.commit(
            tag, {**(metadata or {}), "level": level, "earlier": retained}
        ) as commit_dir:
            yield commit_dir, list(map(self._commit_named, to_compact))

    def live(self) -> list[Commit]:
        """Return the live commits, which together contain every row exactly once."""
        return list(map(self._commit_named, self._levels()))

    def superseded_folders(self) -> list[str]:
        """Return the directories that new readers no longer need. Deleting them is left to a retention job."""
        live_commits = self.live()
        latest = max(live_commits, key=lambda commit: commit.number, default=None)
        return (
            sorted(
                set(self.older_than(latest)) - {commit.path for commit in live_commits}
            )
            if latest
            else []
        )

    def _levels(self) -> dict[str, int]:
        """Map each live directory to its compaction level. Without level metadata, every commit is live at level 0."""
        latest = self.newest()
        if "level" not in (metadata := self.note_of(latest)):
            return {commit.path.rpartition("/")[2]: 0 for commit in self.newest_first()}
        return metadata["earlier"] | {latest.path.rpartition("/")[2]: metadata["level"]}
