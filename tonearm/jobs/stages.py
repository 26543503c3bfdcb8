"""Resumable job stages: a restart skips stages that already completed with the same inputs."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tonearm.sources import files
from tonearm.sources.commits import CommitLog


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the names, sizes and modification times of the files under `paths` without reading their contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    file_count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count} files, digest {digest}"


@dataclass(frozen=True)
class StageRunner:
    """Runs the stages of a job. Each stage writes to a subdirectory of `output_dir` named after the stage."""

    spark: SparkSession
    output_dir: str

    def run(self, name: str, inputs: object, write_fn: Callable[[str], object]) -> str:
        """Call `write_fn` to commit the stage's output, unless the latest commit used the same `inputs`.

        Returns the stage directory. The marker file is written after the commit, so partial output is never reused.
        """
        commit_log = CommitLog(self.spark, f"{self.output_dir}/{name}")
        marker_file = f"_INPUTS-{hashlib.sha256(repr(inputs).encode()).hexdigest()}"
        latest_commit = commit_log.newest()
        if latest_commit is None or not files.exists(
            self.spark, f"{latest_commit.path}/{marker_file}"
        ):
            write_fn(commit_log.path)
            files.write_text(
                self.spark, f"{commit_log.newest().path}/{marker_file}", repr(inputs)
            )
        return commit_log.path
