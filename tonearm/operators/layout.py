"""Helpers for reading optimizer estimates and tuning query plans. None of them changes query results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_SKETCH_TASKS = 1 << 15
MIN_ROWS_PER_WRITER = 8192


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a scan, it is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of `df` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(df) <= threshold


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the number of tasks that build sketches, because one task has to merge all sketches of a group."""
    return df.coalesce(MAX_SKETCH_TASKS)


def target_rows_per_task(spark: SparkSession, row_count: int) -> float:
    """Return the number of rows each task should write, aiming for about two tasks per core."""
    return max(
        MIN_ROWS_PER_WRITER, row_count / (2 * spark.sparkContext.defaultParallelism)
    )


def write_partition_id(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """Return a salt that splits each output partition across writers in proportion to its size. Counts `df` eagerly."""
    partition_hash = F.xxhash64(*partition_by)
    rows_per_task = target_rows_per_task(df.sparkSession, df.count())
    # Safe to collect: at most two partitions per core can exceed the target.
    large_partitions = (
        df.groupBy(partition_hash)
        .count()
        .filter(F.col("count") > rows_per_task)
        .collect()
    )
    writer_counts = [
        F.when(partition_hash == value, 1 + int(size // rows_per_task))
        for value, size in large_partitions
    ]
    return F.spark_partition_id() % F.coalesce(*writer_counts, F.lit(1))


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed below `df`.

    Pushing a filter through a projection inlines every expression it references, so a parsed column
    would be parsed again for each predicate on it.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
