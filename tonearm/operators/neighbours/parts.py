"""Salting for skewed keys that have too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.sources.scratch import materialize

PARTS = "_parts"

MAX_BROADCAST_KEYS = 1 << 19


def compute_salt_counts(
    df: DataFrame,
    key: Sequence[str],
    task_rows: int,
    at_least: int,
    load: Column | None = None,
) -> DataFrame | None:
    """Return the number of salt buckets of `task_rows` rows that each key needs.

    Keys that need fewer than `at_least` buckets are omitted, and None is returned if no keys remain.
    A small result gets a broadcast hint; a larger one is materialized as a scratch table.
    `load` is an optional aggregate expression to use instead of the row count.
    """
    load = F.count("*") if load is None else load
    counts = df.groupBy(*key).agg(F.ceil(load / task_rows).cast("int").alias(PARTS))
    salt_counts = counts.filter(F.col(PARTS) >= at_least)
    collected = salt_counts.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if collected.num_rows > MAX_BROADCAST_KEYS:
        return materialize(salt_counts, "parts")
    return (
        F.broadcast(df.sparkSession.createDataFrame(collected))
        if collected.num_rows
        else None
    )


def with_salt_count(df: DataFrame, salt_counts: DataFrame | None) -> DataFrame:
    """Add the salt count for each row's key, defaulting to 1 for keys not in `salt_counts`."""
    if salt_counts is None:
        return df.withColumn(PARTS, F.lit(1))
    return df.join(salt_counts, salt_counts.columns[:-1], "left").fillna(1, [PARTS])


def assign_salt(identity: Sequence[str]) -> Column:
    """Return a deterministic salt for each row by hashing its `identity` columns."""
    return F.pmod(F.xxhash64(*identity), F.col(PARTS)).cast("int")


def explode_salts() -> Column:
    """Return a generator column that replicates each row once per salt value."""
    return F.explode(F.sequence(F.lit(0), F.col(PARTS) - 1))
