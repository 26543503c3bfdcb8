"""Parquet tables optimized for point lookups on one column, avoiding a full scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.session import parquet_codec
from tonearm.sources.scratch import new_scratch_path

MAX_PUSHED_KEYS = 256
MAX_BROADCAST_KEYS = 1 << 17

_PAGE_BYTES = 16 << 10


def write_for_lookup(
    df: DataFrame, path: str, column: str, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet files sorted by `column`, with small pages and a Bloom filter.

    A lookup then skips row groups that don't contain its value, and reads one page from each one that does.
    """
    options = {
        f"parquet.bloom.filter.enabled#{column}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        # Candidate sizes halve from the 1 MiB maximum, so 11 candidates let a small file use a 1 KiB filter.
        f"parquet.bloom.filter.candidates.number#{column}": 11,
        "parquet.page.size": _PAGE_BYTES,
        "compression": parquet_codec(df.sparkSession),
    }
    df.sortWithinPartitions(*partition_by, column).write.options(**options).partitionBy(
        *partition_by
    ).parquet(path)


def materialize_for_lookup(df: DataFrame, column: str) -> DataFrame:
    """Materialize `df` as a scratch table range-partitioned by `column`, whose values are expected to be unique."""
    path = new_scratch_path(df.sparkSession, "lookup")
    write_for_lookup(df.repartitionByRange(column), path, column)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prefilter_by_join_keys(
    table: DataFrame, keys_df: DataFrame, column: str
) -> DataFrame:
    """Drop unmatched rows from `table` before a join with `keys_df` on `column`, when it is cheap to do so.

    Small key sets are pushed down to the scan as a filter, and larger ones use a broadcast semi join.
    Above `MAX_BROADCAST_KEYS`, the table is returned unchanged.
    """
    keys = (
        keys_df.select(column)
        .dropna()
        .distinct()
        .limit(MAX_BROADCAST_KEYS + 1)
        .toArrow()
    )
    if len(keys) <= MAX_PUSHED_KEYS:
        return table.filter(F.col(column).isin(keys[column].to_pylist()))
    if len(keys) <= MAX_BROADCAST_KEYS:
        return table.join(
            F.broadcast(table.sparkSession.createDataFrame(keys)), column, "left_semi"
        )
    return table
