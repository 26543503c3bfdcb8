"""Top-k and ranking operators that avoid moving a whole table or skewed group to one task. Ranks are 0-based."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.sources.literals import create_local_dataframe
from tonearm.sources.scratch import materialize

SortOrder = Sequence[Column | str]

RANK = "rank"

# `monotonically_increasing_id` stores the row number within a partition in its low 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, with a leading `rank` column.

    Each task emits at most `n` rows. Spark warns about the unpartitioned window, but it only processes `n` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order_by)) - 1
    return df.orderBy(*order_by).limit(n).select(rank.alias(RANK), "*")


def rank_slice(df: DataFrame, order_by: SortOrder, first: int, last: int) -> DataFrame:
    """Return the rows ranked `first` to `last`, inclusive."""
    return top_n(df, order_by, last + 1).filter(F.col(RANK) >= first)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their `rank`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(RANK, row_number)
        .filter(F.col(RANK) <= n)
        .withColumn(RANK, F.col(RANK) - 1)
    )


def limit_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int = 1
) -> DataFrame:
    """Return the first `n` rows of each group, without a `rank` column."""
    return top_n_per_group(df, keys, order_by, n).drop(RANK)


def latest_per_key(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, ordered by `version_cols`. Null versions are treated as oldest."""
    return limit_per_group(
        df, [key], [F.desc_nulls_last(name) for name in version_cols]
    )


def with_global_rank(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Prepend a global `rank` column ordered by `order_by`. Tied rows get consecutive ranks.

    Rows are range-partitioned and numbered within each partition, then offset by the total size of the
    preceding partitions. The source partition id breaks ties so that large groups of equal rows are split up.
    """
    sorted_df = df.withColumn("_source", F.spark_partition_id()).orderBy(
        *order_by, "_source"
    )
    numbered_df = materialize(
        sorted_df.select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id()
            .bitwiseAND(_ROW_IN_PARTITION_MASK)
            .alias("_row"),
        ),
        "numbered",
    )
    # Collects only one row per shuffle partition, regardless of table size.
    sizes = sorted(numbered_df.groupBy("_range").count().collect())
    offsets = zip(
        (range_id for range_id, _ in sizes),
        accumulate((size for _, size in sizes), initial=0),
        strict=False,
    )
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, "_range int, _offset bigint"
    )
    rank = F.col("_offset") + F.col("_row")
    return numbered_df.join(F.broadcast(offsets_df), "_range").select(
        rank.alias(RANK), *df.columns
    )
