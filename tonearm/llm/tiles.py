"""Partition the pairwise comparisons within arbitrarily large groups into tasks of bounded size."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tonearm.operators.joins import lookup_join
from tonearm.sources.scratch import materialize


def group_by_tile_pairs(
    df: DataFrame, group_col: str, row_key: Column, tile_rows: int
) -> GroupedData:
    """Group `df` so that each pair of rows with the same `group_col` value is compared exactly once.

    Groups larger than `tile_rows` are hash-partitioned into tiles of about that size on `row_key`, which must
    distinguish the rows of a group. Each tile pair and each single tile becomes an output group, keyed by
    `(group_col, first_tile, second_tile)`. The added `second` column flags rows from a pair's second tile; for a
    tile pair, callers should only compare rows across the two tiles. `df` is scanned more than once.
    """
    tile_counts = df.groupBy(group_col).agg(
        F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles")
    )
    oversized_groups = materialize(tile_counts.filter(F.col("tiles") > 1), "crowded")
    num_tiles = F.coalesce("tiles", F.lit(1))
    tiled = lookup_join(df, oversized_groups, group_col, "left").select(
        *df.columns,
        F.pmod(F.xxhash64(row_key), num_tiles).cast("int").alias("tile"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("partner"),
    )
    return tiled.select(
        *df.columns,
        F.least("tile", "partner").alias("first_tile"),
        F.greatest("tile", "partner").alias("second_tile"),
        (F.col("tile") > F.col("partner")).alias("second"),
    ).groupBy(group_col, "first_tile", "second_tile")
