"""A salted equi-join for skewed keys, and a Bloom filter for pruning rows before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.operators.layout import can_broadcast
from tonearm.sources.scratch import materialize

HOT_KEY_FRACTION = 0.01
SALTS_PER_CORE = 4

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 19
MAY_MATCH = "_may_match"

_SALT = "_salt"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be heavily skewed, to a `lookup_df` with few rows per key.

    A lookup table within the session's broadcast threshold is left for Spark to broadcast. Otherwise hot keys
    (over 1% of `df`) are detected in one pass and salted across many tasks, and only their lookup rows are
    replicated. Milder skew is left to adaptive query execution. `df` may therefore be evaluated twice, so it
    should be cheap to compute. `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    join_keys = [on] if isinstance(on, str) else on
    if can_broadcast(lookup_df):
        return df.join(lookup_df, join_keys, how)

    key_hash = F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType) for name in join_keys)
    )
    hot_hashes = (
        df.select(key_hash.alias("hash"))
        .freqItems(["hash"], HOT_KEY_FRACTION)
        .first()[0]
    )
    n_salts = SALTS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    salts_per_key = F.when(key_hash.isin(hot_hashes), n_salts).otherwise(1)

    # Salt by input partition id: it spreads duplicate rows and, unlike a random salt, is stable across task retries.
    salted_df = df.withColumn(_SALT, F.spark_partition_id() % salts_per_key)
    replicated_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, _SALT], how).drop(_SALT)


def with_bloom_filter(
    df: DataFrame, key_hash: Column, hashes_df: DataFrame
) -> DataFrame:
    """Add a `MAY_MATCH` flag, true when `key_hash` is in the single-column `hashes_df` and for a few false positives.

    `df` is not shuffled. The false positive rate rises once there are tens of millions of keys.
    """

    def word_index(value: Column) -> Column:
        return F.pmod(F.shiftright(value, 12), F.lit(BLOOM_FILTER_WORDS)).alias("_word")

    def bit_mask(value: Column) -> Column:
        positions = (
            F.shiftright(value, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
        )
        first, second = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in positions
        )
        return first.bitwiseOR(second)

    build_hash = F.col(hashes_df.columns[0])
    bitmap_df = materialize(
        hashes_df.groupBy(word_index(build_hash)).agg(
            F.bit_or(bit_mask(build_hash)).alias("_bits")
        ),
        "filter",
    )
    may_match = F.zeroifnull("_bits").bitwiseAND(bit_mask(key_hash)) == bit_mask(
        key_hash
    )
    joined_df = df.select("*", word_index(key_hash)).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    return joined_df.select(*df.columns, may_match.alias(MAY_MATCH))


def prefilter_for_join(df: DataFrame, other_df: DataFrame, on: str) -> DataFrame:
    """Drop most rows with no match in `other_df` before a shuffle join. No-op if `df` can be broadcast."""
    if can_broadcast(df):
        return df
    key_hash = F.xxhash64(F.col(on).cast(df.schema[on].dataType))
    return (
        with_bloom_filter(df, key_hash, other_df.select(key_hash.alias("hash")))
        .filter(MAY_MATCH)
        .drop(MAY_MATCH)
    )
