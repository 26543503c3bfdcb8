"""Deterministic hashes for pseudo-random numbers and fingerprints, independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


def hash_fraction(*cols: Column | str) -> Column:
    """Hash `cols` to a deterministic pseudo-random number in [0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(*cols), 64 - _FRACTION_BITS) / 2**_FRACTION_BITS
    )


def set_digest(col: Column | str) -> Column:
    """Aggregate a group's values into an order-independent 128-bit fingerprint. The values must be distinct."""
    return F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), col)) for seed in range(2)))
