"""Helpers for processing numeric columns as NumPy matrices inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.operators.layout import estimate_size_in_bytes

MAX_COLLECTED_SUMMARIES = 256

# Inputs this large need more than MAX_COLLECTED_SUMMARIES tasks, so summaries are merged on the executors first.
TWO_LEVEL_BYTES = 4 << 30


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def columns_as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch of non-null numeric columns to a matrix of doubles."""
    return np.array([column.to_numpy() for column in batch.columns], dtype=np.float64).T


def euclidean_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms along the last axis, summing in a fixed order for bitwise reproducibility."""
    total = np.zeros(vectors.shape[:-1])
    for axis in range(vectors.shape[-1]):
        total += np.square(vectors[..., axis])
    return np.sqrt(total)


def reduce_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    zero: np.ndarray,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray:
    """Summarize each record batch and merge the results in one pass. Summaries are small arrays shaped like `zero`."""

    def merge_and_serialize(summaries: Iterable[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch({"summary": [reduce(merge, summaries, zero).tobytes()]})

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(item).reshape(zero.shape)
            for batch in batches
            for item in batch[0].to_pylist()
        )

    partials_df = df.mapInArrow(
        lambda batches: [merge_and_serialize(map(summarize, batches))], "summary binary"
    )
    if estimate_size_in_bytes(df) >= TWO_LEVEL_BYTES:
        repartitioned_df = partials_df.repartition(
            MAX_COLLECTED_SUMMARIES, F.spark_partition_id()
        )
        partials_df = repartitioned_df.mapInArrow(
            lambda batches: [merge_and_serialize(deserialize(batches))],
            "summary binary",
        )
    return reduce(
        merge,
        deserialize(
            partials_df.coalesce(MAX_COLLECTED_SUMMARIES).toArrow().to_batches()
        ),
        zero,
    )


@contextmanager
def cached_blocks(numbers: DataFrame) -> Iterator[DataFrame]:
    """Cache numeric columns as one binary block per batch, so repeated passes avoid per-row work in the JVM.

    Lineage is preserved, so blocks lost with an executor are recomputed.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"block": [columns_as_matrix(batch).tobytes(order="F")]}
            )

    blocks_df = numbers.mapInArrow(serialize_blocks, "block binary").persist()
    try:
        yield blocks_df
    finally:
        blocks_df.unpersist()


def iter_block_matrices(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """Iterate over the matrices in a batch from `cached_blocks`."""
    return (
        np.frombuffer(block.as_buffer()).reshape(width, -1).T
        for block in batch["block"]
    )
