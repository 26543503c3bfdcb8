"""Executor-side ragged array utilities: strings or id lists stored as one flat NumPy array with offsets."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITESPACE_PATTERN = re.compile(rb"\s")


class Ragged(NamedTuple):
    """A ragged array where item `i` is `values[offsets[i]:offsets[i + 1]]`. Offsets range from 0 to `len(values)`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged byte array from an Arrow string or binary array, treating nulls as empty."""
        filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets_buffer, data_buffer = filled.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow array of numeric lists, treating nulls as empty."""
        sizes = pc.fill_null(pc.list_value_length(lists), 0)
        return cls(lists.flatten().to_numpy(), sizes_to_offsets(sizes.to_numpy()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def items(self) -> list[np.ndarray]:
        return [
            self.values[start:stop]
            for start, stop in zip(self.offsets[:-1], self.offsets[1:], strict=True)
        ]

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def extract_spans(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Ragged:
    """Return the slices `values[start:stop]` as a ragged array."""
    spans = [
        values[start:stop]
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    ]
    return Ragged(
        np.concatenate([values[:0], *spans]), sizes_to_offsets(stops - starts)
    )


def batch_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items with a total size of at most `max_size`. Oversized items are batched alone."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def batch_texts(
    texts: pa.Array, target_bytes: int, row_overhead: int = 16
) -> Iterator[slice]:
    """Yield slices of about `target_bytes` bytes, so a task's working memory is independent of Spark's batch size."""
    return batch_by_size(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy() + row_overhead, target_bytes
    )


def split_at_word_boundaries(text: bytes, target_bytes: int) -> Iterator[bytes]:
    """Split the text losslessly into chunks that end at the first ASCII whitespace after `target_bytes` bytes."""
    start = 0
    while start < len(text):
        stop = (
            match.end()
            if (match := _WHITESPACE_PATTERN.search(text, start + target_bytes))
            else len(text)
        )
        yield text[start:stop]
        start = stop


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their counts. Sorts `keys` in place."""
    keys.sort()
    run_starts = np.flatnonzero(is_run_start(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def tally_chunks(chunks: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Compute `tally` across all chunks, keeping only one chunk and the running key counts in memory."""
    keys, counts = tally(next(chunks, np.zeros(0, np.int64)))
    for chunk_keys, chunk_counts in map(tally, chunks):
        keys = np.concatenate([keys, chunk_keys])
        counts = np.concatenate([counts, chunk_counts])
        order = np.argsort(keys, kind="stable")
        run_starts = np.flatnonzero(is_run_start(keys[order]))
        keys = keys[order[run_starts]]
        counts = np.add.reduceat(counts[order], run_starts)
    return keys, counts


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
