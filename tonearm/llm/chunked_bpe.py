"""Byte-level BPE tokenization that encodes passages shared by several documents only once.

Texts are split by content-defined chunking with a rolling hash, so copies of a passage get the same boundaries
regardless of position. Duplicate chunks are encoded once and joined back to their documents; the remaining text
is encoded per document. A chunk boundary may fall inside a token, so each boundary is re-encoded in a window that
grows until it matches the tokens on both sides. The ids are identical to those from encoding the whole text.
"""

import json
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm.arrays import (
    Ragged,
    extract_spans,
    sizes_to_offsets,
    batch_by_size,
    batch_texts,
)
from tonearm.llm.word_encoder import WordEncoder, sanitize_text
from tonearm.operators.joins import lookup_join
from tonearm.sources.scratch import materialize

CHUNK_BYTES = 512

# Size of the Bloom filter on document keys, in 64-bit words. It does not grow with the corpus.
BLOOM_FILTER_WORDS = 1 << 19

# Keeps the cache plus a batch's new words below 2**18 entries, where Arrow's hash table grows from 8 to 32 MB.
MAX_CACHED_WORDS = 3 << 16
_RUN_BYTES = 1 << 20

_HASH_WINDOW = 16
_HASH_BASE = 0x01000193
_HASH_BATCH_BYTES = 1 << 18

# Byte-level vocabularies map these bytes to their Latin-1 characters, and all others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteVocabulary:
    """Maps the token ids of a lossless byte-level tokenizer to their bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        pre_tokenizer = config["pre_tokenizer"] or {}
        decoder = config["decoder"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("add_prefix_space")
            or decoder.get("type") != "ByteLevel"
        ):
            raise ValueError(
                f"{path} is no byte-level tokenizer that leaves its text unchanged"
            )
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        to_latin1 = {0x100 + index: byte for index, byte in enumerate(non_printable)}
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        tokens = added_tokens | {
            token_id: token.translate(to_latin1).encode("latin-1")
            for token, token_id in config["model"]["vocab"].items()
            if token_id not in added_tokens
        }
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.large_binary(),
        )
        self.sizes = pc.binary_length(self._tokens).to_numpy()

    def to_bytes(self, ids: Ragged) -> Ragged:
        """Decode each list of ids to bytes, skipping out-of-vocabulary ids."""
        is_unknown = (ids.values < 0) | (ids.values >= len(self._tokens))
        decoded = Ragged.of_texts(
            self._tokens.take(
                pa.array(ids.values, mask=is_unknown if is_unknown.any() else None)
            )
        )
        return Ragged(decoded.values, decoded.offsets[ids.offsets])

    def to_texts(self, id_lists: pa.Array) -> Iterator[str]:
        """Decode each list of ids to text, substituting the replacement character for invalid UTF-8."""
        for batch_slice in batch_by_size(
            Ragged.of_lists(id_lists).sizes, _HASH_BATCH_BYTES
        ):
            for text_bytes in self.to_bytes(
                Ragged.of_lists(id_lists[batch_slice])
            ).items():
                yield str(text_bytes, "utf-8", "replace")


def encode_documents(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Tokenize the full text of each row of `docs` (`doc_id`, `text`) and return `doc_id` and `token_ids`.

    Special tokens are not added, but are recognized when they appear in the text. Null or empty text yields no
    token ids. Null ids and duplicate rows or ids are preserved, other columns are ignored, and empty input gives
    empty output. `chunk_bytes` is the approximate mean chunk size; it affects performance but not the result.
    """
    encoder = _ChunkedEncoder(
        WordEncoder(tokenizer_path, MAX_CACHED_WORDS), ByteVocabulary(tokenizer_path)
    )
    chunked_docs = with_shared_chunks(
        docs, F.arrow_udf(encoder.encode_chunks, "binary"), chunk_bytes
    )
    return chunked_docs.select(
        "doc_id",
        F.arrow_udf(encoder.encode_texts, "array<int>")("text", "reused").alias(
            "token_ids"
        ),
    )


def with_shared_chunks(
    docs: DataFrame, encode: Callable[[Column], Column], chunk_bytes: int
) -> DataFrame:
    """Return each row's `doc_id` and `text`, plus `reused`: the `start` and `ids` of any shared chunks.

    `encode` maps a chunk's bytes to its `ids` and is applied once per distinct chunk.

    Only texts that may contain a shared chunk are shuffled. They are selected by a fixed-size Bloom filter,
    whose false positive rate climbs once tens of millions of documents share a chunk.
    """
    texts = docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("key"),
        sanitize_text("text").alias("text"),
    )
    chunks = texts.select("key", "text").mapInArrow(
        partial(_list_chunks, chunk_bytes=chunk_bytes),
        "key long, start int, size int, digest long",
    )
    # Salt with the input partition id to avoid skew from duplicate rows. A row that lands in a different
    # partition on the second read just falls back to encoding all of its chunks.
    chunks = materialize(chunks.withColumn("origin", F.spark_partition_id()), "chunks")

    first_occurrence = F.min(F.struct("key", "start", "size")).alias("at")
    distinct_chunks = chunks.groupBy("digest").agg(
        first_occurrence, F.max("key").alias("last_key")
    )
    # Chunks repeated only within a document or across duplicate rows are not worth a shuffle: tasks cache words.
    shared = materialize(
        distinct_chunks.filter(F.col("at.key") != F.col("last_key")).select(
            "digest", "at.*"
        ),
        "shared",
    )
    source_texts = (
        _with_bloom_filter_match(texts, shared)
        .filter("may_occur")
        .select("key", "text")
        .distinct()
    )
    chunk = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("size"))
    encoded = materialize(
        source_texts.join(shared, "key").select("digest", encode(chunk).alias("ids")),
        "encoded",
    )

    chunks_by_doc = lookup_join(chunks, encoded, "digest").groupBy("key", "origin")
    reused = chunks_by_doc.agg(
        F.sort_array(F.collect_set(F.struct("start", "ids"))).alias("reused")
    )
    flagged = _with_bloom_filter_match(
        texts, lookup_join(chunks, shared.select("digest"), "digest", "left_semi")
    )
    candidates = flagged.filter("may_occur").withColumn(
        "origin", F.spark_partition_id()
    )
    joined = candidates.join(reused, ["key", "origin"], "left").select(
        "doc_id", "text", "reused"
    )
    return joined.unionByName(
        flagged.filter(~F.col("may_occur")).select("doc_id", "text"),
        allowMissingColumns=True,
    )


def decode_ids(token_ids: Column | str, tokenizer_path: str) -> Column:
    """Decode ids to text, including special tokens. A null list gives an empty string; unknown ids are skipped."""
    vocabulary = ByteVocabulary(tokenizer_path)

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(vocabulary.to_texts(id_lists), pa.string())

    return decode_batch(F.array_compact(token_ids))


def find_chunk_boundaries(texts: Ragged, chunk_bytes: int) -> np.ndarray:
    """Return the offsets in `texts.values` at which a chunk starts or ends.

    A boundary is placed between two characters where the polynomial hash of the last 16 bytes is below a
    threshold, unless it is too close to the previous candidate boundary or the start of the text.
    """
    hashes = (texts.values + np.uint32(1)) * np.uint32(0x9E3779B1)
    hashes ^= hashes >> 15
    width = 1
    while width < _HASH_WINDOW:
        hashes[width:] += hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 1 << 32))
        width *= 2
    cut_points = np.flatnonzero(hashes[:-1] < (1 << 32) // chunk_bytes) + 1
    candidates = np.union1d(
        cut_points[texts.values[cut_points] & 0xC0 != 0x80], texts.offsets
    )
    return np.union1d(
        candidates[1:][np.diff(candidates) >= max(_HASH_WINDOW, chunk_bytes // 8)],
        texts.offsets,
    )


def _with_bloom_filter_match(texts: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Add `may_occur`, true for every `key` in `filter_keys` and a few false positives, without shuffling `texts`."""
    word = F.pmod(F.shiftright("key", 6), F.lit(BLOOM_FILTER_WORDS)).alias("word")
    bit = F.expr("shiftleft(1L, CAST(key & 63 AS INT))")
    bitmap = materialize(
        filter_keys.groupBy(word).agg(F.bit_or(bit).alias("bits")), "filter"
    )
    joined = texts.select("*", word).join(F.broadcast(bitmap), "word", "left")
    return joined.select(
        *texts.columns,
        (F.coalesce("bits", F.lit(0)).bitwiseAND(bit) != 0).alias("may_occur"),
    )


def _list_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in batch_texts(batch["text"], _HASH_BATCH_BYTES):
            texts = Ragged.of_texts(batch["text"][batch_slice])
            chunks = Ragged(texts.values, find_chunk_boundaries(texts, chunk_bytes))
            rows = np.searchsorted(texts.offsets, chunks.offsets[:-1], "right") - 1
            yield pa.record_batch(
                {
                    "key": batch["key"][batch_slice].take(rows),
                    "start": (chunks.offsets[:-1] - texts.offsets[rows]).astype(
                        np.int32
                    ),
                    "size": chunks.sizes.astype(np.int32),
                    "digest": np.fromiter(
                        map(xxhash.xxh3_64_intdigest, chunks.items()), np.uint64
                    ).view(np.int64),
                }
            )


class _ChunkedEncoder:
    """Assembles each text's token ids from reused chunks and newly encoded spans."""

    def __init__(self, encoder: WordEncoder, vocabulary: ByteVocabulary):
        self._encoder = encoder
        self._vocabulary = vocabulary

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        batch_slices = batch_texts(chunks, _RUN_BYTES)
        packed = [
            self._encoder.encode(Ragged.of_texts(chunks[rows])).to_binary()
            for rows in batch_slices
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(packed).cast(pa.binary())

    def encode_texts(self, texts: pa.Array, reused: pa.Array) -> pa.Array:
        batch_slices = batch_texts(texts, _RUN_BYTES)
        id_lists = [
            self._splice(Ragged.of_texts(texts[rows]), reused[rows]).to_lists()
            for rows in batch_slices
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(id_lists)

    def _splice(self, texts: Ragged, reused: pa.Array) -> Ragged:
        starts, stops, reused_ids = self._verified(texts, reused)
        boundaries = np.unique(np.concatenate([texts.offsets, starts, stops]))
        is_new = ~np.isin(boundaries[:-1], starts)
        new_ids = self._encoder.encode(
            extract_spans(texts.values, boundaries[:-1][is_new], boundaries[1:][is_new])
        )
        order = np.argsort(np.concatenate([starts, boundaries[:-1][is_new]]))
        ids = self._unpack(
            pa.concat_arrays([reused_ids, new_ids.to_binary()]).take(order)
        ).values
        if len(splice_points := np.setdiff1d(boundaries, texts.offsets)):
            ids = self._repair(texts, ids, splice_points)
        return Ragged(
            ids.astype(np.int32),
            np.searchsorted(
                sizes_to_offsets(self._vocabulary.sizes[ids]), texts.offsets
            ),
        )

    def _verified(
        self, texts: Ragged, reused: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the start, stop and ids of each candidate chunk whose ids decode to the text at that offset.

        This ensures hash collisions only affect performance. Duplicate candidates are used once.
        """
        rows = np.repeat(
            np.arange(len(reused)),
            pc.fill_null(pc.list_value_length(reused), 0).to_numpy(),
        )
        candidates = reused.flatten()
        packed = candidates.field("ids").cast(pa.large_binary())
        decoded = self._vocabulary.to_bytes(self._unpack(packed))
        starts = np.minimum(
            texts.offsets[rows] + candidates.field("start").to_numpy(),
            texts.offsets[rows + 1],
        )
        stops = np.minimum(starts + decoded.sizes, texts.offsets[rows + 1])
        is_valid = np.array(
            pc.equal(
                extract_spans(texts.values, starts, stops).to_binary(),
                decoded.to_binary(),
            )
        )
        is_valid[1:] &= starts[1:] >= np.maximum.accumulate(stops)[:-1]
        return starts[is_valid], stops[is_valid], packed.filter(is_valid)

    def _repair(
        self, texts: Ragged, draft_ids: np.ndarray, splice_points: np.ndarray
    ) -> np.ndarray:
        """Re-encode a window around each splice point, widening it until both ends match `draft_ids`.

        Windows end on word boundaries. Tokens are independent across those, so a match guarantees exact ids.
        """
        word_offsets = self._encoder.borders(texts)
        token_offsets = sizes_to_offsets(self._vocabulary.sizes[draft_ids])
        nearest = np.searchsorted(word_offsets, splice_points)
        rows = np.searchsorted(texts.offsets, splice_points) - 1
        radius = np.full(len(splice_points), 2)
        while True:
            lower_bounds = np.maximum(
                word_offsets.take(nearest - radius, mode="clip"), texts.offsets[rows]
            )
            upper_bounds = np.minimum(
                word_offsets.take(nearest + radius, mode="clip"),
                texts.offsets[rows + 1],
            )
            starts, stops, window_indices = _merge_overlapping(
                lower_bounds, upper_bounds
            )
            patches = self._encoder.encode(extract_spans(texts.values, starts, stops))
            token_starts = np.searchsorted(token_offsets, starts)
            token_stops = np.searchsorted(token_offsets, stops)
            start_matches = (
                draft_ids.take(token_starts, mode="clip")
                == patches.values[patches.offsets[:-1]]
            )
            end_matches = (
                draft_ids[token_stops - 1] == patches.values[patches.offsets[1:] - 1]
            )
            converged = np.isin(starts, texts.offsets) | (
                (token_offsets[token_starts] == starts) & start_matches
            )
            converged &= np.isin(stops, texts.offsets) | (
                (token_offsets[token_stops] == stops) & end_matches
            )
            if converged.all():
                break
            radius[~converged[window_indices]] *= 2
        unchanged = np.split(
            draft_ids, np.column_stack([token_starts, token_stops]).ravel()
        )[::2]
        return np.concatenate(
            [
                *(
                    ids
                    for pair in zip(unchanged, patches.items(), strict=False)
                    for ids in pair
                ),
                unchanged[-1],
            ]
        )

    def _unpack(self, packed: pa.Array) -> Ragged:
        values, offsets = Ragged.of_texts(packed)
        return Ragged(
            values.view(self._encoder.id_type),
            offsets // self._encoder.id_type.itemsize,
        )


def _merge_overlapping(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping spans around sorted points. Return the starts, stops and each input's merged span index."""
    starts = np.minimum.accumulate(starts[::-1])[::-1]
    stops = np.maximum.accumulate(stops)
    disjoint = starts[1:] >= stops[:-1]
    return (
        starts[np.append(True, disjoint)],
        stops[np.append(disjoint, True)],
        np.cumsum(np.append(False, disjoint)),
    )
