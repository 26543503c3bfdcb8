"""Store a tokenised corpus as Arrow stream files, with zero-copy random access to training sequences.

Token ids are concatenated in `doc_id` order and packed into fixed-length sequences. Each task writes one range
of documents as one shard: an Arrow IPC stream whose batches have the columns

- `input_ids`, a fixed-size list of 16-bit token ids, or 32-bit ids for a larger vocabulary;
- `attention_mask`, a fixed-size list of booleans, false only for the padding in a shard's last sequence;
- `doc_ids` and `doc_ends`: the documents that end in the sequence, and their exclusive end offsets.

Each task attempt writes its own file. The Parquet table `manifest`, which Spark commits last, lists only the
files of successful attempts, so readers never see partial output from a lost executor or a cancelled job.
"""

import math
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonearm.llm.arrays import Ragged, sizes_to_offsets, batch_texts
from tonearm.llm.word_encoder import BATCH_BYTES, WordEncoder, sanitize_text
from tonearm.operators.layout import estimate_size_in_bytes
from tonearm.sources.files import hadoop_path

MANIFEST = "manifest"
SEQUENCE_LENGTH = 2048
PADDING_ID = 0

# Target input size per shard, in bytes.
SHARD_INPUT_BYTES = 128 << 20
BATCH_IDS = 1 << 19

_MANIFEST_SCHEMA = (
    "shard int, file string, n_documents long, n_tokens long, n_sequences long"
)


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    shards: int | None = None,
) -> None:
    """Tokenise each `text` without truncation, append `end_id`, and write the ids to the new directory `path`.

    A null or empty text produces only the end id. Rows with a null `doc_id` sort last. Duplicate rows and ids
    are all written, ordered by text hash. Other columns are ignored, and empty input produces an empty manifest.
    Executors write through PyArrow, so `path` must be on a file system that PyArrow can also access.
    """
    encoder = WordEncoder(tokenizer_path)
    if sequence_length < 1 or not 0 <= end_id <= np.iinfo(encoder.id_type).max:
        raise ValueError(
            "sequence_length must be positive, and end_id must fit the type of the vocabulary's ids"
        )
    writer = _ShardWriter(
        _resolve_uri(docs_df.sparkSession, path), encoder, end_id, sequence_length
    )
    text_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    # Including the input partition id lets range partitioning split a large group of duplicate rows.
    sort_keys = [F.asc_nulls_last("doc_id"), F.col("text_hash"), F.col("origin")]
    keyed_df = text_df.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_df = keyed_df.repartitionByRange(
        shards or _estimate_shard_count(docs_df), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_df.select("doc_id", "text").mapInArrow(
        writer.write, _MANIFEST_SCHEMA
    ).write.parquet(f"{path}/{MANIFEST}")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read token files as one row per document: `doc_id`, `start` and `token_ids`, including the end id.

    `start` is the document's global token offset, excluding padding. With `packed`, the ids are returned as one
    binary value of little-endian unsigned 32-bit integers, which Spark transfers much faster than an array.
    """
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/{MANIFEST}")
    # An unpartitioned window is safe here because there is only one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards_df = manifest_df.select("file", start.alias("start")).repartition(
        max(1, manifest_df.count())
    )
    schema = (
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
    )
    return shards_df.mapInArrow(
        partial(_read_shards, folder=_resolve_uri(spark, path), packed=packed), schema
    )


class TokenSequences:
    """Random-access dataset of training sequences in a token file directory. Does not require a Spark session.

    Local shards are memory-mapped, so a lookup reads only the shard's batch headers.
    """

    def __init__(self, uri: str, max_open_shards: int = 64):
        file_system, folder = FileSystem.from_uri(uri)
        manifest = pq.read_table(
            f"{folder}/{MANIFEST}", filesystem=file_system
        ).sort_by("shard")
        self._files = manifest["file"].to_pylist()
        self._offsets = sizes_to_offsets(manifest["n_sequences"].to_numpy())
        self._batches = lru_cache(max_open_shards)(
            lambda file_name: list(_read_batches(uri, file_name))
        )

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence as zero-copy views."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        shard_idx = np.searchsorted(self._offsets, number, "right") - 1
        batches = self._batches(self._files[shard_idx])
        batch_idx, row_idx = divmod(number - self._offsets[shard_idx], len(batches[0]))
        return (
            batches[batch_idx]["input_ids"][row_idx].values.to_numpy(),
            batches[batch_idx]["attention_mask"][row_idx].values,
        )


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    encoder: WordEncoder
    end_id: int
    length: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a partition as one shard and yield its manifest entry. Empty partitions are skipped."""
        sequence_batches = self._sequences(self._encoded(batches))
        if (first_batch := next(sequence_batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:07d}-{uuid.uuid4().hex}.arrows"
        file_system, folder = FileSystem.from_uri(self.folder)
        file_system.create_dir(folder)
        n_documents = n_tokens = n_sequences = 0
        with file_system.open_output_stream(
            f"{folder}/{file_name}"
        ) as sink, pa.ipc.new_stream(sink, first_batch.schema) as writer:
            for batch in chain([first_batch], sequence_batches):
                writer.write_batch(batch)
                n_documents += len(batch["doc_ids"].values)
                n_tokens += batch["attention_mask"].values.true_count
                n_sequences += len(batch)
        entry = {
            "file": [file_name],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
            "n_sequences": [n_sequences],
        }
        yield pa.record_batch({"shard": pa.array([shard_id], pa.int32()), **entry})

    def _encoded(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, Ragged]]:
        for batch in batches:
            for chunk in batch_texts(batch["text"], BATCH_BYTES):
                ids, offsets = self.encoder.encode(
                    Ragged.of_texts(batch["text"][chunk])
                )
                terminated_ids = Ragged(
                    np.insert(ids, offsets[1:], self.end_id),
                    offsets + np.arange(len(offsets)),
                )
                yield batch["doc_id"][chunk], terminated_ids

    def _sequences(
        self, documents: Iterable[tuple[pa.Array, Ragged]]
    ) -> Iterator[pa.RecordBatch]:
        """Pack documents into batches with a fixed number of sequences. Only the last batch may be smaller."""
        tokens_per_batch = max(1, BATCH_IDS // self.length) * self.length
        ids = np.zeros(0, self.encoder.id_type)
        doc_ids = pa.array([], pa.int64())
        doc_ends = np.zeros(0, np.int64)
        for new_doc_ids, new_ids in documents:
            doc_ends = np.concatenate([doc_ends, len(ids) + new_ids.offsets[1:]])
            ids = np.concatenate([ids, new_ids.values])
            doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
            while len(ids) >= tokens_per_batch:
                n_complete = np.searchsorted(doc_ends, tokens_per_batch, "right")
                yield self._batch(
                    ids[:tokens_per_batch], doc_ids[:n_complete], doc_ends[:n_complete]
                )
                ids = ids[tokens_per_batch:]
                doc_ids = doc_ids[n_complete:]
                doc_ends = doc_ends[n_complete:] - tokens_per_batch
        if len(ids):
            yield self._batch(ids, doc_ids, doc_ends)

    def _batch(
        self, ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray
    ) -> pa.RecordBatch:
        padded = np.pad(ids, (0, -len(ids) % self.length), constant_values=PADDING_ID)
        offsets = pa.array(
            np.searchsorted(
                doc_ends, np.arange(0, len(padded) + 1, self.length), "right"
            ),
            pa.int32(),
        )
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(padded, self.length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    np.arange(len(padded)) < len(ids), self.length
                ),
                "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
                "doc_ends": pa.ListArray.from_arrays(
                    offsets, ((doc_ends - 1) % self.length + 1).astype(np.int32)
                ),
            }
        )


def _estimate_shard_count(docs_df: DataFrame) -> int:
    """Return two shards per core, or more for a large input. Large size estimates are unreliable, so are verified."""
    min_shards = 2 * docs_df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_in_bytes(docs_df)
    if size_bytes > min_shards * SHARD_INPUT_BYTES:
        size_bytes = min(
            size_bytes, docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        )
    return max(min_shards, math.ceil(size_bytes / SHARD_INPUT_BYTES))


def _resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve a Spark path to a fully qualified URI that PyArrow accepts."""
    file_system, location = hadoop_path(spark, path)
    return re.sub(
        r"^s3[an]:", "s3:", file_system.makeQualified(location).toUri().toASCIIString()
    )


def _read_batches(uri: str, file_name: str) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    open_file = (
        pa.memory_map
        if isinstance(file_system, LocalFileSystem)
        else file_system.open_input_stream
    )
    with open_file(f"{folder}/{file_name}") as source:
        yield from pa.ipc.open_stream(source)


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        start = shard["start"]
        for doc_ids, ids in _iter_documents(_read_batches(folder, shard["file"])):
            token_ids = ids.to_binary().cast(pa.binary()) if packed else ids.to_lists()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + ids.offsets[:-1],
                    "token_ids": token_ids,
                }
            )
            start += len(ids.values)


def _iter_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Yield the documents that end in each batch, carrying an incomplete document's tokens over to the next."""
    remainder = np.zeros(0, "<i4")
    for batch in batches:
        sequence_starts = (
            pc.list_parent_indices(batch["doc_ends"]).to_numpy()
            * batch["input_ids"].type.list_size
        )
        offsets = np.append(
            0, len(remainder) + sequence_starts + batch["doc_ends"].flatten().to_numpy()
        )
        ids = np.concatenate(
            [remainder, batch["input_ids"].flatten().to_numpy().astype("<i4")]
        )
        yield batch["doc_ids"].flatten(), Ragged(ids[: offsets[-1]], offsets)
        remainder = ids[offsets[-1] :]
