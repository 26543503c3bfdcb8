"""Shared helpers for streaming jobs: file sources, deduplication and query startup.

Every job takes a `poll_interval` such as `"1 minute"`. Without one, it processes the available data and stops.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tonearm.session import is_local
from tonearm.sources import files
from tonearm.sources.scratch import new_scratch_path, scratch_scope

BatchHandler = Callable[[DataFrame, str], None]

BATCH_BYTES_PER_CORE = 256 << 20

# Keep state on disk and checkpoint it incrementally, unless the session overrides these settings.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a Parquet directory or a single Parquet file, in micro-batches of about `batch_bytes`."""
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    if files.is_file(spark, path):
        # The file source only accepts directories and glob patterns.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the non-null numeric column `key`, however late a duplicate arrives.

    There is deliberately no watermark: it would drop late rows and let late duplicates through. The state
    store holds only the keys. Each Arrow batch is also deduplicated before the shuffle, so that a heavily
    duplicated key does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def start_append_stream(
    stream: DataFrame, folder: str, poll_interval: str | None
) -> StreamingQuery:
    """Append every row exactly once to the table that `read_appended` reads."""
    writer = stream.writeStream.format("parquet").option("path", f"{folder}/rows")
    return _start_query(stream.sparkSession, writer, folder, poll_interval)


def read_appended(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all batches committed by `start_append_stream`."""
    return spark.read.schema(schema).parquet(f"{folder}/rows")


def start_foreach_batch(
    stream: DataFrame, handler: BatchHandler, folder: str, poll_interval: str | None
) -> StreamingQuery:
    """Call `handler` with each micro-batch and its name. The last batch may be replayed after a restart.

    Each batch is staged as a scratch table in the caller's session, so it can be read repeatedly and with adaptive
    execution, which the stream's own session disables. Scratch tables are deleted when the batch completes.
    """
    spark = stream.sparkSession

    def stage_and_handle(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            path = new_scratch_path(spark, "batch")
            batch.write.parquet(path)
            handler(spark.read.schema(batch.schema).parquet(path), f"batch-{batch_id}")

    return _start_query(
        spark, stream.writeStream.foreachBatch(stage_and_handle), folder, poll_interval
    )


def start_merge_stream(
    stream: DataFrame,
    merge: Callable[[DataFrame], None],
    folder: str,
    poll_interval: str | None,
) -> StreamingQuery:
    """Call `merge`, which must be idempotent, with each micro-batch of a stateless stream."""
    writer = stream.writeStream.foreachBatch(lambda batch, _: merge(batch))
    return _start_query(stream.sparkSession, writer, folder, poll_interval)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    poll_interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    default_conf = dict(STATE_STORE_CONFIG)
    if is_local(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 is meant for clusters.
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session config at startup, so the config can be restored immediately afterwards.
    unset_keys = [key for key in default_conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, default_conf[key])
    try:
        return (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
