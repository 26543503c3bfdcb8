"""Streaming job that updates the metadata cache of titles and covers from fetched documents."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tonearm.jobs.documents import open_metadata_cache
from tonearm.plans.metadata import parse_documents, filter_valid_documents
from tonearm.streaming.runner import start_merge_stream


def start_metadata_cache_stream(
    documents: DataFrame, folder: str, poll_interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming documents into the metadata cache, skipping invalid ones."""
    cache = open_metadata_cache(documents.sparkSession, folder)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism

    def merge_batch(batch: DataFrame) -> None:
        # Parsing is the expensive step, so first repartition batches that would leave most cores idle.
        df = (
            batch.repartition(parallelism, "fetch_id")
            if 2 * batch.rdd.getNumPartitions() < parallelism
            else batch
        )
        cache.merge(filter_valid_documents(parse_documents(df)))

    return start_merge_stream(documents, merge_batch, folder, poll_interval)
