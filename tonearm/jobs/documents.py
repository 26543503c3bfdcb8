"""Jobs to cache and look up track metadata and to fetch missing track documents."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.operators.ranking import RANK, with_global_rank
from tonearm.plans.metadata import get_latest_metadata, parse_documents
from tonearm.schema import (
    ACCEPTED,
    DOCUMENT_VERSION_COLUMNS,
    QUARANTINED,
    STATUS,
    TRACK_METADATA_SCHEMA,
)
from tonearm.sources import files
from tonearm.sources.literals import create_local_dataframe
from tonearm.sources.lookups import prefilter_by_join_keys
from tonearm.sources.parquet import load_table, save_table
from tonearm.sources.provider import ANSWERS, Provider, RateLimit, fetch_responses
from tonearm.sources.scratch import materialize
from tonearm.sources.tables import AppendTable, MergeTable

# Target duration of a fetch batch. An interrupted run loses at most about this much API request time.
SECONDS_PER_WAVE = 600


def open_metadata_cache(spark: SparkSession, folder: str) -> MergeTable:
    """Open the metadata cache in `folder`, which has one row per track from its most recently fetched document."""
    return MergeTable(
        spark,
        f"{folder}/metadata",
        TRACK_METADATA_SCHEMA,
        "id",
        DOCUMENT_VERSION_COLUMNS,
        lookup="id",
    )


def scan_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Parse the documents once, quarantine invalid ones, then save and return the latest metadata per track."""
    status = F.when(F.col("id").isNotNull(), ACCEPTED).otherwise(QUARANTINED)
    parsed_df = save_table(
        parse_documents(documents).withColumn(STATUS, status),
        folder,
        partition_by=[STATUS],
    )
    cache = open_metadata_cache(documents.sparkSession, folder)
    cache.replace(get_latest_metadata(parsed_df.filter(F.col(STATUS) == ACCEPTED)))
    return cache.read()


def read_metadata(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the latest metadata per track across all `paths`.

    Each path is either a directory written by `scan_documents` or the metadata stream, or a table of raw
    documents or API responses, which must be parsed in full.
    """

    def read_source(path: str) -> DataFrame:
        df = load_table(
            spark,
            f"{path}/metadata" if files.exists(spark, f"{path}/metadata") else path,
        )
        return (
            get_latest_metadata(parse_documents(df)) if "payload" in df.columns else df
        )

    combined_df = reduce(DataFrame.unionByName, map(read_source, paths))
    return get_latest_metadata(combined_df) if len(paths) > 1 else combined_df


def lookup_metadata(
    spark: SparkSession, folder: str, ids: DataFrame | str
) -> DataFrame:
    """Look up `has_document`, `fetch_id`, `title` and `cover_url` for a track id or each distinct `id` in a DataFrame.

    Unknown ids have `has_document` set to false. Null and empty ids are dropped.
    """
    requested_ids = (
        create_local_dataframe(spark, [(ids,)], "id string")
        if isinstance(ids, str)
        else ids
    )
    valid_ids = requested_ids.select("id").filter(F.col("id") != "").distinct()
    joined_df = valid_ids.join(
        prefilter_by_join_keys(read_metadata(spark, folder), valid_ids, "id"),
        "id",
        "left",
    )
    return joined_df.select(
        "id",
        F.col("fetch_id").isNotNull().alias("has_document"),
        "fetch_id",
        "title",
        "cover_url",
    )


def fetch_missing_documents(
    tracks: DataFrame,
    documents: DataFrame,
    responses_path: str,
    provider: Provider,
    rate_limit: RateLimit,
    wave_size: int | None = None,
) -> DataFrame:
    """Fetch a document for each track id that lacks a valid one, and return all responses saved so far.

    Responses are committed in batches and have the same columns as `documents`, with new fetch ids. A rerun
    requests only ids without a final response, so it both resumes unfinished work and retries failures.
    """
    responses_table = AppendTable(tracks.sparkSession, responses_path, ANSWERS)
    existing_df = responses_table.read()
    last_fetch_id = (
        documents.select("fetch_id")
        .union(existing_df.select("fetch_id"))
        .agg(F.max("fetch_id"))
        .first()[0]
    )
    first_fetch_id = (last_fetch_id or 0) + 1

    completed_ids = (
        parse_documents(documents)
        .select("id")
        .union(existing_df.filter("is_final").select("id"))
    )
    flagged_ids = tracks.select("id", F.lit(False).alias("settled")).union(
        completed_ids.withColumn("settled", F.lit(True))
    )
    status_by_id = (
        flagged_ids.filter(F.col("id") != "")
        .groupBy("id")
        .agg(F.bool_or("settled").alias("settled"))
    )
    pending_ids = with_global_rank(status_by_id.filter("NOT settled"), ["id"])
    requests_df = materialize(
        pending_ids.select("id", (F.col(RANK) + first_fetch_id).alias("fetch_id")),
        "calls",
    )

    wave_size = wave_size or max(1, int(SECONDS_PER_WAVE * rate_limit.calls_per_second))
    for start in range(first_fetch_id, first_fetch_id + requests_df.count(), wave_size):
        batch_df = requests_df.filter(
            F.col("fetch_id").between(start, start + wave_size - 1)
        )
        responses_table.append(
            fetch_responses(batch_df, provider, rate_limit), batch=f"from-{start}"
        )
    return responses_table.read()
