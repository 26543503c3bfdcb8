"""Queries that run each streaming job over a full table in the data directory and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.jobs.catalog import LiveCatalog
from tonearm.jobs.documents import open_metadata_cache
from tonearm.jobs.index import load_model
from tonearm.plans.model import DETERMINISTIC_MODEL_SETTINGS
from tonearm.queries import metadata as metadata_queries
from tonearm.queries import updates as update_queries
from tonearm.queries.inputs import (
    save_scratch_index,
    load_cleaned_tracks,
    load_prepared_tracks,
    save_scratch_model,
    load_track_metadata,
)
from tonearm.queries.sql_views import DECADE, PREPARED_CTE, TRACK_FIELDS, UPDATES_CTE
from tonearm.schema import (
    SONG_REQUESTS_SCHEMA,
    TRACK_DOCUMENTS_SCHEMA,
    TRACK_UPDATES_SCHEMA,
)
from tonearm.sources.parquet import table_path
from tonearm.sources.scratch import new_scratch_path
from tonearm.streaming import documents, requests, updates
from tonearm.streaming.runner import read_stream


def stream_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated updates, cleaned and cast to their target types."""
    output_dir = new_scratch_path(spark, "stream")
    updates.start_cleaning_stream(
        _read_update_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return updates.read_cleaned_updates(spark, output_dir)


STREAM_CLEAN_UPDATES_SQL = (
    f"WITH {UPDATES_CTE} SELECT update_id, {TRACK_FIELDS} FROM updates"
)


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all updates into the catalog and return the result."""
    output_dir = new_scratch_path(spark, "stream")
    catalog = LiveCatalog(spark, output_dir)
    catalog.start_from(load_cleaned_tracks(spark, data_dir))
    updates.start_catalog_upsert_stream(
        _read_update_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return catalog.read()


STREAM_CATALOG_UPSERT_SQL = update_queries.UPSERT_CATALOG_SQL


def stream_tracks_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks in the update stream per decade, using the latest version of each track."""
    output_dir = new_scratch_path(spark, "stream")
    updates.start_decade_counts_stream(
        _read_update_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return updates.read_decade_counts(spark, output_dir)


STREAM_TRACKS_PER_DECADE_SQL = f"""
WITH {UPDATES_CTE}
SELECT {DECADE} AS decade, count(*) AS n FROM latest WHERE year IS NOT NULL GROUP BY decade
"""


def stream_score_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a cluster to each distinct, complete update using the saved deterministic model."""
    model = load_model(
        spark, save_scratch_model(spark, data_dir, DETERMINISTIC_MODEL_SETTINGS)
    )
    output_dir = new_scratch_path(spark, "stream")
    updates.start_cluster_assignment_stream(
        _read_update_stream(spark, data_dir), model, output_dir
    ).awaitTermination()
    return updates.read_assigned_tracks(spark, output_dir)


def stream_recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a playlist for each distinct request from the saved deterministic index."""
    index_dir = save_scratch_index(spark, data_dir, DETERMINISTIC_MODEL_SETTINGS)
    metadata = load_track_metadata(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream")
    requests.start_playlists_stream(
        _read_request_stream(spark, data_dir), index_dir, metadata, output_dir
    ).awaitTermination()
    return requests.read_playlists(spark, output_dir)


def stream_metadata_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest title and cover URL for each track that has a document."""
    stream = read_stream(
        spark, table_path(data_dir, "track_documents"), TRACK_DOCUMENTS_SCHEMA
    )
    output_dir = new_scratch_path(spark, "stream")
    documents.start_metadata_cache_stream(stream, output_dir).awaitTermination()
    return open_metadata_cache(spark, output_dir).read().drop("fetched_at")


STREAM_METADATA_CACHE_SQL = metadata_queries.METADATA_SCAN_SQL


def stream_request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per hour that resolve to a seed track in the catalog."""
    prepared = load_prepared_tracks(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream")
    requests.start_coverage_stream(
        _read_request_stream(spark, data_dir), prepared, output_dir
    ).awaitTermination()
    return requests.read_coverage(spark, output_dir)


STREAM_REQUEST_COVERAGE_SQL = f"""
WITH {PREPARED_CTE}
SELECT *, requests - resolved AS unresolved
FROM (
    SELECT CAST(requested_at AS DATE) AS day, CAST(hour(requested_at) AS INTEGER) AS hour, count(*) AS requests,
           count(*) FILTER (artists_song IN (SELECT artists_song FROM prepared)) AS resolved
    FROM (SELECT DISTINCT * FROM song_requests) GROUP BY ALL
)
"""


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, "track_updates"), TRACK_UPDATES_SCHEMA
    )


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, "song_requests"), SONG_REQUESTS_SCHEMA
    )
