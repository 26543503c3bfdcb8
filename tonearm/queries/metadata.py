"""Queries for track metadata (titles and cover URLs) extracted from the stored track documents."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.jobs.documents import lookup_metadata, read_metadata
from tonearm.plans import metadata
from tonearm.plans.cleaning import clean_tracks
from tonearm.plans.seeds import build_track_cards
from tonearm.queries.inputs import (
    load_prepared_tracks,
    save_scratch_metadata,
    load_track_metadata,
)
from tonearm.queries.sql_views import CLEANED_CTE, METADATA_CTE, PREPARED_CTE
from tonearm.sources.parquet import read_table


def metadata_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one title and cover URL per track that has a document. Invalid documents are quarantined."""
    return read_metadata(spark, save_scratch_metadata(spark, data_dir)).drop(
        "fetched_at"
    )


METADATA_SCAN_SQL = (
    f"WITH {METADATA_CTE} SELECT id, fetch_id, title, cover_url FROM metadata"
)


def lookup_track_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the title and cover URL of each updated track ID in the saved metadata."""
    return lookup_metadata(
        spark,
        save_scratch_metadata(spark, data_dir),
        read_table(spark, data_dir, "track_updates"),
    )


LOOKUP_TRACK_METADATA_SQL = f"""
WITH {METADATA_CTE}
SELECT id, fetch_id IS NOT NULL AS has_document, fetch_id, title, cover_url
FROM (SELECT DISTINCT id FROM track_updates WHERE id <> '') LEFT JOIN metadata USING (id)
"""


def catalog_with_covers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all catalog tracks, enriched with a title and cover URL where a document exists."""
    tracks = clean_tracks(read_table(spark, data_dir, "tracks_raw")).select(
        "id", "name", "artists"
    )
    return metadata.with_metadata(tracks, load_track_metadata(spark, data_dir))


CATALOG_WITH_COVERS_SQL = f"""
WITH {CLEANED_CTE}, {METADATA_CTE}
SELECT id, name, artists, fetch_id IS NOT NULL AS has_document, title, cover_url
FROM cleaned LEFT JOIN metadata USING (id)
"""


def track_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and cover URL of each requested song's seed track."""
    requests = read_table(spark, data_dir, "song_requests")
    return build_track_cards(
        load_prepared_tracks(spark, data_dir),
        requests,
        load_track_metadata(spark, data_dir),
    )


TRACK_CARD_SQL = f"""
WITH {PREPARED_CTE}, {METADATA_CTE},
seeds AS (
    SELECT artists_song, min(id) AS id FROM prepared
    WHERE artists_song IN (SELECT artists_song FROM song_requests) GROUP BY artists_song
)
SELECT artists_song, id, title, cover_url FROM seeds LEFT JOIN metadata USING (id)
"""


def metadata_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track IDs whose document is missing, is stale or has no cover URL."""
    raw_tracks = read_table(spark, data_dir, "tracks_raw")
    updates = read_table(spark, data_dir, "track_updates")
    return metadata.find_tracks_to_refetch(
        raw_tracks, updates, load_track_metadata(spark, data_dir)
    )


METADATA_REFETCH_LIST_SQL = f"""
WITH {METADATA_CTE},
ids AS (SELECT id FROM tracks_raw UNION SELECT id FROM track_updates),
reasons AS (
    SELECT id,
           CASE WHEN fetch_id IS NULL THEN 'no_document'
                WHEN EXISTS (FROM track_updates u WHERE u.id = ids.id AND sent_at > fetched_at) THEN 'stale'
                WHEN cover_url IS NULL THEN 'no_cover' END AS reason,
           fetch_id
    FROM ids LEFT JOIN metadata USING (id)
)
SELECT * FROM reasons WHERE id <> '' AND reason IS NOT NULL
"""
