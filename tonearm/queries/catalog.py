"""Data quality queries for the raw catalogue: cleaning, validation and profiling."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.jobs.catalog import validate_catalog
from tonearm.operators import profiling
from tonearm.plans import cleaning
from tonearm.queries.inputs import load_cleaned_tracks, load_raw_tracks
from tonearm.queries.sql_views import (
    CLEANED_FIELDS,
    IS_COMPLETE,
    PREPARED_CTE,
    TRACK_FIELDS,
    format_each,
)
from tonearm.schema import FEATURES, LABEL, TRACK_COLUMNS
from tonearm.sources.parquet import read_table
from tonearm.sources.scratch import new_scratch_path


def prepare_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete tracks with typed columns and a label."""
    return cleaning.prepare_raw_tracks(load_raw_tracks(spark, data_dir)).select(
        *TRACK_COLUMNS, LABEL
    )


PREPARE_TRACKS_SQL = (
    f"WITH {PREPARED_CTE} SELECT {TRACK_FIELDS}, artists_song FROM prepared"
)


def validate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the tracks excluded from modelling and read them back, listing their invalid columns."""
    rejected = validate_catalog(
        load_raw_tracks(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return cleaning.clean_tracks(rejected).select("id", "name", "missing", "unusable")


VALIDATE_TRACKS_SQL = f"""
SELECT id, name,
       concat_ws(',', {format_each("CASE WHEN coalesce(raw.{0}, '') = '' THEN '{0}' END", sorted(TRACK_COLUMNS))}) AS missing,
       concat_ws(',', {format_each("CASE WHEN raw.{0} <> '' AND isfinite({0}) IS NOT TRUE THEN '{0}' END", sorted(FEATURES))})
           AS unusable
FROM (SELECT {CLEANED_FIELDS}, tracks_raw AS raw FROM tracks_raw)
WHERE ({IS_COMPLETE}) IS NOT TRUE
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track column's data type and non-null count at the raw, cleaned and prepared stages."""
    return cleaning.profile_stages(load_raw_tracks(spark, data_dir))


_RAW_PROFILE_TEMPLATE = """
SELECT 'raw' AS stage, '{0}' AS column_name, 'string' AS dtype, count(*) AS n_rows,
       count(nullif({0}, '')) AS non_null
FROM tracks_raw"""
_TYPED_PROFILE_TEMPLATE = """
SELECT '{stage}', '{{0}}',
       replace(replace(lower(typeof(any_value({{0}}))), 'varchar', 'string'), 'integer', 'int'), count(*),
       count({{0}}) FILTER (typeof({{0}}) <> 'DOUBLE' OR NOT isnan(TRY_CAST({{0}} AS DOUBLE)))
FROM {stage}"""
COLUMN_PROFILE_SQL = f"""
WITH {PREPARED_CTE}
{format_each(_RAW_PROFILE_TEMPLATE, TRACK_COLUMNS, " UNION ALL")} UNION ALL
{format_each(_TYPED_PROFILE_TEMPLATE.format(stage="cleaned"), TRACK_COLUMNS, " UNION ALL")} UNION ALL
{format_each(_TYPED_PROFILE_TEMPLATE.format(stage="prepared"), [*TRACK_COLUMNS, LABEL], " UNION ALL")}
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and approximate quartiles per numeric track column."""
    return profiling.describe_numeric(load_cleaned_tracks(spark, data_dir), FEATURES)


def preview_artist_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview both artist cleanup steps on the first nine tracks by id."""
    return cleaning.preview_artist_cleanup(read_table(spark, data_dir, "tracks_raw"))


PREVIEW_ARTIST_CLEANUP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id, raw_artists) - 1 AS INTEGER) AS rank, id, raw_artists,
       translate(raw_artists, '[]''', '') AS stripped, translate(raw_artists, ',[]''', ';') AS artists
FROM (SELECT nullif(id, '') AS id, nullif(artists, '') AS raw_artists FROM tracks_raw)
QUALIFY rank < 9
"""
