"""Structured Streaming jobs that process track updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from tonearm.jobs.catalog import LiveCatalog
from tonearm.plans.cleaning import clean_tracks
from tonearm.plans.model import TrackModel
from tonearm.plans.updates import (
    compute_decade_deltas,
    get_latest_decades,
    score_updates,
)
from tonearm.schema import (
    TRACKS_SCHEMA,
    UPDATE_VERSION_SCHEMA,
    UPDATE_VERSION_COLUMNS,
    build_schema,
)
from tonearm.sources.scratch import materialize
from tonearm.sources.tables import MergeTable, RunningTotalsTable
from tonearm.streaming.runner import (
    deduplicate_stream,
    read_appended,
    start_append_stream,
    start_foreach_batch,
    start_merge_stream,
)

CLEANED_UPDATES_SCHEMA = StructType(
    [UPDATE_VERSION_SCHEMA["update_id"], *TRACKS_SCHEMA]
)
ASSIGNED_TRACKS_SCHEMA = build_schema(
    update_id=LongType(),
    id=StringType(),
    artists_song=StringType(),
    cluster_pca=IntegerType(),
    dist=DoubleType(),
)
TRACK_DECADES_SCHEMA = StructType(
    [*build_schema(id=StringType(), decade=StringType()), *UPDATE_VERSION_SCHEMA]
)
DECADE_COUNTS_SCHEMA = build_schema(decade=StringType(), n=LongType())


def start_cleaning_stream(
    updates_df: DataFrame, folder: str, poll_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that deduplicates updates by `update_id`, cleans them and appends them to `folder`."""
    cleaned_df = clean_tracks(deduplicate_stream(updates_df, "update_id"))
    return start_append_stream(
        cleaned_df.select(CLEANED_UPDATES_SCHEMA.names), folder, poll_interval
    )


def read_cleaned_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cleaned updates written by `start_cleaning_stream`."""
    return read_appended(spark, folder, CLEANED_UPDATES_SCHEMA)


def start_catalog_upsert_stream(
    updates_df: DataFrame, catalog_dir: str, poll_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts updates into the `LiveCatalog` in `catalog_dir`.

    Conflicts are resolved by version, so late and duplicate rows cannot overwrite newer data.
    """
    return start_merge_stream(
        updates_df,
        LiveCatalog(updates_df.sparkSession, catalog_dir).apply,
        catalog_dir,
        poll_interval,
    )


def start_cluster_assignment_stream(
    updates_df: DataFrame,
    model: TrackModel,
    folder: str,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that assigns a cluster to each complete update and appends the results to `folder`.

    Updates are deduplicated by `update_id`. The model is not retrained.
    """
    assigned_df = score_updates(deduplicate_stream(updates_df, "update_id"), model)
    return start_append_stream(
        assigned_df.select(ASSIGNED_TRACKS_SCHEMA.names), folder, poll_interval
    )


def read_assigned_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cluster assignments written by `start_cluster_assignment_stream`."""
    return read_appended(spark, folder, ASSIGNED_TRACKS_SCHEMA)


def start_decade_counts_stream(
    updates_df: DataFrame, folder: str, poll_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that counts distinct tracks per decade, using the latest version of each track received."""
    spark = updates_df.sparkSession
    counts_table = _get_decade_counts_table(spark, folder)
    track_decades_table = MergeTable(
        spark, f"{folder}/tracks", TRACK_DECADES_SCHEMA, "id", UPDATE_VERSION_COLUMNS
    )

    def update_decade_counts(batch_df: DataFrame, batch_name: str) -> None:
        incoming_df = materialize(get_latest_decades(batch_df), "arrived")
        # Update the counts first because the deltas depend on the pre-merge state. Both steps are idempotent.
        counts_table.add(
            compute_decade_deltas(
                track_decades_table.read_keys(incoming_df), incoming_df
            ),
            batch_name,
        )
        track_decades_table.merge(incoming_df)

    return start_foreach_batch(updates_df, update_decade_counts, folder, poll_interval)


def read_decade_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current counts written by `start_decade_counts_stream`, excluding decades with no tracks."""
    return _get_decade_counts_table(spark, folder).read().filter(F.col("n") > 0)


def _get_decade_counts_table(spark: SparkSession, folder: str) -> RunningTotalsTable:
    return RunningTotalsTable(
        spark, f"{folder}/counts", DECADE_COUNTS_SCHEMA, ["decade"]
    )
