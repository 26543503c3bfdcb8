"""Process the provider's track updates, which are full raw records with `update_id` and `sent_at`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import decade_label, empty_to_null
from tonearm.operators.ranking import latest_per_key
from tonearm.plans.cleaning import (
    clean_tracks,
    is_complete,
    prepare_raw_tracks,
    prepare_tracks,
)
from tonearm.plans.model import TrackModel
from tonearm.schema import CLUSTER, LABEL, UPDATE_VERSION_COLUMNS
from tonearm.sources.scratch import materialize


def has_track_id() -> Column:
    """Return a predicate for updates with a non-empty track id. Updates without one cannot be applied."""
    return empty_to_null("id").isNotNull()


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the cleaned latest version of each track, regardless of arrival order."""
    return clean_tracks(
        latest_per_key(updates.filter(has_track_id()), "id", UPDATE_VERSION_COLUMNS)
    )


def prepare_latest_updates(updates: DataFrame) -> DataFrame:
    """Prepare the tracks whose latest version is complete, never falling back to an older version."""
    return prepare_raw_tracks(
        latest_per_key(updates.filter(has_track_id()), "id", UPDATE_VERSION_COLUMNS)
    )


def score_updates(updates: DataFrame, model: TrackModel) -> DataFrame:
    """Return the PCA scores, cluster and centroid distance of each complete update. Supports streaming input."""
    clustered = model.place(prepare_raw_tracks(updates))
    return clustered.select(
        "update_id", "id", LABEL, *model.projection.score_names, CLUSTER, "dist"
    )


def build_index_changes(updates: DataFrame, model: TrackModel) -> DataFrame:
    """Build one index row per updated track. An incomplete latest version yields a tombstone (null cluster)."""
    latest = materialize(get_latest_updates(updates), "latest")
    tombstones = latest.filter(~is_complete()).select("id", *UPDATE_VERSION_COLUMNS)
    return model.place(prepare_tracks(latest)).unionByName(
        tombstones, allowMissingColumns=True
    )


def get_latest_decades(updates: DataFrame) -> DataFrame:
    """Return each updated track's id, latest version and `decade` (null if the year cannot be parsed)."""
    return get_latest_updates(updates).select(
        "id", *UPDATE_VERSION_COLUMNS, decade_label(F.col("year")).alias("decade")
    )


def compute_decade_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute count deltas for `incoming`: +1 for a newer version's decade, -1 for the decade it replaces.

    Both inputs must have the schema returned by `get_latest_decades`.
    """
    version = F.struct(*UPDATE_VERSION_COLUMNS)
    existing_versions = existing.select(
        "id", version.alias("known_version"), F.col("decade").alias("known_decade")
    )
    matched = incoming.join(existing_versions, "id")
    # Add 1 for every incoming row. If the track already exists, subtract 1 for whichever version is stale.
    stale_decade = F.when(
        version > F.col("known_version"), F.col("known_decade")
    ).otherwise(F.col("decade"))
    deltas = incoming.select("decade", F.lit(1).alias("n")).union(
        matched.select(stale_decade, F.lit(-1))
    )
    return deltas.filter(F.col("decade").isNotNull())
