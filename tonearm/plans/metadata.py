"""Extract titles and cover URLs from the provider's track documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.documents import parse_document
from tonearm.operators.joins import lookup_join
from tonearm.operators.ranking import latest_per_key
from tonearm.schema import DOCUMENT_VERSION_COLUMNS, TRACK_METADATA_SCHEMA


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Parse `id`, `title` and `cover_url`. Invalid documents get a null `id`, and only they retain their payload."""
    fields = F.inline(F.array(parse_document(F.col("payload"))))
    parsed_df = documents_df.select("fetch_id", "fetched_at", "payload", fields)
    return parsed_df.withColumn(
        "payload", F.when(F.col("id").isNull(), F.col("payload"))
    )


def filter_valid_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed documents that have a track id."""
    return parsed_df.filter(F.col("id").isNotNull()).select(TRACK_METADATA_SCHEMA.names)


def get_latest_metadata(parsed_df: DataFrame) -> DataFrame:
    """Return the most recently fetched valid document for each track."""
    return latest_per_key(
        filter_valid_documents(parsed_df), "id", DOCUMENT_VERSION_COLUMNS
    )


def with_metadata(df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Left join `has_document`, `title` and `cover_url` on track `id`, without dropping or duplicating rows."""
    lookup_df = metadata_df.select(
        "id", F.lit(True).alias("has_document"), "title", "cover_url"
    )
    joined_df = lookup_join(df, lookup_df, "id", "left").fillna(False, ["has_document"])
    return joined_df.select(*df.columns, "has_document", "title", "cover_url")


def find_tracks_to_refetch(
    raw_df: DataFrame, updates_df: DataFrame, metadata_df: DataFrame
) -> DataFrame:
    """Return the track ids whose document is missing, predates their last update or has no cover URL."""
    ids_df = raw_df.select("id").unionByName(
        updates_df.select("id", "sent_at"), allowMissingColumns=True
    )
    tracks_df = (
        ids_df.filter(F.col("id") != "")
        .groupBy("id")
        .agg(F.max("sent_at").alias("updated_at"))
    )
    reason = (
        F.when(F.col("fetch_id").isNull(), "no_document")
        .when(F.col("updated_at") > F.col("fetched_at"), "stale")
        .when(F.col("cover_url").isNull(), "no_cover")
    )
    status_df = tracks_df.join(metadata_df, "id", "left").select(
        "id", reason.alias("reason"), "fetch_id"
    )
    return status_df.filter(F.col("reason").isNotNull())
