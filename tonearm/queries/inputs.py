"""Load tracks and documents from a data directory at each pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.jobs.catalog import LiveCatalog
from tonearm.jobs.documents import scan_documents
from tonearm.jobs.index import build_index, save_model
from tonearm.plans.cleaning import clean_tracks, prepare_raw_tracks, with_artist_list
from tonearm.plans.metadata import get_latest_metadata, parse_documents
from tonearm.plans.model import (
    DEFAULT_MODEL_SETTINGS,
    ModelSettings,
    fit_projection,
    fit_track_model,
)
from tonearm.schema import TRACK_ORDER
from tonearm.sources.parquet import read_repartitioned, read_table, save_table
from tonearm.sources.scratch import materialize, new_scratch_path


def load_raw_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tracks, repartitioned to parallelize parsing of all their fields."""
    return read_repartitioned(spark, data_dir, "tracks_raw")


def load_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `year` of each cleaned track without reading any other column."""
    return clean_tracks(read_table(spark, data_dir, "tracks_raw")).select("year")


def load_cleaned_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all tracks, casting and cleaning their columns."""
    return clean_tracks(load_raw_tracks(spark, data_dir))


def load_prepared_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete tracks with their label and raw artist list."""
    return prepare_raw_tracks(with_artist_list(load_raw_tracks(spark, data_dir)))


def build_model_input(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Materialize the prepared tracks' id, label, features and `extra_cols` to avoid reparsing on each pass."""
    return materialize(
        load_prepared_tracks(spark, data_dir).select(*TRACK_ORDER, *extra_cols),
        "prepared",
    )


def build_scored_tracks(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Fit a projection and return the model input with its PCA scores."""
    prepared = build_model_input(spark, data_dir, *extra_cols)
    return fit_projection(prepared).transform(prepared)


def build_clustered_tracks(
    spark: SparkSession, data_dir: str, settings: ModelSettings, *extra_cols: str
) -> DataFrame:
    """Fit a model and return the model input with its PCA scores and cluster assignments."""
    prepared = build_model_input(spark, data_dir, *extra_cols)
    return fit_track_model(prepared, settings).place(prepared)


def materialize_track_index(
    spark: SparkSession, data_dir: str, settings: ModelSettings, *extra_cols: str
) -> DataFrame:
    """Materialize the clustered tracks as a scratch table, since searches read them several times."""
    return materialize(
        build_clustered_tracks(spark, data_dir, settings, *extra_cols).drop("dist"),
        "index",
    )


def save_scratch_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> str:
    """Fit a model, save it to scratch space and return its directory."""
    output_dir = new_scratch_path(spark, "model")
    save_model(
        spark, fit_track_model(build_model_input(spark, data_dir), settings), output_dir
    )
    return output_dir


def save_scratch_index(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_MODEL_SETTINGS
) -> str:
    """Save the cleaned catalogue and its index to scratch space and return the index directory."""
    output_dir = new_scratch_path(spark, "index")
    save_table(load_cleaned_tracks(spark, data_dir), f"{output_dir}/catalog")
    build_index(spark, f"{output_dir}/catalog", f"{output_dir}/index", settings)
    return f"{output_dir}/index"


def save_scratch_metadata(spark: SparkSession, data_dir: str) -> str:
    """Save the metadata of all documents to scratch space and return its directory."""
    output_dir = new_scratch_path(spark, "documents")
    scan_documents(read_repartitioned(spark, data_dir, "track_documents"), output_dir)
    return output_dir


def upsert_scratch_catalog(spark: SparkSession, data_dir: str) -> str:
    """Save the cleaned catalogue to scratch space, upsert all updates and return its directory."""
    output_dir = new_scratch_path(spark, "catalog")
    catalog = LiveCatalog(spark, output_dir)
    catalog.start_from(load_cleaned_tracks(spark, data_dir))
    catalog.apply(read_table(spark, data_dir, "track_updates"))
    return output_dir


def load_track_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest title and cover URL of each track that has a valid document."""
    return get_latest_metadata(
        parse_documents(read_repartitioned(spark, data_dir, "track_documents"))
    )
