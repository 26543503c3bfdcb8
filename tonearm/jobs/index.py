"""Jobs to build, load and refresh the persisted search index and its model."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tonearm.jobs.catalog import read_catalog
from tonearm.operators.layout import target_rows_per_task
from tonearm.plans.cleaning import prepare_tracks
from tonearm.plans.model import (
    DEFAULT_MODEL_SETTINGS,
    ModelSettings,
    TrackModel,
    fit_track_model,
)
from tonearm.plans.recommendations import recommend_all_tracks
from tonearm.plans.updates import build_index_changes
from tonearm.schema import (
    CLUSTER,
    FEATURES,
    LABEL,
    TRACKS_SCHEMA,
    UPDATE_VERSION_SCHEMA,
    UPDATE_VERSION_COLUMNS,
)
from tonearm.sources import files
from tonearm.sources.commits import CommitLog
from tonearm.sources.parquet import save_table
from tonearm.sources.scratch import scratch_scope
from tonearm.sources.tables import MergeOnWriteTable

MODEL_FILE = "model.json"


@dataclass(frozen=True)
class SavedIndex:
    """A model and its indexed tracks, stored partitioned by cluster and sorted by label."""

    model: TrackModel
    table: MergeOnWriteTable

    def tracks(self) -> DataFrame:
        """Return the indexed tracks with their id, label, features, scores, cluster and update version."""
        return self.table.read_placed()

    def refresh(self, updates: DataFrame) -> None:
        """Upsert raw updates without refitting the model. Tracks whose latest version is incomplete are deleted."""
        with scratch_scope(updates.sparkSession):
            self.table.merge(build_index_changes(updates, self.model))


def save_model(spark: SparkSession, model: TrackModel, model_dir: str) -> None:
    """Save the feature order, standard deviations, loadings and centroids as JSON, replacing any existing model."""
    with CommitLog(spark, model_dir).commit("model") as folder:
        files.write_text(spark, f"{folder}/{MODEL_FILE}", model.to_json())


def load_model(spark: SparkSession, model_dir: str) -> TrackModel:
    """Load the latest model from `model_dir`."""
    return TrackModel.from_json(
        files.read_text(spark, f"{_find_latest_folder(spark, model_dir)}/{MODEL_FILE}")
    )


def build_index(
    spark: SparkSession,
    catalog_path: str,
    index_dir: str,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
) -> SavedIndex:
    """Fit a model on the complete tracks of a cleaned catalog and save it with the resulting index.

    The model and index are committed atomically, so readers never see mismatched versions.
    """
    prepared_df = prepare_tracks(read_catalog(spark, catalog_path))
    model = fit_track_model(prepared_df, settings)
    with CommitLog(spark, index_dir).commit("fit") as folder:
        save_model(spark, model, f"{folder}/model")
        clustered_df = model.place(prepared_df).withColumn(
            "writer", _assign_writer_partition(spark, model)
        )
        unscored_df = clustered_df.drop(*model.projection.score_names)
        _open_index_table(spark, folder, model).replace(
            unscored_df, split_by=["writer"], derive=model.projection.transform
        )
    return load_index(spark, index_dir)


def refit_index(
    spark: SparkSession,
    catalog_path: str,
    index_dir: str,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
) -> DataFrame:
    """Refit the model on the full catalog, including updates, and replace the index in `index_dir`.

    Returns the tracks of the new index, each with the `previous_cluster` assigned by the previous model.
    """
    previous_model = load_index(spark, index_dir).model
    tracks = build_index(spark, catalog_path, index_dir, settings).tracks()
    if not previous_model.projection.is_defined:
        return tracks.withColumn("previous_cluster", F.lit(None).cast("int"))
    clustered_df = previous_model.place(
        tracks.select(F.struct("*").alias("track"), *FEATURES)
    )
    return clustered_df.select("track.*", F.col(CLUSTER).alias("previous_cluster"))


def load_index(spark: SparkSession, index_dir: str) -> SavedIndex:
    """Load the latest index from `index_dir`."""
    folder = _find_latest_folder(spark, index_dir)
    model = load_model(spark, f"{folder}/model")
    return SavedIndex(model, _open_index_table(spark, folder, model))


def precompute_recommendations(index: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with the within-cluster recommendations for every track and return the saved table."""
    with scratch_scope(index.sparkSession):
        return save_table(recommend_all_tracks(index), path)


def _assign_writer_partition(spark: SparkSession, model: TrackModel) -> Column:
    """Split each cluster across write tasks in proportion to its size, so skewed clusters do not cause stragglers."""
    writers_per_cluster = 1 + model.cluster_sizes // target_rows_per_task(
        spark, model.projection.fitted_rows
    )
    return F.spark_partition_id() % F.get(
        F.lit(writers_per_cluster.astype(np.int32)), CLUSTER
    )


def _find_latest_folder(spark: SparkSession, path: str) -> str:
    latest_commit = CommitLog(spark, path).newest()
    if latest_commit is None:
        raise FileNotFoundError(f"nothing has been saved in {path}")
    return latest_commit.path


def _open_index_table(
    spark: SparkSession, folder: str, model: TrackModel
) -> MergeOnWriteTable:
    fields = [
        TRACKS_SCHEMA["id"],
        StructField(LABEL, StringType()),
        *(TRACKS_SCHEMA[name] for name in FEATURES),
        *(StructField(name, DoubleType()) for name in model.projection.score_names),
        *UPDATE_VERSION_SCHEMA,
        StructField(CLUSTER, IntegerType()),
    ]
    return MergeOnWriteTable(
        spark,
        f"{folder}/tracks",
        StructType(fields),
        "id",
        UPDATE_VERSION_COLUMNS,
        [CLUSTER],
        lookup=LABEL,
    )
