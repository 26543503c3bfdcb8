"""End-to-end pipeline that reads the raw track CSV and writes a playlist for every request."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.jobs.catalog import clean_catalog
from tonearm.jobs.index import build_index, load_index
from tonearm.jobs.stages import StageRunner, fingerprint
from tonearm.plans.metadata import get_latest_metadata, parse_documents
from tonearm.plans.model import DEFAULT_MODEL_SETTINGS, ModelSettings
from tonearm.plans.recommendations import build_request_playlists, build_neighbour_index
from tonearm.sources.csv_files import csv_path
from tonearm.sources.parquet import (
    load_table,
    read_repartitioned,
    save_table,
    table_path,
)
from tonearm.sources.scratch import scratch_scope


def run_playlists(
    spark: SparkSession,
    csv_dir: str,
    data_dir: str,
    output_dir: str,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
) -> DataFrame:
    """Write `catalog`, `index` and `playlists` under `output_dir`, and return the saved playlists.

    `csv_dir` contains `tracks_raw.csv`; `data_dir`, which may be the same directory, contains
    `song_requests.parquet` and `track_documents.parquet`. A restart reruns only stages that are
    incomplete or whose inputs have changed, so new requests do not trigger a model refit.
    """
    runner = StageRunner(spark, output_dir)
    tracks_csv = csv_path(csv_dir, "tracks_raw")
    requests_path = table_path(data_dir, "song_requests")
    documents_path = table_path(data_dir, "track_documents")

    tracks_fingerprint = fingerprint(spark, tracks_csv)
    catalog_path = runner.run(
        "catalog",
        tracks_fingerprint,
        lambda path: clean_catalog(spark, tracks_csv, path),
    )
    fit_inputs = (tracks_fingerprint, settings)
    index_dir = runner.run(
        "index",
        fit_inputs,
        lambda path: build_index(spark, catalog_path, path, settings),
    )

    def write_playlists(path: str) -> None:
        index = load_index(spark, index_dir).tracks()
        metadata = get_latest_metadata(
            parse_documents(read_repartitioned(spark, data_dir, "track_documents"))
        )
        with scratch_scope(spark):
            save_table(
                build_request_playlists(
                    index,
                    build_neighbour_index(index),
                    metadata,
                    spark.read.parquet(requests_path),
                ),
                path,
            )

    all_inputs = (fit_inputs, fingerprint(spark, requests_path, documents_path))
    return load_table(spark, runner.run("playlists", all_inputs, write_playlists))
