"""Command-line interface. Each command function's signature defines its arguments and its docstring the help text."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tonearm import queries
from tonearm.jobs.catalog import (
    LiveCatalog,
    clean_catalog,
    export_catalog,
    read_catalog,
    validate_catalog,
)
from tonearm.jobs.documents import (
    fetch_missing_documents,
    lookup_metadata,
    read_metadata,
    scan_documents,
)
from tonearm.jobs.index import (
    build_index,
    load_index,
    precompute_recommendations,
    refit_index,
)
from tonearm.jobs.playlists import run_playlists
from tonearm.jobs.reports import run_reports
from tonearm.jobs.track_files import FileLoader
from tonearm.plans import recommendations
from tonearm.plans.cleaning import prepare_tracks
from tonearm.plans.model import DEFAULT_MODEL_SETTINGS, ModelSettings, Start
from tonearm.schema import (
    CLUSTER,
    SONG_REQUESTS_SCHEMA,
    TRACK_COLUMNS,
    TRACK_DOCUMENTS_SCHEMA,
    TRACK_UPDATES_SCHEMA,
)
from tonearm.session import get_session
from tonearm.sources.csv_files import read_csv_text
from tonearm.sources.parquet import current_version_dir, load_table
from tonearm.sources.provider import HttpProvider, RateLimit
from tonearm.streaming.documents import start_metadata_cache_stream
from tonearm.streaming.requests import start_coverage_stream, start_playlists_stream
from tonearm.streaming.runner import read_stream
from tonearm.streaming.updates import (
    start_cluster_assignment_stream,
    start_catalog_upsert_stream,
    start_cleaning_stream,
    start_decade_counts_stream,
)

TOKEN_VARIABLE = "TONEARM_PROVIDER_TOKEN"
SHOWN_ROWS = 50

_commands: list[Callable[..., None]] = []


def _command(function: Callable[..., None]) -> Callable[..., None]:
    _commands.append(function)
    return function


@_command
def clean(spark: SparkSession, tracks_csv: str, catalog: str) -> None:
    """Cast and clean the raw track CSV, save it as the catalogue, and print the path of the saved version."""
    clean_catalog(spark, tracks_csv, catalog)
    print(current_version_dir(spark, catalog))


@_command
def export(spark: SparkSession, catalog: str, target: str) -> None:
    """Export a catalogue, including updates, to a plain Parquet folder under the target and print its path."""
    print(export_catalog(spark, catalog, target))


@_command
def validate(spark: SparkSession, tracks_csv: str, quarantine: str) -> None:
    """Quarantine the raw tracks that modelling would drop and show the most common validation failures."""
    rejected = validate_catalog(
        read_csv_text(spark, tracks_csv, TRACK_COLUMNS), quarantine
    )
    _show(
        rejected.groupBy("missing", "unusable")
        .count()
        .orderBy("count", ascending=False)
    )


@_command
def reports(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Build the catalogue and all reports from the four CSV exports."""
    run_reports(spark, input_dir, output_dir)


@_command
def index(
    spark: SparkSession,
    catalog: str,
    index_dir: str,
    components: int = DEFAULT_MODEL_SETTINGS.components,
    clusters: int = DEFAULT_MODEL_SETTINGS.clusters,
    seed: int = DEFAULT_MODEL_SETTINGS.seed,
    start: Start = DEFAULT_MODEL_SETTINGS.start,
    features: str = ",".join(DEFAULT_MODEL_SETTINGS.features),
) -> None:
    """Fit the model and save the search index. Use --components 0 to choose the count by explained variance."""
    settings = ModelSettings(
        components or None,
        clusters,
        seed=seed,
        start=start,
        features=tuple(features.split(",")),
    )
    build_index(spark, catalog, index_dir, settings)


@_command
def recommend(
    spark: SparkSession,
    index_dir: str,
    song: str,
    length: int = 10,
    documents: str = "",
) -> None:
    """Show the tracks nearest to "<artists> - <title>". Comma-separated --documents paths add titles and covers."""
    tracks = load_index(spark, index_dir).tracks()
    if documents:
        _show(
            recommendations.build_playlist(
                tracks, read_metadata(spark, *documents.split(",")), song, length
            ),
            length,
        )
    else:
        _show(recommendations.recommend(tracks, song, length), length)


@_command
def precompute(spark: SparkSession, index_dir: str, output: str) -> None:
    """Precompute and save recommendations for every track."""
    precompute_recommendations(load_index(spark, index_dir).tracks(), output)
    print(current_version_dir(spark, output))


@_command
def playlists(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Build and save a playlist for each request from the track CSV, requests and documents."""
    run_playlists(spark, input_dir, input_dir, output_dir)
    print(current_version_dir(spark, f"{output_dir}/playlists"))


@_command
def load_files(spark: SparkSession, lines: str, folder: str) -> None:
    """Incrementally load CSV files from a table of lines, skipping files that are already loaded."""
    FileLoader(spark, folder).load(spark.read.parquet(lines))


@_command
def upsert(spark: SparkSession, updates: str, catalog: str, folder: str) -> None:
    """Upsert updates into the live catalogue in the folder, initialising it from the catalogue on first use."""
    _open_live_catalog(spark, catalog, folder).apply(spark.read.parquet(updates))


@_command
def refresh(spark: SparkSession, updates: str, index_dir: str) -> None:
    """Merge updates into the search index without refitting the model."""
    load_index(spark, index_dir).refresh(spark.read.parquet(updates))


@_command
def refit(spark: SparkSession, catalog: str, index_dir: str) -> None:
    """Refit the default model on the updated catalogue, switch to the new index, and show cluster transitions."""
    transitions = (
        refit_index(spark, catalog, index_dir)
        .groupBy("previous_cluster", CLUSTER)
        .count()
    )
    _show(transitions.orderBy("count", ascending=False))


@_command
def save_metadata(spark: SparkSession, documents: str, folder: str) -> None:
    """Parse raw documents or fetched API responses once and save one title and cover URL per track."""
    scan_documents(load_table(spark, documents), folder)


@_command
def lookup(spark: SparkSession, metadata: str, track_id: str) -> None:
    """Show a track's title and cover URL from saved metadata."""
    lookup_metadata(spark, metadata, track_id).show(truncate=False)


@_command
def fetch(
    spark: SparkSession,
    catalog: str,
    documents: str,
    answers: str,
    url: str,
    rate: float = 10.0,
) -> None:
    """Fetch missing documents at `rate` requests per second, using the token in TONEARM_PROVIDER_TOKEN."""
    if TOKEN_VARIABLE not in os.environ:
        raise SystemExit(f"set {TOKEN_VARIABLE} to the provider's access token")
    provider = HttpProvider(url, os.environ[TOKEN_VARIABLE])
    rate_limit = RateLimit(rate)
    fetch_missing_documents(
        read_catalog(spark, catalog),
        spark.read.parquet(documents),
        answers,
        provider,
        rate_limit,
    )


@_command
def stream_clean(
    spark: SparkSession, updates: str, folder: str, every: str = ""
) -> None:
    """Clean incoming updates and append them to a table."""
    start_cleaning_stream(
        read_stream(spark, updates, TRACK_UPDATES_SCHEMA), folder, every
    ).awaitTermination()


@_command
def stream_upsert(
    spark: SparkSession, updates: str, catalog: str, folder: str, every: str = ""
) -> None:
    """Upsert incoming updates into a live catalogue."""
    _open_live_catalog(spark, catalog, folder)
    start_catalog_upsert_stream(
        read_stream(spark, updates, TRACK_UPDATES_SCHEMA), folder, every
    ).awaitTermination()


@_command
def stream_decades(
    spark: SparkSession, updates: str, folder: str, every: str = ""
) -> None:
    """Maintain track counts per decade from incoming updates."""
    start_decade_counts_stream(
        read_stream(spark, updates, TRACK_UPDATES_SCHEMA), folder, every
    ).awaitTermination()


@_command
def stream_assign(
    spark: SparkSession, updates: str, index_dir: str, folder: str, every: str = ""
) -> None:
    """Assign incoming tracks to the clusters of a saved index."""
    model = load_index(spark, index_dir).model
    start_cluster_assignment_stream(
        read_stream(spark, updates, TRACK_UPDATES_SCHEMA), model, folder, every
    ).awaitTermination()


@_command
def stream_metadata(
    spark: SparkSession, documents: str, folder: str, every: str = ""
) -> None:
    """Cache one title and cover URL per track from incoming documents."""
    start_metadata_cache_stream(
        read_stream(spark, documents, TRACK_DOCUMENTS_SCHEMA), folder, every
    ).awaitTermination()


@_command
def stream_playlists(
    spark: SparkSession,
    requests: str,
    index_dir: str,
    documents: str,
    folder: str,
    every: str = "",
) -> None:
    """Build playlists for incoming requests."""
    stream = read_stream(spark, requests, SONG_REQUESTS_SCHEMA)
    start_playlists_stream(
        stream, index_dir, read_metadata(spark, *documents.split(",")), folder, every
    ).awaitTermination()


@_command
def stream_coverage(
    spark: SparkSession, requests: str, catalog: str, folder: str, every: str = ""
) -> None:
    """Maintain hourly counts of incoming requests that match a known song."""
    prepared = prepare_tracks(read_catalog(spark, catalog))
    start_coverage_stream(
        read_stream(spark, requests, SONG_REQUESTS_SCHEMA), prepared, folder, every
    ).awaitTermination()


@_command
def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a named query over a folder of Parquet tables and show the result or save it to a new folder."""
    available_queries = queries.discover_queries()
    if name not in available_queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from: {', '.join(sorted(available_queries))}"
        )
    result = available_queries[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        _show(result)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the command-line arguments by default) and run the selected command."""
    args = vars(_build_parser().parse_args(argv))
    handler = args.pop("run")
    master = args.pop("master")
    handler(get_session(master), **args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tonearm",
        epilog='A stream command works off what has arrived and stops; with --every "1 minute" it keeps running.',
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in _commands:
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(run=function)
        _session, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=parameter.annotation)
            else:
                subparser.add_argument(
                    f"--{parameter.name}",
                    type=parameter.annotation,
                    default=parameter.default,
                )
    return parser


def _open_live_catalog(spark: SparkSession, catalog: str, folder: str) -> LiveCatalog:
    live_catalog = LiveCatalog(spark, folder)
    live_catalog.start_from(read_catalog(spark, catalog))
    return live_catalog


def _show(df: DataFrame, count: int = SHOWN_ROWS) -> None:
    df.show(count, truncate=60)
