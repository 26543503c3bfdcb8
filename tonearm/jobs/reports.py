"""End-to-end pipeline that builds the cleaned catalog and all reports from four CSV exports."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.jobs.catalog import clean_catalog, read_catalog
from tonearm.jobs.stages import StageRunner, fingerprint
from tonearm.operators.profiling import describe_numeric
from tonearm.plans import artists, genres, trends
from tonearm.schema import (
    ARTIST_GENRES_SCHEMA,
    ARTIST_STATS_SCHEMA,
    FEATURES,
    YEAR_STATS_SCHEMA,
)
from tonearm.sources.csv_files import csv_path, read_csv_typed
from tonearm.sources.literals import empty_table
from tonearm.sources.parquet import load_table, save_table

PROVIDER_TABLES = {
    "year_stats": YEAR_STATS_SCHEMA,
    "artist_stats": ARTIST_STATS_SCHEMA,
    "artist_genres": ARTIST_GENRES_SCHEMA,
}

# Count reports included in the overview, mapped to their column renames.
OVERVIEW_REPORTS = {
    "tracks_per_year": {"year": "period"},
    "tracks_per_decade": {"decade": "period"},
    "top_artists": {"count": "n"},
    "top_artist_genres": {},
    "top_genres": {},
    "top_genres_after_first": {},
}
OVERVIEW_SCHEMA = (
    "report string, rank int, period string, artists string, genres string, n bigint"
)

# Most reports are too small to saturate a cluster, so several are written concurrently.
CONCURRENT_REPORTS = 4


def run_reports(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write `catalog` and one table per report under `output_dir`.

    `input_dir` contains `tracks_raw.csv`, `year_stats.csv`, `artist_stats.csv` and `artist_genres.csv`.
    A restart reruns only stages that are incomplete or whose inputs have changed.
    """
    runner = StageRunner(spark, output_dir)
    tracks_csv = csv_path(input_dir, "tracks_raw")
    tracks_fingerprint = fingerprint(spark, tracks_csv)
    catalog_path = runner.run(
        "catalog",
        tracks_fingerprint,
        lambda path: clean_catalog(spark, tracks_csv, path),
    )

    paths = {name: csv_path(input_dir, name) for name in PROVIDER_TABLES}
    input_fingerprints = (tracks_fingerprint, fingerprint(spark, *paths.values()))
    read_cached = cache(
        lambda name: read_csv_typed(spark, paths[name], PROVIDER_TABLES[name])
    )
    locks = {name: Lock() for name in PROVIDER_TABLES}

    def read_source(name: str) -> DataFrame:
        with locks[name]:
            return read_cached(name)

    builders = _get_report_builders(read_catalog(spark, catalog_path), read_source)

    def write_report(name: str) -> str:
        return runner.run(
            name, input_fingerprints, lambda path: save_table(builders[name](), path)
        )

    with ThreadPoolExecutor(CONCURRENT_REPORTS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_report), name)
            for name in builders
        ]
    for future in futures:
        future.result()


def read_overview(spark: SparkSession, output_dir: str) -> DataFrame:
    """Union the saved count reports into one DataFrame, filling missing columns with null."""
    overview = empty_table(spark, OVERVIEW_SCHEMA)
    for name, column_mapping in OVERVIEW_REPORTS.items():
        report = load_table(spark, f"{output_dir}/{name}").withColumnsRenamed(
            column_mapping
        )
        overview = overview.union(
            report.withColumn("report", F.lit(name)).to(overview.schema)
        )
    return overview


def _get_report_builders(
    tracks: DataFrame, read_source: Callable[[str], DataFrame]
) -> dict[str, Callable[[], DataFrame]]:
    """Return a lazy builder per report, so provider tables are read only when a pending report needs them."""
    return {
        "describe_numeric": lambda: describe_numeric(tracks, FEATURES),
        "distinct_years": lambda: trends.distinct_years(
            tracks, read_source("year_stats")
        ),
        "tracks_per_year": lambda: trends.tracks_per_year(tracks),
        "tracks_per_decade": lambda: trends.tracks_per_decade(tracks),
        "duration_trend": lambda: trends.duration_trend(read_source("year_stats")),
        "feature_trends": lambda: trends.feature_trends(read_source("year_stats")),
        "top_artists": lambda: artists.top_artists(read_source("artist_stats")),
        "top_artist_genres": lambda: genres.top_artist_genres(
            read_source("artist_stats"), read_source("artist_genres")
        ),
        "top_genres": lambda: genres.top_genre_lists(read_source("artist_genres")),
        "top_genres_after_first": lambda: genres.top_genre_lists_after_first(
            read_source("artist_genres")
        ),
    }
