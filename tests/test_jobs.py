"""Tests for the batch job entry points, including recovery from interrupted runs."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.brute_force import Catalog, nearest_centroid
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    duck,
    collect_rows,
)
from tests.support.datasets import (
    make_edge_case_tables,
    make_csv_lines,
    make_document,
    make_file_lines,
    make_dataframe,
    track,
    update,
)
from tests.support.stops import stopped_before_marking
from tonearm.jobs.documents import scan_documents
from tonearm.jobs.index import build_index, load_index
from tonearm.jobs.playlists import run_playlists
from tonearm.jobs.reports import (
    OVERVIEW_REPORTS,
    PROVIDER_TABLES,
    read_overview,
    run_reports,
)
from tonearm.jobs.stages import StageRunner, fingerprint
from tonearm.jobs.track_files import FileLoader, parse_track_files
from tonearm.operators import layout
from tonearm.plans.cleaning import clean_tracks
from tonearm.plans.model import ModelSettings
from tonearm.plans.recommendations import recommend
from tonearm.queries import artists, genres, track_files, trends
from tonearm.queries.sql_views import CLEANED_FIELDS
from tonearm.sources import commits
from tonearm.sources.csv_files import csv_path, write_csv
from tonearm.sources.parquet import load_table, read_table, save_table

REPORT_STATEMENTS = {
    "tracks_per_year": trends.TRACKS_PER_YEAR_SQL,
    "tracks_per_decade": trends.TRACKS_PER_DECADE_SQL,
    "distinct_years": trends.DISTINCT_YEARS_SQL,
    "duration_trend": trends.DURATION_TREND_SQL,
    "feature_trends": trends.FEATURE_TRENDS_SQL,
    "top_artists": artists.TOP_ARTISTS_SQL,
    "top_artist_genres": genres.TOP_ARTIST_GENRES_SQL,
    "top_genres": genres.TOP_GENRES_SQL,
    "top_genres_after_first": genres.TOP_GENRES_AFTER_FIRST_SQL,
}


@pytest.fixture(scope="module")
def csv_dir(spark, awkward_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("export"))
    for name in ("tracks_raw", *PROVIDER_TABLES):
        write_csv(
            read_table(spark, awkward_dir, name).repartition(2), csv_path(folder, name)
        )
    return folder


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def test_stage_reruns_only_if_incomplete_or_inputs_changed(spark, tmp_path):
    (source := tmp_path / "in.csv").write_text("a")
    runner = StageRunner(spark, f"{tmp_path}/out")
    runs = []

    def write_stage(folder):
        save_table(spark.range(1), folder)
        runs.append(folder)

    original_fingerprint = fingerprint(spark, str(source))
    source.write_text("ab")
    runner.run("stage", original_fingerprint, write_stage)
    runner.run("stage", original_fingerprint, write_stage)
    assert len(runs) == 1
    with stopped_before_marking("_INPUTS"):
        runner.run("stage", fingerprint(spark, str(source)), write_stage)
    runner.run("stage", original_fingerprint, write_stage)
    assert len(runs) == 3


def test_reports_job_resumes_after_interruption(spark, awkward_dir, csv_dir, tmp_path):
    with stopped_before_marking("/top_artists/", "_COMMITTED"):
        run_reports(spark, csv_dir, str(tmp_path))
    files_before = list_parquet_files(tmp_path)
    run_reports(spark, csv_dir, str(tmp_path))
    assert list_parquet_files(tmp_path) - files_before == list_parquet_files(
        tmp_path / "top_artists" / "000000001-table"
    )

    for name, statement in REPORT_STATEMENTS.items():
        assert_matches_sql(
            load_table(spark, f"{tmp_path}/{name}"), awkward_dir, statement
        )
    assert load_table(spark, f"{tmp_path}/describe_numeric").count() == 15
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS report, * FROM ({REPORT_STATEMENTS[name]})"
        for name in OVERVIEW_REPORTS
    )
    columns = "report, rank, coalesce(year::VARCHAR, decade) AS period, artists, genres, coalesce(n, count) AS n"
    assert_matches_sql(
        read_overview(spark, str(tmp_path)),
        awkward_dir,
        f"SELECT {columns} FROM ({union_sql})",
    )


def test_playlists_job_resumes_after_interruption_in_each_stage(
    spark, awkward_dir, csv_dir, tmp_path
):
    for stage in ("catalog", "index", "playlists"):
        with stopped_before_marking(f"/{stage}/", "_COMMITTED"):
            run_playlists(spark, csv_dir, awkward_dir, str(tmp_path))
    files_before = list_parquet_files(tmp_path)
    playlists = run_playlists(spark, csv_dir, awkward_dir, str(tmp_path))
    assert list_parquet_files(tmp_path) - files_before == list_parquet_files(
        tmp_path / "playlists" / "000000001-table"
    )

    catalog = Catalog(awkward_dir)
    centroids = load_index(spark, f"{tmp_path}/index").model.centroids
    assert_same_rows(
        playlists, catalog.playlists(nearest_centroid(catalog.scores, centroids))
    )


def test_index_lifecycle(spark, tmp_path):
    catalog_path = f"{tmp_path}/catalog"
    index_dir = f"{tmp_path}/index"
    clean_tracks(
        make_dataframe(spark, "tracks_raw", [track(name) for name in "abcdefgh"])
    ).write.parquet(catalog_path)
    with pytest.raises(FileNotFoundError):
        load_index(spark, index_dir)

    original_index = build_index(spark, catalog_path, index_dir)
    cluster_by_id = dict(
        collect_rows(original_index.tracks().select("id", "cluster_pca"))
    )
    with stopped_before_marking("-fit/_COMMITTED"):
        build_index(spark, catalog_path, index_dir, ModelSettings(clusters=2))
    index = load_index(spark, index_dir)
    assert np.array_equal(index.model.centroids, original_index.model.centroids)

    updates = make_dataframe(
        spark,
        "track_updates",
        [update(1, 5, "a") | track("a", sound="b"), update(2, 5, "c", tempo="n/a")],
    )
    with stopped_before_marking("changes"):
        index.refresh(updates)
    assert index.tracks().count() == 8
    index.refresh(updates)
    index.table.compact()
    index.refresh(
        updates.union(make_dataframe(spark, "track_updates", [update(3, 0, "c")]))
    )
    expected = [
        (name, cluster_by_id["b" if name == "a" else name]) for name in "abdefgh"
    ]
    assert_same_rows(index.tracks().select("id", "cluster_pca"), expected)
    assert_same_rows(
        recommend(index.tracks(), "Ana - Song b").select("rank", "id", "dist"),
        [(0, "a", 0.0), (1, "b", 0.0)],
    )


def test_skewed_cluster_is_written_by_multiple_tasks(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(layout, "MIN_ROWS_PER_WRITER", 1)
    configure("spark.sql.adaptive.enabled", "false")
    raw_tracks = make_dataframe(
        spark, "tracks_raw", [track("a"), track("b"), *[track("hit")] * 2000]
    )
    save_table(clean_tracks(raw_tracks).repartition(8), f"{tmp_path}/catalog")
    tracks = build_index(spark, f"{tmp_path}/catalog", f"{tmp_path}/index").tracks()
    rows_per_file = [
        row["count"] for row in tracks.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 2002 and max(rows_per_file) < 2000


def test_malformed_lines_are_quarantined_unchanged(spark, tmp_path):
    lines = make_file_lines(
        {"a.csv": [*make_csv_lines([track("a")]), "", ' cut,"off ']}
    )
    tracks, quarantine = parse_track_files(
        make_dataframe(spark, "track_lines", lines), str(tmp_path)
    )
    assert collect_rows(tracks.select("line_id", "id")) == [(1, "a")]
    assert collect_rows(quarantine) == [(3, "a.csv", ' cut,"off ')]


@pytest.mark.parametrize("folders_per_merge", [commits.FOLDERS_PER_MERGE, 2])
def test_each_file_is_loaded_exactly_once(
    spark, awkward_dir, tmp_path, without_broadcasts, monkeypatch, folders_per_merge
):
    monkeypatch.setattr(commits, "FOLDERS_PER_MERGE", folders_per_merge)
    lines = read_table(spark, awkward_dir, "track_lines")
    loader = FileLoader(spark, str(tmp_path))
    loader.load(lines.filter(F.col("file_name") == "short.csv"))
    with stopped_before_marking("load"):
        loader.load(lines)
    assert (
        loader.record().count(),
        loader.tracks().count(),
        loader.quarantine().count(),
    ) == (1, 20, 0)
    loader.load(lines)
    loader.load(lines)

    assert_matches_sql(loader.record(), awkward_dir, track_files.LOAD_TRACK_FILES_SQL)
    cleaned_sql = f"SELECT line_id, file_name, {CLEANED_FIELDS} FROM ({track_files.PARSE_TRACK_FILES_SQL})"
    assert_matches_sql(loader.tracks(), awkward_dir, cleaned_sql)
    malformed_total = (
        duck(awkward_dir)
        .sql(f"SELECT sum(malformed) FROM ({track_files.LOAD_TRACK_FILES_SQL})")
        .fetchall()
    )
    assert [(loader.quarantine().count(),)] == malformed_total


def test_invalid_documents_are_quarantined(spark, tmp_path):
    documents = make_dataframe(
        spark,
        "track_documents",
        [make_document(1, 0, "a"), make_document(2, 1, "a") | {"payload": "<html>"}],
    )
    assert collect_rows(
        scan_documents(documents, str(tmp_path)).select("id", "fetch_id")
    ) == [("a", 1)]
    quarantine = load_table(spark, str(tmp_path)).filter("status = 'quarantined'")
    assert collect_rows(quarantine.select("fetch_id", "payload")) == [(2, "<html>")]
