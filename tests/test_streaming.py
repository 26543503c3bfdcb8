"""Tests that streaming jobs match batch results when rows arrive out of order, across micro-batches and restarts."""

import random
from pathlib import Path

import pytest

from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.datasets import make_edge_case_tables, update, write_rows
from tests.support.stops import stopped_before_marking
from tonearm.jobs.documents import open_metadata_cache
from tonearm.jobs.index import load_index
from tonearm.plans.recommendations import build_request_playlists, build_neighbour_index
from tonearm.plans.updates import score_updates
from tonearm.queries import streams
from tonearm.queries.inputs import (
    save_scratch_index,
    load_prepared_tracks,
    load_track_metadata,
)
from tonearm.schema import (
    SONG_REQUESTS_SCHEMA,
    TRACK_DOCUMENTS_SCHEMA,
    TRACK_UPDATES_SCHEMA,
)
from tonearm.sources.parquet import read_table
from tonearm.streaming import documents, requests, updates
from tonearm.streaming.runner import STATE_STORE_CONFIG, read_stream

STREAM_SCHEMAS = {
    "track_updates": TRACK_UPDATES_SCHEMA,
    "track_documents": TRACK_DOCUMENTS_SCHEMA,
    "song_requests": SONG_REQUESTS_SCHEMA,
}


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


@pytest.fixture
def run_roughly(spark, tmp_path, folder):
    """Return a runner that streams a table as three files, restarting the job partway and forcing a batch replay."""

    def run(table_name, start_query, stop_before=None):
        rows = make_edge_case_tables()[table_name]
        random.Random(1).shuffle(rows)
        source_dir = tmp_path / "inbox"

        def process_available():
            start_query(
                read_stream(
                    spark, str(source_dir), STREAM_SCHEMAS[table_name], batch_bytes=1
                )
            ).awaitTermination()

        write_rows(source_dir / "0.parquet", table_name, rows[0::3])
        process_available()
        simulate_crash_before_commit(folder)
        write_rows(source_dir / "1.parquet", table_name, rows[1::3])
        write_rows(source_dir / "2.parquet", table_name, rows[2::3])
        if stop_before:
            with stopped_before_marking(stop_before):
                process_available()
        process_available()

    return run


def simulate_crash_before_commit(folder):
    """Delete the first batch's checkpoint commit, as if the job crashed between writing and committing it."""
    for name in ("0", ".0.crc", "0.crc", ".0.crc.crc"):
        (Path(folder) / "progress" / "commits" / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def index_dir(spark, awkward_dir):
    return save_scratch_index(spark, awkward_dir)


def test_cleaning(spark, awkward_dir, folder, run_roughly):
    run_roughly(
        "track_updates", lambda stream: updates.start_cleaning_stream(stream, folder)
    )
    assert_matches_sql(
        updates.read_cleaned_updates(spark, folder),
        awkward_dir,
        streams.STREAM_CLEAN_UPDATES_SQL,
    )
    assert any(Path(folder).rglob("*.changelog"))
    assert not set(STATE_STORE_CONFIG) & set(spark.conf.getAll)


@pytest.mark.parametrize("stop_before", ["batch-1", "/tracks/000000002"])
def test_decade_counts(spark, awkward_dir, folder, run_roughly, stop_before):
    run_roughly(
        "track_updates",
        lambda stream: updates.start_decade_counts_stream(stream, folder),
        stop_before,
    )
    assert_matches_sql(
        updates.read_decade_counts(spark, folder),
        awkward_dir,
        streams.STREAM_TRACKS_PER_DECADE_SQL,
    )


def test_running_query_updates_decade_counts_when_year_changes(spark, tmp_path, folder):
    (source_dir := tmp_path / "inbox").mkdir()
    query = updates.start_decade_counts_stream(
        read_stream(spark, str(source_dir), TRACK_UPDATES_SCHEMA),
        folder,
        "100 milliseconds",
    )
    try:
        for batch_id, (year, expected) in enumerate(
            [("1999", [("1990s", 1)]), ("2001", [("2000s", 1)]), ("20xx", [])]
        ):
            write_rows(
                tmp_path / "next.parquet",
                "track_updates",
                [update(batch_id, batch_id, "a", year=year)],
            )
            (tmp_path / "next.parquet").rename(source_dir / f"{batch_id}.parquet")
            while (
                not query.lastProgress
                or query.lastProgress["sources"][0]["endOffset"].count(str(batch_id))
                == 0
            ):
                query.processAllAvailable()
            assert collect_rows(updates.read_decade_counts(spark, folder)) == expected
    finally:
        query.stop()


def test_cluster_assignment(spark, awkward_dir, index_dir, folder, run_roughly):
    model = load_index(spark, index_dir).model
    run_roughly(
        "track_updates",
        lambda stream: updates.start_cluster_assignment_stream(stream, model, folder),
    )
    batch_result = score_updates(
        read_table(spark, awkward_dir, "track_updates").distinct(), model
    )
    assert_same_rows(
        updates.read_assigned_tracks(spark, folder),
        collect_rows(batch_result.select(updates.ASSIGNED_TRACKS_SCHEMA.names)),
    )


def test_metadata_cache(spark, awkward_dir, folder, run_roughly):
    run_roughly(
        "track_documents",
        lambda stream: documents.start_metadata_cache_stream(stream, folder),
        stop_before="changes",
    )
    cached = open_metadata_cache(spark, folder).read().drop("fetched_at")
    assert_matches_sql(cached, awkward_dir, streams.STREAM_METADATA_CACHE_SQL)


def test_playlists(spark, awkward_dir, index_dir, folder, run_roughly):
    indexed_tracks = load_index(spark, index_dir).tracks()
    metadata = load_track_metadata(spark, awkward_dir)
    run_roughly(
        "song_requests",
        lambda stream: requests.start_playlists_stream(
            stream, index_dir, metadata, folder
        ),
        "batch-1",
    )
    batch_result = build_request_playlists(
        indexed_tracks,
        build_neighbour_index(indexed_tracks),
        metadata,
        read_table(spark, awkward_dir, "song_requests"),
    )
    assert_same_rows(
        requests.read_playlists(spark, folder),
        collect_rows(batch_result.select(requests.PLAYLISTS_SCHEMA.names)),
    )


def test_coverage_is_independent_of_session_time_zone(
    spark, awkward_dir, folder, run_roughly, configure
):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    prepared = load_prepared_tracks(spark, awkward_dir)
    run_roughly(
        "song_requests",
        lambda stream: requests.start_coverage_stream(stream, prepared, folder),
        "batch-2",
    )
    assert_matches_sql(
        requests.read_coverage(spark, folder),
        awkward_dir,
        streams.STREAM_REQUEST_COVERAGE_SQL,
    )
