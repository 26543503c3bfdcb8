"""Tests that serving I/O scales with the request rather than the catalogue size."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.datasets import make_dataframe, timestamp_at_minute, make_request
from tests.support.traffic import measured_traffic
from tonearm.functions.hashes import hash_fraction
from tonearm.jobs.documents import lookup_metadata, open_metadata_cache, read_metadata
from tonearm.jobs.index import build_index
from tonearm.plans.model import ModelSettings
from tonearm.plans.recommendations import (
    build_playlist,
    build_request_playlists,
    build_neighbour_index,
)
from tonearm.schema import CLUSTER, FEATURES, LABEL, TEXT_COLUMNS, TRACKS_SCHEMA
from tonearm.sources import files, lookups
from tonearm.sources.literals import create_local_dataframe

TRACK_COUNT = 200_000


@pytest.fixture(scope="module")
def tracks(spark):
    row_id = F.col("id").cast("string")
    text_cols = [F.md5(row_id).alias(name) for name in TEXT_COLUMNS]
    feature_cols = [
        (99 * hash_fraction(F.lit(name), row_id))
        .cast(TRACKS_SCHEMA[name].dataType)
        .alias(name)
        for name in FEATURES
    ]
    return spark.range(0, TRACK_COUNT, 1, 4).select(*text_cols, *feature_cols)


@pytest.fixture(scope="module")
def metadata_dir(spark, tracks, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("metadata"))
    fetch_cols = {
        "fetch_id": F.lit(1).cast("long"),
        "fetched_at": F.lit(timestamp_at_minute(0)).cast("timestamp_ntz"),
    }
    open_metadata_cache(spark, folder).replace(
        tracks.withColumns(
            fetch_cols | {"title": F.col("id"), "cover_url": F.sha("id")}
        )
    )
    return folder


@pytest.fixture
def reads_under(spark, configure, without_broadcasts):
    """Return a context manager asserting that its block reads less than a fraction of the given folders' bytes."""
    # Vectored reads bypass the Hadoop FileSystem statistics.
    configure("parquet.hadoop.vectored.io.enabled", "false")

    def get_bytes_read() -> int:
        statistics = files.java_class(
            spark, "org.apache.hadoop.fs.FileSystem"
        ).getAllStatistics()
        return sum(counter.getBytesRead() for counter in statistics)

    @contextmanager
    def assert_reads_under(max_fraction: float, *folders: str) -> Iterator[None]:
        bytes_before = get_bytes_read()
        yield
        assert (
            0
            < (get_bytes_read() - bytes_before)
            / sum(files.size_in_bytes(spark, folder) for folder in folders)
            < max_fraction
        )

    return assert_reads_under


def test_single_request_io_is_bounded_before_and_after_refresh(
    spark, tracks, metadata_dir, tmp_path, reads_under
):
    tracks.write.parquet(f"{tmp_path}/catalog")
    index = build_index(
        spark, f"{tmp_path}/catalog", f"{tmp_path}/index", ModelSettings(iterations=1)
    )
    version_cols = [
        F.xxhash64("id").alias("update_id"),
        F.lit(timestamp_at_minute(0)).cast("timestamp_ntz").alias("sent_at"),
    ]
    updates = tracks.filter("id < '2'").select(
        *version_cols, *(F.col(name).cast("string") for name in tracks.columns)
    )
    seed_id = tracks.first().id
    label = f"{seed_id} - {seed_id}"
    for is_refreshed in (False, True):
        if is_refreshed:
            index.refresh(updates)
        indexed_tracks = index.tracks()
        metadata = read_metadata(spark, metadata_dir)
        neighbour_index = build_neighbour_index(indexed_tracks)
        requests = make_dataframe(spark, "song_requests", [make_request(1, label)])
        with reads_under(0.1, f"{tmp_path}/index", metadata_dir), measured_traffic(
            spark, tmp_path
        ) as single_metrics:
            titles = collect_rows(
                build_playlist(indexed_tracks, metadata, label).select("rank", "title")
            )
        with reads_under(0.15, f"{tmp_path}/index", metadata_dir), measured_traffic(
            spark, tmp_path
        ) as batch_metrics:
            assert_same_rows(
                build_request_playlists(
                    indexed_tracks, neighbour_index, metadata, requests
                ).select("rank", "title"),
                titles,
            )
        assert len(titles) == 10 and titles[0] == (0, seed_id)
        # Only the seed's cluster is shuffled: once to merge its updates, if any, and once to join a batch's seeds.
        cluster_size = indexed_tracks.filter(
            F.col(CLUSTER)
            == indexed_tracks.filter(F.col(LABEL) == label).first()[CLUSTER]
        ).count()
        for metrics, num_shuffles in (
            (single_metrics, is_refreshed),
            (batch_metrics, is_refreshed + 1),
        ):
            assert cluster_size <= metrics.rows_read < TRACK_COUNT / 10
            assert metrics.rows_shuffled < (num_shuffles + 0.5) * cluster_size


def test_point_lookup_avoids_full_scan(spark, tracks, metadata_dir, reads_under):
    track_id = tracks.first().id
    with reads_under(0.1, metadata_dir):
        assert lookup_metadata(spark, metadata_dir, track_id).first().title == track_id
    with reads_under(0.1, metadata_dir):
        lookup_keys = create_local_dataframe(spark, [(track_id,)], "id string")
        assert (
            len(
                collect_rows(
                    open_metadata_cache(spark, metadata_dir).read_keys(lookup_keys)
                )
            )
            == 1
        )


@pytest.mark.parametrize(("keys", "rows_left"), [(0, 0), (2, 2), (4, 4), (5, 9)])
def test_prefilter_keeps_matching_rows_without_shuffle(
    spark, monkeypatch, without_broadcasts, keys, rows_left
):
    monkeypatch.setattr(lookups, "MAX_PUSHED_KEYS", 2)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 4)
    filtered = lookups.prefilter_by_join_keys(spark.range(9), spark.range(keys), "id")
    assert "hashpartitioning" not in get_physical_plan(filtered)
    assert_same_rows(filtered, zip(range(rows_left)))
