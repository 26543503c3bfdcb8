"""Tests for the shuffle and write volume of full-catalogue searches."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.traffic import measured_traffic
from tonearm.functions.hashes import hash_fraction
from tonearm.jobs.index import build_index
from tonearm.operators.neighbours import NeighbourIndex
from tonearm.plans import seeds
from tonearm.plans.cleaning import prepare_tracks
from tonearm.plans.model import ModelSettings, fit_projection
from tonearm.plans.recommendations import build_request_playlists, build_neighbour_index
from tonearm.schema import FEATURES, LABEL, TEXT_COLUMNS, TRACKS_SCHEMA
from tonearm.sources import lookups
from tonearm.sources.scratch import materialize

TRACK_COUNT = 10_000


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
    return materialize(
        spark.range(0, TRACK_COUNT, 1, 2).select(*text_cols, *feature_cols)
    )


@pytest.fixture(scope="module")
def scored(tracks):
    prepared = prepare_tracks(tracks)
    return materialize(fit_projection(prepared).transform(prepared))


def test_full_neighbour_lists_are_not_shuffled_or_written(spark, tmp_path):
    num_neighbours = 100
    points = spark.range(TRACK_COUNT).select(
        "id", F.array(hash_fraction("id")).alias("vector")
    )
    with measured_traffic(spark, tmp_path) as metrics:
        index = NeighbourIndex(points, ["id"], 1, num_neighbours, cell_rows=3000)
        neighbours = index.search(points.withColumnRenamed("id", "seed"))
        assert neighbours.agg(F.count("dist"), F.max("id")).first() == (
            TRACK_COUNT * num_neighbours,
            TRACK_COUNT - 1,
        )
    # The total must be smaller than the distance column alone (8 bytes per value).
    assert (
        metrics.bytes_shuffled + metrics.bytes_written
        < 8 * TRACK_COUNT * num_neighbours
    )


def test_track_seeds_shuffles_only_duplicate_ids(spark, scored, tmp_path):
    duplicates = scored.filter("id < '1'").withColumn(LABEL, F.lit("zz"))
    with measured_traffic(spark, tmp_path) as metrics:
        assert_same_rows(
            seeds.track_seeds(scored.union(duplicates)),
            seeds.as_seeds(scored).drop("seed_label").collect(),
        )
    assert metrics.bytes_shuffled < 80 * TRACK_COUNT


def test_requested_seeds_does_not_shuffle_unrequested_tracks(
    spark, scored, tmp_path, without_broadcasts
):
    requested_tracks = scored.filter("id < '1'")
    requests = requested_tracks.select(LABEL).union(
        spark.createDataFrame([(None,), ("unknown",)], f"{LABEL} string")
    )
    with measured_traffic(spark, tmp_path) as metrics:
        assert_same_rows(
            seeds.requested_seeds(scored, requests),
            seeds.as_seeds(requested_tracks).collect(),
        )
    assert metrics.rows_shuffled < TRACK_COUNT * 0.75


def test_build_index_does_not_shuffle_score_columns(spark, tracks, tmp_path):
    tracks.write.parquet(f"{tmp_path}/catalog")
    shuffle_bytes = []
    for components in (1, 15):
        settings = ModelSettings(components=components, clusters=2, iterations=1)
        with measured_traffic(spark, tmp_path) as metrics:
            index = build_index(
                spark, f"{tmp_path}/catalog", f"{tmp_path}/index", settings
            )
        shuffle_bytes.append(metrics.bytes_shuffled)
        assert (
            index.tracks()
            .dropna(subset=list(index.model.projection.score_names))
            .count()
            == TRACK_COUNT
        )
    assert shuffle_bytes[1] < 1.1 * shuffle_bytes[0]


def test_large_batch_shuffles_only_metadata_of_playlist_tracks(
    spark, scored, tmp_path, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(lookups, "MAX_PUSHED_KEYS", 2)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 4)
    text_cols = [
        F.md5(F.col("id").cast("string")).alias(name)
        for name in ("id", "title", "cover_url")
    ]
    metadata = spark.range(20 * TRACK_COUNT).select(*text_cols)
    requests = scored.filter("id < '04'").select(
        F.xxhash64("id").alias("request_id"), LABEL
    )
    with measured_traffic(spark, tmp_path) as metrics:
        rows = build_request_playlists(
            scored, build_neighbour_index(scored, within=None), metadata, requests
        ).collect()
    assert len(rows) == 10 * requests.count() and all(
        row.title == row.id for row in rows
    )
    assert metrics.rows_shuffled < 5 * TRACK_COUNT
