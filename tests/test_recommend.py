"""Tests for single-song recommendations, using an index small enough to verify by hand."""

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import make_document, make_dataframe, make_request, track
from tonearm.plans.cleaning import prepare_raw_tracks
from tonearm.plans.evaluation import compute_genre_agreement
from tonearm.plans.metadata import get_latest_metadata, parse_documents
from tonearm.plans.recommendations import (
    count_tracks_with_metadata,
    build_playlist,
    recommend,
)
from tonearm.plans.seeds import suggest_labels
from tonearm.schema import FEATURES
from tonearm.sources.literals import create_local_dataframe


@pytest.fixture(scope="module")
def index(spark):
    tracks = [
        ("d", "Ana - One", 0, 0, 2),
        ("c", "Cy - Three", 0, 4, 3),
        ("b", "Bo - Two", 0, 3, 4),
        ("a", "Ana - One", 0, 0, 0),
        ("e", "Di - Four", 1, 1, 0),
    ]
    clustered_tracks = create_local_dataframe(
        spark,
        tracks,
        "id string, artists_song string, cluster_pca int, pc1 double, pc2 double",
    )
    return clustered_tracks.selectExpr("*", *(f"0 AS {name}" for name in FEATURES))


def listed(recommendations):
    return collect_rows(recommendations.orderBy("rank").select("id", "dist"))


def test_recommend_uses_lowest_id_as_seed_and_searches_only_its_cluster(index):
    assert listed(recommend(index, "Ana - One")) == [
        ("a", 0),
        ("d", 2),
        ("b", 5),
        ("c", 5),
    ]
    assert listed(recommend(index, "Di - Four")) == [("e", 0)]


@pytest.mark.parametrize("song", ["ana - one", "Ana - One ", "", None])
def test_unknown_song_returns_no_rows(index, song):
    assert listed(recommend(index, song)) == []


def test_recommend_by_id_excluding_seed(index):
    assert listed(recommend(index, "d", k=1, by="id", include_seed=False)) == [("a", 2)]


def test_playlist_keeps_tracks_without_covers_in_rank_order(spark, index):
    documents = [
        make_document(1, 5, "a", "New"),
        make_document(2, 0, "a", "Old"),
        make_document(3, 0, "b", images=1),
        make_document(4, 0, "C"),
    ]
    metadata = get_latest_metadata(
        parse_documents(make_dataframe(spark, "track_documents", documents))
    )
    playlist = build_playlist(index, metadata, "Ana - One")
    assert collect_rows(playlist.select("id", "title", "cover_url")) == [
        ("a", "New", "https://covers.example/1/1"),
        ("d", None, None),
        ("b", "Title", None),
        ("c", None, None),
    ]
    assert collect_rows(count_tracks_with_metadata(playlist)) == [("Ana - One", 4, 2)]


def test_genre_agreement_uses_recommended_row_when_ids_are_duplicated(spark, index):
    tracks_with_artists = index.selectExpr(
        "*",
        """concat("['", substring_index(artists_song, ' - ', 1), "']") AS artist_list""",
    )
    duplicate_id_track = tracks_with_artists.filter("id = 'e'").replace(
        {"e": "c", "['Di']": "['Ana']"}
    )
    genres = make_dataframe(
        spark,
        "artist_genres",
        [{"artists": name, "genres": f"['{name} pop']"} for name in ("Ana", "Cy")],
    )
    requests = make_dataframe(spark, "song_requests", [make_request(1, "Ana - One")])
    agreement = compute_genre_agreement(
        tracks_with_artists.union(duplicate_id_track), requests, genres
    )
    assert_same_rows(agreement, [(1, 1, 1, 1.0), (3, 1, 0, 0.0)])


def test_suggests_corrections_for_misspelt_labels(spark):
    tracks = [
        track("a", name="Café"),
        track("b", name="CAFÉ"),
        track("c", name="Ночь"),
        track("d", name="Gone", key=""),
    ]
    # The misspelt labels are synthetic test data.
    labels = [
        "Ana - Café",
        "ana-cafe ",
        "ana-cafe ",
        "Ana - Cafe\u0301",
        "ANA\u00a0- НОЧЬ",
        "Ana - Gone",
        None,
    ]
    requests = [
        make_request(request_id, label) for request_id, label in enumerate(labels)
    ] * 2
    prepared_tracks = prepare_raw_tracks(make_dataframe(spark, "tracks_raw", tracks))
    expected = [
        ("ana-cafe ", 2, "Ana - CAFÉ"),
        ("Ana - Cafe\u0301", 1, "Ana - CAFÉ"),
        ("ANA\u00a0- НОЧЬ", 1, "Ana - Ночь"),
        ("Ana - Gone", 1, None),
    ]
    assert_same_rows(
        suggest_labels(
            prepared_tracks, make_dataframe(spark, "song_requests", requests)
        ),
        expected,
    )
