"""Tests for relational queries against hand-computed results on a small catalogue."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.datasets import (
    make_document,
    make_file_lines,
    make_request,
    track,
    update,
    write_tables,
)
from tonearm.queries import artists, genres, metadata, track_files, trends

TABLES = {
    "tracks_raw": [
        track("a", name="One", artists="['Ana', 'Bo']", year="1991", energy="0.2"),
        track("a", name="One", artists="['Ana', 'Bo']", year="1991", energy="0.2"),
        track("b", name="Two", artists="['Ana']", year="1991", energy="0.8"),
        track("c", name="Two", artists="['Ana']", year="2005", energy="0.6"),
        track("d", name="Three", artists="['Cy']", year="1999", energy="n/a"),
        track("e", name="Four", artists="['Bo']", year="19xx"),
    ],
    "artist_stats": [
        {"artists": name, "count": count}
        for name, count in [
            ("Ana", 3),
            ("Ana", 1),
            ("Bo", 7),
            ("ana", 9),
            ("Di", None),
            (None, 5),
        ]
    ],
    "artist_genres": [
        {"artists": name, "genres": genre_list}
        for name, genre_list in [
            ("Ana", "['pop', 'folk']"),
            ("Bo", "['pop', 'pop', 'jazz']"),
            ("Di", "['jazz', 'ska']"),
        ]
    ],
    "year_stats": [
        {"year": year, "energy": energy}
        for year, energy in [
            (1991, 0.1),
            (1991, 0.5),
            (1991, float("nan")),
            (1999, 0.9),
            (None, 0.4),
        ]
    ],
    "track_updates": [
        update(1, 9, "a"),
        update(2, 5, "c"),
        update(3, 0, "new"),
        update(4, 0, ""),
    ],
    "track_documents": [
        make_document(1, 5, "a", "Newer"),
        make_document(2, 0, "a", "Older"),
        make_document(3, 5, "c"),
        make_document(4, 5, "d", images=1),
    ],
    "song_requests": [
        make_request(*request_args)
        for request_args in enumerate(
            ["Ana; Bo - One", "Ana - Two", "Cy - Three", None]
        )
    ],
    "track_lines": make_file_lines(
        {"a.csv": ["id,year,tempo,note", "a,1990, 7 ,", "b,-3,1e2,", "too,short"]}
    ),
}

EXPECTED_RESULTS = {
    artists.reconcile_artist_counts: [
        ("Ana", 3, 3, "equal"),
        ("Bo", 7, 2, "differs"),
        ("Cy", None, 1, "only_catalog"),
        ("Di", None, 0, "only_supplied"),
        ("ana", 9, 0, "only_supplied"),
    ],
    genres.leading_artists_per_genre: [
        (0, "jazz", 0, "Bo", 7),
        (1, "pop", 0, "Bo", 7),
        (1, "pop", 1, "Ana", 3),
        (2, "folk", 0, "Ana", 3),
    ],
    genres.dominant_genre_of_top_artists: [
        (0, "jazz", 2),
        (1, "pop", 2),
        (2, "folk", 1),
        (3, "ska", 1),
    ],
    genres.top_genres_per_decade: [
        ("1990s", 0, "folk", 3, 0.75),
        ("1990s", 1, "pop", 3, 0.75),
        ("1990s", 2, "jazz", 2, 0.5),
        ("2000s", 0, "folk", 1, 1.0),
        ("2000s", 1, "pop", 1, 1.0),
    ],
    metadata.metadata_refetch_list: [
        ("a", "stale", 1),
        ("b", "no_document", None),
        ("d", "no_cover", 4),
        ("e", "no_document", None),
        ("new", "no_document", None),
    ],
    metadata.track_card: [
        ("Ana; Bo - One", "a", "Newer", "https://covers.example/1/1"),
        ("Ana - Two", "b", None, None),
    ],
    metadata.lookup_track_metadata: [
        ("a", True, 1, "Newer", "https://covers.example/1/1"),
        ("c", True, 3, "Title", "https://covers.example/3/1"),
        ("new", False, None, None, None),
    ],
    track_files.infer_file_schemas: [
        ("a.csv", 0, "id", "string", 2),
        ("a.csv", 1, "year", "bigint", 2),
        ("a.csv", 2, "tempo", "double", 2),
        ("a.csv", 3, "note", "string", 0),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED_RESULTS[query])


def test_reconciles_yearly_means_with_provider_stats(spark, folder):
    reconciled = trends.reconcile_year_stats(spark, folder)
    expected = [(1991, 0.3, 0.4, 0.1), (1999, 0.9, None, None), (2005, None, 0.6, None)]
    assert reconciled.count() == 3 * 8
    assert_same_rows(reconciled.filter("measure = 'energy'").drop("measure"), expected)


def test_genre_means_count_each_track_once(spark, folder):
    summary = genres.genre_summary_from_tracks(spark, folder).select(
        "genre", "n", "energy"
    )
    assert_same_rows(summary, [("folk", 4, 0.45), ("jazz", 2, 0.2), ("pop", 4, 0.45)])
