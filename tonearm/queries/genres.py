"""Genre rankings and summaries."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.plans import genres
from tonearm.plans.cleaning import clean_tracks, with_artist_list
from tonearm.plans.trends import with_decade
from tonearm.queries import artists
from tonearm.queries.inputs import load_prepared_tracks
from tonearm.queries.sql_views import (
    CLEANED_CTE,
    DECADE,
    GENRE_PAIRS_CTE,
    PREPARED_CTE,
    format_each,
)
from tonearm.schema import SUMMARY_MEASURES
from tonearm.sources.parquet import read_table


def top_artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparsed genre lists of the top ten artists."""
    return genres.top_artist_genres(*_read_artist_tables(spark, data_dir))


TOP_ARTIST_GENRES_SQL = f"""
SELECT nullif(genres, '') AS genres, artists
FROM artist_genres WHERE artists IN (SELECT artists FROM ({artists.TOP_ARTISTS_SQL}))
"""


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent unparsed genre lists (ranks 0 to 10)."""
    return genres.top_genre_lists(read_table(spark, data_dir, "artist_genres"))


_RANKED_GENRE_LISTS = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, genres) - 1 AS INTEGER) AS rank, genres, count(*) AS n
FROM artist_genres WHERE genres <> '' GROUP BY genres
"""
TOP_GENRES_SQL = f"{_RANKED_GENRE_LISTS} QUALIFY rank BETWEEN 0 AND 10"


def top_genres_after_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent unparsed genre lists, excluding the first (ranks 1 to 11)."""
    return genres.top_genre_lists_after_first(
        read_table(spark, data_dir, "artist_genres")
    )


TOP_GENRES_AFTER_FIRST_SQL = f"{_RANKED_GENRE_LISTS} QUALIFY rank BETWEEN 1 AND 11"


def artist_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the genre lists into one row per artist and genre."""
    return genres.artist_genre_pairs(read_table(spark, data_dir, "artist_genres"))


ARTIST_GENRE_PAIRS_SQL = f"WITH {GENRE_PAIRS_CTE} SELECT artist, genre FROM pairs"


def top_single_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten individual genres by artist count."""
    return genres.top_single_genres(read_table(spark, data_dir, "artist_genres"))


_RANKED_GENRES = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS INTEGER) AS rank, genre, count(*) AS n
FROM pairs"""
TOP_SINGLE_GENRES_SQL = (
    f"WITH {GENRE_PAIRS_CTE} {_RANKED_GENRES} GROUP BY genre QUALIFY rank < 10"
)


def dominant_genre_of_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the genres of the top ten artists by frequency, with the most common at rank 0."""
    return genres.genres_of_top_artists(*_read_artist_tables(spark, data_dir))


DOMINANT_GENRE_OF_TOP_ARTISTS_SQL = f"""
WITH {GENRE_PAIRS_CTE} {_RANKED_GENRES}
WHERE artist IN (SELECT artists FROM ({artists.TOP_ARTISTS_SQL})) GROUP BY genre
"""


def leading_artists_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists by track count in each of the ten most common genres."""
    return genres.top_artists_per_genre(*_read_artist_tables(spark, data_dir))


LEADING_ARTISTS_PER_GENRE_SQL = f"""
WITH common AS (SELECT rank AS genre_rank, genre FROM ({TOP_SINGLE_GENRES_SQL})),
counts AS (SELECT artists AS artist, max(count) AS count FROM artist_stats WHERE count IS NOT NULL GROUP BY artists)
SELECT genre_rank, genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY count DESC, artist) - 1 AS INTEGER) AS rank,
       artist, count
FROM ({ARTIST_GENRE_PAIRS_SQL}) JOIN common USING (genre) JOIN counts USING (artist)
QUALIFY rank < 10
"""


def top_genres_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten genres by track count in each decade."""
    tracks = with_decade(
        clean_tracks(with_artist_list(read_table(spark, data_dir, "tracks_raw")))
    )
    return genres.top_genres_by(
        tracks, read_table(spark, data_dir, "artist_genres"), "decade", n=10
    )


_TRACK_GENRES_CTE = """track_genres AS (
    SELECT DISTINCT * EXCLUDE (artist)
    FROM (SELECT *, unnest(credits) AS artist FROM (SELECT *, row_number() OVER () AS track FROM tracks))
    JOIN pairs USING (artist)
)"""
TOP_GENRES_PER_DECADE_SQL = f"""
WITH {CLEANED_CTE}, {GENRE_PAIRS_CTE},
tracks AS (
    SELECT {DECADE} AS decade, count(*) OVER (PARTITION BY decade) AS total, credits
    FROM cleaned WHERE year IS NOT NULL
),
{_TRACK_GENRES_CTE}
SELECT decade, CAST(row_number() OVER (PARTITION BY decade ORDER BY count(*) DESC, genre) - 1 AS INTEGER) AS rank,
       genre, count(*) AS n, count(*) / total AS share
FROM track_genres GROUP BY decade, genre, total
QUALIFY rank < 10
"""


def genre_summary_from_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the track count and mean measures per genre from the catalogue."""
    return genres.summarize_genres(
        load_prepared_tracks(spark, data_dir),
        read_table(spark, data_dir, "artist_genres"),
    )


GENRE_SUMMARY_FROM_TRACKS_SQL = f"""
WITH {PREPARED_CTE}, {GENRE_PAIRS_CTE}, tracks AS (FROM prepared), {_TRACK_GENRES_CTE}
SELECT genre, count(*) AS n, {format_each("avg({0}) AS {0}", SUMMARY_MEASURES)} FROM track_genres GROUP BY genre
"""


def _read_artist_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "artist_stats"), read_table(
        spark, data_dir, "artist_genres"
    )
