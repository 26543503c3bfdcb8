"""Artist rankings and summaries."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.plans import artists
from tonearm.queries.inputs import load_prepared_tracks
from tonearm.queries.sql_views import CLEANED_CTE, PREPARED_CTE, format_each
from tonearm.schema import SUMMARY_MEASURES
from tonearm.sources.parquet import read_table


def artist_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artists in the provider's table by track count."""
    return artists.rank_artists(read_table(spark, data_dir, "artist_stats"))


ARTIST_RANKING_SQL = """
SELECT row_number() OVER (ORDER BY count DESC NULLS LAST, artists) - 1 AS rank, artists, count
FROM (SELECT nullif(artists, '') AS artists, count FROM artist_stats)
"""


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists by the provider's track count."""
    return artists.top_artists(read_table(spark, data_dir, "artist_stats"))


TOP_ARTISTS_SQL = f"SELECT CAST(rank AS INTEGER) AS rank, artists, count FROM ({ARTIST_RANKING_SQL}) WHERE rank < 10"


def top_artists_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists by popularity score."""
    return artists.top_artists(
        read_table(spark, data_dir, "artist_stats"), measure="popularity"
    )


TOP_ARTISTS_BY_POPULARITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, artists) - 1 AS INTEGER) AS rank, *
FROM (SELECT nullif(artists, '') AS artists, if(isnan(popularity), NULL, popularity) AS popularity FROM artist_stats)
QUALIFY rank < 10
"""


def track_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per track and credited artist, preserving the original artist names."""
    return artists.track_artist_credits(read_table(spark, data_dir, "tracks_raw"))


TRACK_ARTIST_CREDITS_SQL = f"""
WITH {CLEANED_CTE}
SELECT id, CAST(generate_subscripts(credits, 1) - 1 AS INTEGER) AS position, unnest(credits) AS artist
FROM cleaned
"""


def artist_summary_from_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the track count, active years and mean measures per artist from the catalogue."""
    return artists.summarize_artists(load_prepared_tracks(spark, data_dir))


ARTIST_SUMMARY_FROM_TRACKS_SQL = f"""
WITH {PREPARED_CTE}
SELECT artist, count(*) AS n, min(year) AS first_year, max(year) AS last_year,
       {format_each("avg({0}) AS {0}", SUMMARY_MEASURES)}
FROM (SELECT *, unnest(list_distinct(credits)) AS artist FROM prepared)
GROUP BY artist
"""


def reconcile_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the provider's track count per artist with the catalogue's."""
    raw_tracks = read_table(spark, data_dir, "tracks_raw")
    return artists.reconcile_artist_counts(
        raw_tracks, read_table(spark, data_dir, "artist_stats")
    )


RECONCILE_ARTIST_COUNTS_SQL = f"""
WITH ours AS (SELECT artist, count(DISTINCT id) AS computed FROM ({TRACK_ARTIST_CREDITS_SQL}) GROUP BY artist),
theirs AS (SELECT artists AS artist, max(count) AS supplied FROM artist_stats WHERE artists <> '' GROUP BY artists)
SELECT artist, supplied, coalesce(computed, 0) AS computed,
       CASE WHEN ours.artist IS NULL THEN 'only_supplied' WHEN theirs.artist IS NULL THEN 'only_catalog'
            WHEN supplied = computed THEN 'equal' ELSE 'differs' END AS status
FROM theirs FULL JOIN ours USING (artist)
"""
