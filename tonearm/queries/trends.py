"""Queries for catalog trends by year and decade."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.plans import trends
from tonearm.plans.cleaning import clean_tracks, with_artist_list
from tonearm.queries.inputs import (
    load_cleaned_tracks,
    load_prepared_tracks,
    load_raw_tracks,
    load_release_years,
)
from tonearm.queries.sql_views import CLEANED_CTE, DECADE, PREPARED_CTE, format_each
from tonearm.schema import SUMMARY_MEASURES, UNIT_INTERVAL_MEASURES
from tonearm.sources.parquet import read_table


def tracks_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks per release year."""
    return trends.tracks_per_year(load_release_years(spark, data_dir))


TRACKS_PER_YEAR_SQL = f"""
WITH {CLEANED_CTE}
SELECT year, count(*) AS n FROM cleaned WHERE year IS NOT NULL GROUP BY year ORDER BY year
"""


def tracks_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks per decade."""
    return trends.tracks_per_decade(load_release_years(spark, data_dir))


TRACKS_PER_DECADE_SQL = f"""
WITH {CLEANED_CTE}
SELECT {DECADE} AS decade, count(*) AS n FROM cleaned WHERE year IS NOT NULL GROUP BY decade ORDER BY min(year)
"""


def distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct years in the catalog and in the provider's `year_stats` table."""
    return trends.distinct_years(
        load_release_years(spark, data_dir), read_table(spark, data_dir, "year_stats")
    )


DISTINCT_YEARS_SQL = f"""
WITH {CLEANED_CTE}
SELECT 'tracks' AS source, count(*) AS n FROM (SELECT DISTINCT year FROM cleaned)
UNION ALL
SELECT 'year_stats', count(*) FROM (SELECT DISTINCT year FROM year_stats)
"""


def duration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's mean track duration by year."""
    return trends.duration_trend(read_table(spark, data_dir, "year_stats"))


DURATION_TREND_SQL = "SELECT year, duration_ms FROM year_stats ORDER BY year"


def feature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's mean audio measures by year, unpivoted to long format."""
    return trends.feature_trends(read_table(spark, data_dir, "year_stats"))


FEATURE_TRENDS_SQL = f"""
SELECT year, feature, value
FROM year_stats UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(UNIT_INTERVAL_MEASURES)}))
ORDER BY year
"""


def year_summary_from_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the track count and mean measures per year from the catalog."""
    return trends.summarize_years(load_prepared_tracks(spark, data_dir))


YEAR_SUMMARY_FROM_TRACKS_SQL = f"""
WITH {PREPARED_CTE}
SELECT year, count(*) AS n, {format_each("avg({0}) AS {0}", SUMMARY_MEASURES)} FROM prepared GROUP BY year
"""


def reconcile_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the provider's yearly means with those computed from the catalog."""
    return trends.reconcile_year_stats(
        load_prepared_tracks(spark, data_dir), read_table(spark, data_dir, "year_stats")
    )


_UNPIVOT_MEASURES = f"UNPIVOT INCLUDE NULLS (value FOR measure IN ({', '.join(trends.YEARLY_MEASURES)}))"
RECONCILE_YEAR_STATS_SQL = f"""
WITH summary AS ({YEAR_SUMMARY_FROM_TRACKS_SQL}),
ours AS (SELECT year, measure, value AS computed FROM summary {_UNPIVOT_MEASURES}),
theirs AS (
    SELECT year, measure, avg(value) FILTER (isfinite(value)) AS supplied
    FROM year_stats {_UNPIVOT_MEASURES} WHERE year IS NOT NULL GROUP BY year, measure
)
SELECT year, measure, supplied, computed, computed - supplied AS difference
FROM theirs FULL JOIN ours USING (year, measure)
"""


def approx_distinct_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of tracks, songs and artists per decade."""
    return trends.approx_distinct_per_decade(
        clean_tracks(with_artist_list(load_raw_tracks(spark, data_dir)))
    )


def decade_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the audio measures and duration per decade."""
    return trends.decade_feature_quartiles(load_cleaned_tracks(spark, data_dir))
