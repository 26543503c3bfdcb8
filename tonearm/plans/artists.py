"""Artist rankings from provider statistics, and artist statistics from the catalogue's track credits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import empty_to_null, parse_list_elements
from tonearm.operators.ranking import with_global_rank, top_n
from tonearm.schema import ARTIST_LIST, SUMMARY_MEASURES


def top_artists(
    artist_stats_df: DataFrame, n: int = 10, measure: str = "count"
) -> DataFrame:
    """Return the top `n` rows of the provider's artist table by `count` or `popularity`, without deduplicating."""
    return top_n(
        _select_artist_measure(artist_stats_df, measure), _ranking_order(measure), n
    )


def rank_artists(artist_stats_df: DataFrame, measure: str = "count") -> DataFrame:
    """Rank every row of the provider's artist table, using the same order as `top_artists`."""
    return with_global_rank(
        _select_artist_measure(artist_stats_df, measure), _ranking_order(measure)
    )


def provider_track_counts(artist_stats_df: DataFrame) -> DataFrame:
    """Return the provider's maximum `count` for each non-empty `artist` name."""
    named_df = artist_stats_df.filter(F.col("artists") != "")
    return named_df.groupBy(F.col("artists").alias("artist")).agg(
        F.max("count").alias("count")
    )


def track_artist_credits(raw_df: DataFrame) -> DataFrame:
    """Explode each raw track's artist list into one row per name, with its position in the list."""
    exploded_artists = F.posexplode(parse_list_elements(F.col("artists")))
    return raw_df.select(
        empty_to_null("id").alias("id"), exploded_artists.alias("position", "artist")
    )


def explode_artists(df: DataFrame) -> DataFrame:
    """Explode each row's artist list into one row per distinct `artist`."""
    return df.withColumn(
        "artist", F.explode(F.array_distinct(parse_list_elements(F.col(ARTIST_LIST))))
    ).drop(ARTIST_LIST)


def summarize_artists(prepared_df: DataFrame) -> DataFrame:
    """Compute track count, active years and mean measures per artist. Collaborations count fully for each artist."""
    return (
        explode_artists(prepared_df)
        .groupBy("artist")
        .agg(
            F.count("*").alias("n"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            *(F.avg(name).alias(name) for name in SUMMARY_MEASURES),
        )
    )


def reconcile_artist_counts(raw_df: DataFrame, artist_stats_df: DataFrame) -> DataFrame:
    """Compare the provider's track count per artist with the number of distinct ids credited in the catalogue."""
    provider_df = (
        provider_track_counts(artist_stats_df)
        .withColumnRenamed("count", "supplied")
        .withColumn("listed", F.lit(True))
    )
    catalog_df = (
        track_artist_credits(raw_df)
        .groupBy("artist")
        .agg(F.count_distinct("id").alias("computed"))
    )
    status = (
        F.when(F.col("computed").isNull(), "only_supplied")
        .when(F.col("listed").isNull(), "only_catalog")
        .when(F.col("supplied") == F.col("computed"), "equal")
        .otherwise("differs")
    )
    joined_df = provider_df.join(catalog_df, "artist", "full")
    return joined_df.select(
        "artist",
        "supplied",
        F.zeroifnull("computed").alias("computed"),
        status.alias("status"),
    )


def _select_artist_measure(artist_stats_df: DataFrame, measure: str) -> DataFrame:
    measure_or_null = F.when(~F.isnan(measure), F.col(measure))
    return artist_stats_df.select(
        empty_to_null("artists").alias("artists"), measure_or_null.alias(measure)
    )


def _ranking_order(measure: str) -> list[Column]:
    return [F.desc_nulls_last(measure), F.asc_nulls_last("artists")]
