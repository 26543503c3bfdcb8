"""Genre rankings and aggregations. Tracks are joined to genres through their artists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.text import empty_to_null, parse_list_elements
from tonearm.operators.joins import lookup_join
from tonearm.operators.profiling import value_counts
from tonearm.operators.ranking import RANK, rank_slice, top_n, top_n_per_group
from tonearm.plans.artists import explode_artists, provider_track_counts, top_artists
from tonearm.schema import ARTIST_LIST, SUMMARY_MEASURES
from tonearm.sources.scratch import materialize


def top_artist_genres(
    artist_stats_df: DataFrame, artist_genres_df: DataFrame, n: int = 10
) -> DataFrame:
    """Return the unparsed genre lists of the top `n` artists."""
    top_artists_df = F.broadcast(top_artists(artist_stats_df, n).select("artists"))
    matched_df = artist_genres_df.join(top_artists_df, "artists", "left_semi")
    return matched_df.select(empty_to_null("genres").alias("genres"), "artists")


def top_genre_lists(
    artist_genres_df: DataFrame, first: int = 0, last: int = 10
) -> DataFrame:
    """Rank unparsed genre lists by frequency and return ranks `first` to `last`, inclusive."""
    counts_df = value_counts(artist_genres_df.filter(F.col("genres") != ""), "genres")
    return rank_slice(counts_df, _frequency_order("genres"), first, last)


def top_genre_lists_after_first(artist_genres_df: DataFrame) -> DataFrame:
    """Return `top_genre_lists` offset by one rank, since the most frequent list is usually empty."""
    return top_genre_lists(artist_genres_df, first=1, last=11)


def artist_genre_pairs(artist_genres_df: DataFrame) -> DataFrame:
    """Explode genre lists into distinct (`artist`, `genre`) pairs, skipping unnamed artists."""
    named_df = artist_genres_df.filter(F.col("artists") != "")
    genre = F.explode(parse_list_elements(F.col("genres")))
    return named_df.select(
        F.col("artists").alias("artist"), genre.alias("genre")
    ).distinct()


def top_single_genres(artist_genres_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` genres by distinct artist count."""
    return top_n(
        value_counts(artist_genre_pairs(artist_genres_df), "genre"),
        _frequency_order("genre"),
        n,
    )


def genres_of_top_artists(
    artist_stats_df: DataFrame, artist_genres_df: DataFrame, n: int = 10
) -> DataFrame:
    """Rank all genres of the top `n` artists by how many of those artists have each genre."""
    genre_pairs_df = artist_genre_pairs(
        top_artist_genres(artist_stats_df, artist_genres_df, n)
    )
    rank = F.row_number().over(Window.orderBy(*_frequency_order("genre"))) - 1
    return value_counts(genre_pairs_df, "genre").select(rank.alias(RANK), "genre", "n")


def top_artists_per_genre(
    artist_stats_df: DataFrame,
    artist_genres_df: DataFrame,
    n_genres: int = 10,
    n: int = 10,
) -> DataFrame:
    """Return the top `n` artists by track count in each of the `n_genres` most common genres."""
    top_genres_df = top_single_genres(artist_genres_df, n_genres).select(
        F.col(RANK).alias("genre_rank"), "genre"
    )
    artists_df = artist_genre_pairs(artist_genres_df).join(
        F.broadcast(top_genres_df), "genre"
    )
    counts_df = artists_df.join(
        provider_track_counts(artist_stats_df).filter(F.col("count").isNotNull()),
        "artist",
    )
    ranked_df = top_n_per_group(counts_df, ["genre"], [F.desc("count"), "artist"], n)
    return ranked_df.select("genre_rank", "genre", RANK, "artist", "count")


def summarize_genres(prepared_df: DataFrame, artist_genres_df: DataFrame) -> DataFrame:
    """Compute track count and mean measures per genre. `prepared_df` must include the artist list column."""
    totals_df = _aggregate_by_genre(
        _aggregate_by_artist_list(prepared_df, [], SUMMARY_MEASURES),
        artist_genres_df,
        [],
    )
    return totals_df.withColumns(
        {name: F.col(name) / F.col("n") for name in SUMMARY_MEASURES}
    )


def top_genres_by(
    tracks_df: DataFrame, artist_genres_df: DataFrame, key: str, n: int
) -> DataFrame:
    """Return the top `n` genres by track count for each value of `key`, with their share of that group's tracks."""
    subtotals_df = _aggregate_by_artist_list(tracks_df, [key], [])
    ranked_df = top_n_per_group(
        _aggregate_by_genre(subtotals_df, artist_genres_df, [key]),
        [key],
        _frequency_order("genre"),
        n,
    )
    totals_df = subtotals_df.groupBy(key).agg(F.sum("n").alias("tracks"))
    return ranked_df.join(totals_df, key).select(
        key, RANK, "genre", "n", (F.col("n") / F.col("tracks")).alias("share")
    )


def _aggregate_by_artist_list(
    tracks_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pre-aggregate by artist list before exploding it, since tracks with the same list have the same genres."""
    sum_exprs = [F.sum(F.col(name).cast("double")).alias(name) for name in measures]
    return materialize(
        tracks_df.groupBy(ARTIST_LIST, *keys).agg(F.count("*").alias("n"), *sum_exprs),
        "lineups",
    )


def _aggregate_by_genre(
    subtotals_df: DataFrame, artist_genres_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum artist list subtotals by genre, counting each list once even if several of its artists share the genre."""
    sum_cols = [
        name for name in subtotals_df.columns if name not in (ARTIST_LIST, *keys)
    ]
    exploded_df = explode_artists(
        subtotals_df.withColumn("lineup", F.unhex(F.sha2(ARTIST_LIST, 224)))
    )
    joined_df = lookup_join(
        exploded_df, artist_genre_pairs(artist_genres_df), "artist"
    ).drop("artist")
    deduplicated_df = joined_df.dropDuplicates(["lineup", *keys, "genre"])
    return deduplicated_df.groupBy(*keys, "genre").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def _frequency_order(col_name: str) -> list[Column]:
    return [F.desc("n"), F.asc(col_name)]
