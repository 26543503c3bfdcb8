"""Evaluation metrics for recommendations: recall, genre agreement and track exposure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import parse_list_elements
from tonearm.operators.joins import lookup_join
from tonearm.operators.profiling import value_counts
from tonearm.operators.ranking import RANK
from tonearm.plans.genres import artist_genre_pairs
from tonearm.plans.recommendations import build_neighbour_index
from tonearm.plans.seeds import SEED_ID, SEED_LABEL, request_counts, requested_seeds
from tonearm.schema import ARTIST_LIST, LABEL
from tonearm.sources.scratch import materialize

TIE_TOLERANCE = 1e-9


def compute_recall(exact_df: DataFrame, retrieved_df: DataFrame) -> DataFrame:
    """Compute recall per seed label. A retrieved track is a hit if it is no farther than the last exact neighbour."""
    targets_df = exact_df.groupBy(SEED_LABEL).agg(
        F.count("*").cast("int").alias("wanted"), F.max("dist").alias("reach")
    )
    counts_df = (
        retrieved_df.join(targets_df, SEED_LABEL)
        .groupBy(SEED_LABEL, "wanted")
        .agg(
            F.count("*").cast("int").alias("returned"),
            F.count_if(F.col("dist") <= F.col("reach") + TIE_TOLERANCE)
            .cast("int")
            .alias("hits"),
        )
    )
    return counts_df.withColumn("recall", F.col("hits") / F.col("wanted"))


def compute_genre_agreement(
    index_df: DataFrame, requests_df: DataFrame, artist_genres_df: DataFrame
) -> DataFrame:
    """Compute, per rank, how often the lead artists of a recommended track and its seed share a genre.

    Genres are not model inputs, so they provide independent validation. The lead artist is the first name in
    a row's own artist list. A row counts as `compared` if it is not the seed and both leads have a genre.
    """
    genre_pairs_df = materialize(artist_genre_pairs(artist_genres_df), "pairs")
    lead_pairs_df = materialize(
        _count_lead_artist_pairs(index_df, requests_df, genre_pairs_df), "couples"
    )
    # Expand only the artist with fewer genres to limit join fan-out when the other has hundreds.
    expanded_df = lookup_join(
        lead_pairs_df, genre_pairs_df.withColumnRenamed("artist", "narrow"), "narrow"
    )
    matched_df = lookup_join(
        expanded_df,
        genre_pairs_df.withColumnRenamed("artist", "broad"),
        ["broad", "genre"],
        "left_semi",
    )
    agreement_df = (
        matched_df.drop("genre")
        .distinct()
        .groupBy(RANK)
        .agg(F.sum("count").alias("agreeing"))
    )
    totals_df = (
        lead_pairs_df.groupBy(RANK)
        .agg(F.sum("count").alias("compared"))
        .join(agreement_df, RANK, "left")
        .fillna(0)
    )
    return totals_df.withColumn("share", F.col("agreeing") / F.col("compared"))


def compute_track_exposure(
    prepared_df: DataFrame, recommendations_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Return each track id's request count, seed label count and best rank, excluding self-recommendations.

    Each recommendation list is weighted by its request count to avoid creating a row per request.
    """
    weighted_df = recommendations_df.join(
        request_counts(requests_df).withColumnRenamed(LABEL, SEED_LABEL), SEED_LABEL
    )
    non_seed_df = weighted_df.filter(F.col("id") != F.col(SEED_ID))
    deduplicated_df = non_seed_df.groupBy(SEED_LABEL, "id", "requests").agg(
        F.min(RANK).alias(RANK)
    )
    exposure_df = deduplicated_df.groupBy("id").agg(
        F.sum("requests").alias("requests"),
        F.count("*").alias("labels"),
        F.min(RANK).alias("best_rank"),
    )
    return (
        prepared_df.select("id")
        .distinct()
        .join(exposure_df, "id", "left")
        .fillna(0, ["requests", "labels"])
    )


def _count_lead_artist_pairs(
    index_df: DataFrame, requests_df: DataFrame, genre_pairs_df: DataFrame
) -> DataFrame:
    """Count recommendations per rank and lead artist pair. `narrow` is the artist with fewer genres."""
    lead_artist = F.coalesce(
        F.get(parse_list_elements(F.col(ARTIST_LIST)), 0), F.lit("")
    )
    seeds_df = requested_seeds(
        index_df.withColumn("seed_lead", lead_artist), requests_df, "seed_lead"
    )
    neighbours_df = build_neighbour_index(
        index_df.withColumn("lead", lead_artist), columns=["id", LABEL, "lead"]
    ).search(seeds_df)
    lead_pairs_df = (
        neighbours_df.filter(F.col("id") != F.col(SEED_ID))
        .groupBy(RANK, "seed_lead", "lead")
        .count()
    )
    for lead_col in ("seed_lead", "lead"):
        genre_counts_df = (
            value_counts(genre_pairs_df, "artist")
            .select("artist", F.struct("n", "artist"))
            .toDF(lead_col, f"{lead_col}_breadth")
        )
        lead_pairs_df = lookup_join(
            materialize(lead_pairs_df, "couples"), genre_counts_df, lead_col
        )
    narrow, broad = (
        func("seed_lead_breadth", "lead_breadth")["artist"]
        for func in (F.least, F.greatest)
    )
    return lead_pairs_df.groupBy(
        RANK, narrow.alias("narrow"), broad.alias("broad")
    ).agg(F.sum("count").alias("count"))
