"""Resolve song labels to seed tracks for recommendations.

Labels are matched exactly. When several tracks share a label, the first by `TRACK_ORDER` is the seed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import normalize_join_key
from tonearm.functions.vectors import euclidean_distance
from tonearm.operators.joins import (
    MAY_MATCH,
    prefilter_for_join,
    lookup_join,
    with_bloom_filter,
)
from tonearm.operators.layout import can_broadcast
from tonearm.operators.neighbours import VECTOR
from tonearm.operators.pca import score_names
from tonearm.operators.ranking import limit_per_group
from tonearm.plans.metadata import with_metadata
from tonearm.schema import CLUSTER, LABEL, TRACK_ORDER
from tonearm.sources.scratch import materialize

SEED_LABEL = "seed_label"
SEED_ID = "seed_id"


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct pairs of request id and label."""
    return requests.select("request_id", LABEL).distinct()


def requested_labels(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null labels in `requests`."""
    return requests.select(LABEL).dropna().distinct()


def request_counts(requests: DataFrame) -> DataFrame:
    """Count distinct `requests` per label."""
    return (
        deduplicate_requests(requests)
        .groupBy(LABEL)
        .agg(F.count("*").alias("requests"))
    )


def build_label_lookup(prepared: DataFrame) -> DataFrame:
    """Map each catalogue label to its `seed_id` and its number of matching tracks (`matches`)."""
    return prepared.groupBy(LABEL).agg(
        F.min("id").alias(SEED_ID), F.count("*").alias("matches")
    )


def resolve_requests(prepared: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each distinct request to its seed. Unmatched requests get a null seed and 0 matches."""
    resolved = lookup_join(
        deduplicate_requests(requests), build_label_lookup(prepared), LABEL, "left"
    )
    return resolved.select(
        "request_id", LABEL, SEED_ID, F.zeroifnull("matches").alias("matches")
    )


def most_requested_label(prepared: DataFrame, requests: DataFrame) -> str | None:
    """Return the most requested label that has a seed, or None if no requested label has one."""
    resolvable = lookup_join(prepared.select(LABEL), request_counts(requests), LABEL)
    top_row = resolvable.orderBy(F.desc("requests"), LABEL).first()
    return top_row[LABEL] if top_row else None


def suggest_labels(prepared: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each unmatched label with its number of `requests` and a suggested correction.

    The `suggestion` is the first catalogue label in sort order that differs only in case, accents,
    Unicode form or whitespace, or null if there is none.
    """
    labels = materialize(prepared.select(LABEL).distinct(), "labels")
    unmatched = request_counts(requests.dropna(subset=[LABEL])).join(
        labels, LABEL, "left_anti"
    )
    join_key = normalize_join_key(LABEL).alias("spelling")
    suggestions = labels.groupBy(join_key).agg(F.min(LABEL).alias("suggestion"))
    return (
        unmatched.select("*", join_key)
        .join(suggestions, "spelling", "left")
        .drop("spelling")
    )


def build_track_cards(
    prepared: DataFrame, requests: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return the title and cover URL of the seed track for each requested label."""
    seeds = (
        build_label_lookup(prepared)
        .join(requested_labels(requests), LABEL)
        .select(LABEL, F.col(SEED_ID).alias("id"))
    )
    return with_metadata(materialize(seeds, "seeds"), metadata).drop("has_document")


def hourly_coverage(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Count total, resolved and unresolved requests per hour. Both inputs must be deduplicated."""
    hour_cols = [
        F.to_date("requested_at").alias("day"),
        F.hour("requested_at").alias("hour"),
    ]
    # Pre-aggregate to avoid join skew: a popular song contributes only one row per hour.
    counts = requests.groupBy(*hour_cols, LABEL).agg(F.count("*").alias("n"))
    requested = counts.select(
        "day", "hour", F.col("n").alias("requests"), F.lit(0).alias("resolved")
    )
    resolved = counts.join(labels, LABEL).select("day", "hour", F.lit(0), "n")
    sums = [F.sum(name).alias(name) for name in ("requests", "resolved")]
    totals = requested.union(resolved).groupBy("day", "hour").agg(*sums)
    return totals.withColumn("unresolved", F.col("requests") - F.col("resolved"))


def as_seeds(tracks: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert scored tracks to the seed schema used by searches, keeping the cluster column if present."""
    cluster_cols = [CLUSTER] if CLUSTER in tracks.columns else []
    score_vector = F.array(*score_names(tracks)).alias(VECTOR)
    return tracks.select(
        F.col(LABEL).alias(SEED_LABEL),
        F.col("id").alias(SEED_ID),
        *cluster_cols,
        score_vector,
        *extra_cols
    )


def requested_seeds(
    scored: DataFrame, requests: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one seed per requested label with a match. `extra_cols` are kept and act as final tie-breakers."""
    labels = requested_labels(requests)
    tracks = (
        scored if can_broadcast(labels) else prefilter_for_join(scored, requests, LABEL)
    )
    matches = lookup_join(tracks, labels, LABEL, "left_semi")
    return as_seeds(
        limit_per_group(matches, [LABEL], [*TRACK_ORDER, *extra_cols]), *extra_cols
    )


def track_seeds(scored: DataFrame) -> DataFrame:
    """Return one seed per track id. A Bloom filter limits the full-row shuffle to possible duplicates."""
    id_hash = F.xxhash64("id")
    duplicate_hashes = (
        scored.groupBy(id_hash.alias("hash"))
        .count()
        .filter(F.col("count") > 1)
        .select("hash")
    )
    flagged = with_bloom_filter(scored, id_hash, duplicate_hashes)
    deduplicated = limit_per_group(flagged.filter(MAY_MATCH), ["id"], TRACK_ORDER)
    return as_seeds(deduplicated.unionByName(flagged.filter(~F.col(MAY_MATCH)))).drop(
        SEED_LABEL
    )


def find_ambiguous_labels(scored: DataFrame) -> DataFrame:
    """Return labels shared by multiple track ids, with the maximum distance from their tracks to the seed."""
    counts = scored.groupBy(LABEL).agg(
        F.count_distinct("id").alias("n_ids"), F.count("*").alias("n_rows")
    )
    ambiguous = materialize(counts.filter(F.col("n_ids") > 1), "labels")
    seeds = requested_seeds(scored, ambiguous).select(
        F.col(SEED_LABEL).alias(LABEL), SEED_ID, VECTOR
    )
    score_cols = score_names(scored)
    tracks = lookup_join(
        scored.select(LABEL, F.array(*score_cols).alias("scores")), seeds, LABEL
    )
    max_distance = F.max(euclidean_distance("scores", VECTOR, len(score_cols)))
    return ambiguous.join(
        tracks.groupBy(LABEL, SEED_ID).agg(max_distance.alias("max_dist")), LABEL
    )
