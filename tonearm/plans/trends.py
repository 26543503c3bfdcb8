"""Catalogue trends by year and decade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import (
    decade_label,
    decade_start,
    parse_list_elements,
    track_label,
)
from tonearm.operators.layout import limit_sketch_partitions
from tonearm.operators.profiling import (
    distinct_count,
    unpivot_finite_values,
    approx_quartiles_by_key,
    value_counts,
)
from tonearm.schema import (
    ARTIST_LIST,
    AUDIO_MEASURES,
    SUMMARY_MEASURES,
    UNIT_INTERVAL_MEASURES,
)

YEARLY_MEASURES = ("duration_ms", *UNIT_INTERVAL_MEASURES)

# 2^14 buckets give a standard error of 0.8% at no more than 16 KB per sketch.
HLL_LG_CONFIG_K = 14


def tracks_per_year(tracks: DataFrame) -> DataFrame:
    """Count cleaned tracks per release year, in chronological order."""
    return value_counts(tracks, "year").orderBy("year")


def tracks_per_decade(tracks: DataFrame) -> DataFrame:
    """Count cleaned tracks per decade, in chronological order."""
    counts = value_counts(
        tracks.select(decade_start(F.col("year")).alias("start")), "start"
    )
    return counts.orderBy("start").select(
        decade_label(F.col("start")).alias("decade"), "n"
    )


def with_decade(tracks: DataFrame) -> DataFrame:
    """Add a `decade` label to cleaned tracks, dropping rows with a null year."""
    return tracks.filter(F.col("year").isNotNull()).withColumn(
        "decade", decade_label(F.col("year"))
    )


def distinct_years(tracks: DataFrame, year_stats: DataFrame) -> DataFrame:
    """Count distinct years in the catalogue and in the provider's yearly table. Null counts as a value."""
    catalog_count = distinct_count(tracks, "year").select(
        F.lit("tracks").alias("source"), "n"
    )
    return catalog_count.union(
        distinct_count(year_stats, "year").select(F.lit("year_stats"), "n")
    )


def duration_trend(year_stats: DataFrame) -> DataFrame:
    """Return the provider's mean track duration, ordered by year."""
    return year_stats.select("year", "duration_ms").orderBy(F.asc_nulls_last("year"))


def feature_trends(year_stats: DataFrame) -> DataFrame:
    """Unpivot the provider's mean audio measures to long format, ordered by year."""
    return year_stats.unpivot(
        "year", list(UNIT_INTERVAL_MEASURES), "feature", "value"
    ).orderBy(F.asc_nulls_last("year"))


def summarize_years(prepared: DataFrame) -> DataFrame:
    """Compute the track count and mean measures per release year from the catalogue."""
    means = [F.avg(name).alias(name) for name in SUMMARY_MEASURES]
    return prepared.groupBy("year").agg(F.count("*").alias("n"), *means)


def reconcile_year_stats(prepared: DataFrame, year_stats: DataFrame) -> DataFrame:
    """Compare the provider's yearly means with the catalogue's, for every year in either source."""
    unpivoted = unpivot_finite_values(
        year_stats.filter(F.col("year").isNotNull()),
        YEARLY_MEASURES,
        ["year"],
        "measure",
    )
    supplied = unpivoted.groupBy("year", "measure").agg(
        F.avg("value").alias("supplied")
    )
    computed = summarize_years(prepared).unpivot(
        "year", list(YEARLY_MEASURES), "measure", "computed"
    )
    joined = supplied.join(computed, ["year", "measure"], "full")
    return joined.withColumn("difference", F.col("computed") - F.col("supplied"))


def approx_distinct_per_decade(tracks: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct counts of ids, songs and artists per decade.

    `tracks` must be cleaned and include the artist list column. A single pass builds fixed-size
    HyperLogLog sketches, so the shuffle size does not grow with cardinality.
    """
    credits = with_decade(limit_sketch_partitions(tracks)).select(
        "decade",
        "id",
        track_label("artists", "name").alias("song"),
        F.posexplode_outer(parse_list_elements(F.col(ARTIST_LIST))).alias(
            "position", "artist"
        ),
    )
    sketches = {
        f"{name}s": F.hll_sketch_agg(name, HLL_LG_CONFIG_K)
        for name in ("id", "song", "artist")
    }
    # Union each sketch with itself so the estimate depends only on its buckets, not on row order.
    estimates = [
        F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias(name)
        for name, sketch in sketches.items()
    ]
    is_first_credit = F.coalesce("position", F.lit(0)) == 0
    return credits.groupBy("decade").agg(
        F.count_if(is_first_credit).alias("n"), *estimates
    )


def decade_feature_quartiles(tracks: DataFrame) -> DataFrame:
    """Compute approximate quartiles of duration and each audio measure per decade."""
    return approx_quartiles_by_key(
        with_decade(tracks), "decade", [*AUDIO_MEASURES, "duration_ms"]
    )
