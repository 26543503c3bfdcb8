"""Tests for ranking, the salted join and column profiling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, duck, collect_rows
from tests.support.datasets import INF, NAN
from tonearm.operators.joins import lookup_join
from tonearm.operators.profiling import describe_numeric, distinct_count, value_counts
from tonearm.operators.ranking import (
    latest_per_key,
    with_global_rank,
    rank_slice,
    top_n_per_group,
)
from tonearm.plans.trends import approx_distinct_per_decade
from tonearm.queries import catalog, trends
from tonearm.queries.sql_views import CLEANED_CTE, DECADE
from tonearm.sources.literals import empty_table, create_local_dataframe


@pytest.fixture
def uncoalesced(configure):
    """Disable AQE coalescing so small shuffle partitions stay separate, as large ones would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def skewed(spark):
    """Return 12,000 rows in 12 partitions; a third have key 0 and a third have a null key."""
    return spark.range(0, 12_000, 1, 12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def test_rank_slice_bounds_are_inclusive(spark):
    assert collect_rows(rank_slice(spark.range(20), [F.desc("id")], 1, 3)) == [
        (1, 18),
        (2, 17),
        (3, 16),
    ]


def test_top_n_per_group(spark):
    df = create_local_dataframe(
        spark, [("a", 2), ("a", 1), ("a", 1), (None, 5)], "key string, value int"
    )
    assert_same_rows(
        top_n_per_group(df, ["key"], ["value"], 2),
        [("a", 1, 0), ("a", 1, 1), (None, 5, 0)],
    )


def test_latest_per_key_treats_null_version_as_oldest(spark):
    df = create_local_dataframe(
        spark,
        [("a", None, 9), ("a", 1, 1), ("a", 1, 2), ("b", None, None)],
        "key string, major int, minor int",
    )
    assert_same_rows(
        latest_per_key(df, "key", ["major", "minor"]), [("a", 1, 2), ("b", None, None)]
    )


def test_global_rank_splits_ties_across_partitions(spark, uncoalesced):
    ranked = with_global_rank(skewed(spark), [F.asc_nulls_last("key")])
    assert_same_rows(
        ranked, enumerate([0] * 4000 + list(range(1, 12_000, 3)) + [None] * 4000)
    )
    rows_per_task = (
        spark.read.parquet(*ranked.inputFiles()).groupBy("_metadata.file_name").count()
    )
    assert max(row["count"] for row in rows_per_task.collect()) < 2500


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, without_broadcasts, how):
    lookup_df = create_local_dataframe(
        spark,
        [(key, str(key)) for key in [None, 0, 0, *range(1, 9000, 2)]],
        "key int, text string",
    )
    assert_same_rows(
        lookup_join(skewed(spark), lookup_df, "key", how),
        collect_rows(skewed(spark).join(lookup_df, "key", how)),
    )


def test_salting_spreads_hot_keys(spark, without_broadcasts, uncoalesced):
    joined = lookup_join(
        skewed(spark),
        spark.range(9000).selectExpr("id AS key", "id AS value"),
        "key",
        "left",
    )
    assert (
        max(
            Counter(
                row[0]
                for row in collect_rows(joined.select(F.spark_partition_id(), "value"))
            ).values()
        )
        < 3500
    )


def test_lookup_join_handles_empty_input(spark, without_broadcasts):
    assert lookup_join(empty_table(spark, "key bigint"), skewed(spark), "key").isEmpty()


def test_null_is_included_in_distinct_count_but_not_value_counts(spark):
    years = create_local_dataframe(spark, zip([1990, 1990, 1991, None]), "year int")
    assert collect_rows(distinct_count(years, "year")) == [(3,)]
    assert_same_rows(value_counts(years, "year"), [(1990, 2), (1991, 1)])


def test_describe_numeric_ignores_non_finite_values(spark):
    df = create_local_dataframe(
        spark,
        zip([1.0, 2.0, 3.0, 4.0, NAN, INF, None], [7, *[None] * 6], strict=True),
        "a double, b bigint",
    )
    expected = [
        ("a", 4, 2.5, np.sqrt(5 / 3), 1.0, 1.0, 2.0, 3.0, 4.0),
        ("b", 1, 7.0, None, *[7.0] * 5),
    ]
    assert_same_rows(describe_numeric(df, ["a", "b"]), expected)
    assert_same_rows(
        describe_numeric(df.filter("false"), ["a"]), [("a", 0, *[None] * 7)]
    )


def read_finite_values(data_dir, column, condition="true"):
    statement = f"WITH {CLEANED_CTE} SELECT {column} FROM cleaned WHERE isfinite({column}) AND {condition}"
    return np.array(duck(data_dir).sql(statement).fetchall(), dtype=float).ravel()


def assert_quartiles(values, quartiles, rank_error):
    for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
        assert quartile in values
        assert (values < quartile).sum() <= (probability + rank_error) * len(values) + 1
        assert (values <= quartile).sum() >= (probability - rank_error) * len(
            values
        ) - 1


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_track_summary(spark, data_dir):
    summary = collect_rows(catalog.describe_numeric(spark, data_dir))
    assert len(summary) == 15
    for column, n, mean, stddev, min_value, *quartiles, max_value in summary:
        values = read_finite_values(data_dir, column)
        assert (n, min_value, max_value) == (len(values), values.min(), values.max())
        assert (mean, stddev) == pytest.approx((values.mean(), values.std(ddof=1)))
        assert_quartiles(values, quartiles, rank_error=0.001)


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_quartiles_per_decade(spark, data_dir):
    summary = collect_rows(trends.decade_feature_quartiles(spark, data_dir))
    assert len(summary) == 10 * len(
        duck(data_dir).sql(trends.TRACKS_PER_DECADE_SQL).fetchall()
    )
    for decade, column, n, *quartiles in summary:
        values = read_finite_values(data_dir, column, f"{DECADE} = '{decade}'")
        assert n == len(values)
        assert_quartiles(values, quartiles, rank_error=0.01)


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_approx_distinct_per_decade(spark, data_dir):
    exact = duck(data_dir).sql(f"""
        WITH {CLEANED_CTE}
        SELECT {DECADE}, count(*), count(DISTINCT id), count(DISTINCT artists || ' - ' || name),
               list_unique(flatten(list(credits)))
        FROM cleaned WHERE year IS NOT NULL GROUP BY ALL""")
    approx = collect_rows(trends.approx_distinct_per_decade(spark, data_dir))
    for approx_row, exact_row in zip(
        sorted(approx), sorted(exact.fetchall()), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_approx_distinct_ignores_duplicates_and_row_order(spark):
    def estimate(df):
        columns = [
            "string(id) AS id",
            "1999 AS year",
            "'' AS artists",
            "string(id) AS name",
            "'[]' AS artist_list",
        ]
        return collect_rows(
            approx_distinct_per_decade(df.selectExpr(*columns)).drop("decade", "n")
        )

    ids = spark.range(0, 50_000, 1, 1)
    assert (
        estimate(ids)
        == estimate(spark.range(49_999, -1, -1, 1))
        == estimate(ids.union(ids).repartition(7))
    )
    assert estimate(ids)[0] == pytest.approx((50_000, 50_000, 0), rel=0.03)


def test_trends_are_sorted_chronologically(spark, awkward_dir):
    expected = duck(awkward_dir).sql(trends.TRACKS_PER_DECADE_SQL).fetchall()
    assert collect_rows(trends.tracks_per_decade(spark, awkward_dir)) == expected
    for query in (trends.tracks_per_year, trends.duration_trend, trends.feature_trends):
        years = [row[0] for row in collect_rows(query(spark, awkward_dir))]
        assert years == sorted(years, key=lambda year: INF if year is None else year)
