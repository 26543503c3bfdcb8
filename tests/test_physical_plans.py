"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from tests.support.compare import get_physical_plan
from tonearm.functions.numbers import NUMBER_PATTERN
from tonearm.jobs.index import load_index
from tonearm.plans.recommendations import recommend, recommend_requested
from tonearm.queries import artists, catalog, genres, metadata, trends
from tonearm.queries.inputs import save_scratch_index
from tonearm.schema import FEATURES
from tonearm.sources.parquet import read_table


@pytest.fixture(scope="module")
def saved_index(spark, awkward_dir):
    return load_index(spark, save_scratch_index(spark, awkward_dir)).tracks()


def test_tracks_per_decade_uses_column_pruning_and_partial_aggregation(
    spark, awkward_dir
):
    plan = get_physical_plan(trends.tracks_per_decade(spark, awkward_dir))
    assert "ReadSchema: struct<year:string>" in plan
    assert "partial_count" in plan


def test_prepare_tracks_parses_each_number_once_without_shuffle_or_python_udfs(
    spark, awkward_dir
):
    plan = get_physical_plan(catalog.prepare_tracks(spark, awkward_dir))
    assert plan.count(NUMBER_PATTERN) == len(FEATURES)
    assert plan.count("concat_ws") == 1
    assert not re.search("Exchange|Python", plan)


def test_top_artists_avoids_global_sort(spark, awkward_dir):
    plan = get_physical_plan(artists.top_artists(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_documents_are_parsed_once_and_partially_deduplicated_before_shuffle(
    spark, awkward_dir
):
    plan = get_physical_plan(metadata.metadata_refetch_list(spark, awkward_dir))
    assert plan.count("from_json") == 1
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_large_tables_are_salted_instead_of_broadcast(
    spark, awkward_dir, without_broadcasts
):
    for query in (metadata.catalog_with_covers, genres.genre_summary_from_tracks):
        plan = get_physical_plan(query(spark, awkward_dir))
        assert "_salt" in plan
        assert "Broadcast" not in plan


def test_single_recommendation_prunes_to_one_cluster_without_python_udfs(saved_index):
    plan = get_physical_plan(recommend(saved_index, "Ana - Hit"))
    assert re.search(r"PartitionFilters: \[[^\]]*cluster_pca#\d+ = \d+", plan)
    assert not re.search("Python|hashpartitioning", plan)


def test_batch_recommendations_use_cogroup_instead_of_pairwise_join(
    spark, awkward_dir, saved_index
):
    plan = get_physical_plan(
        recommend_requested(
            saved_index, read_table(spark, awkward_dir, "song_requests")
        )
    )
    assert "FlatMapCoGroupsInArrow" in plan
    assert not re.search("Cartesian|NestedLoop|SortMergeJoin", plan)
