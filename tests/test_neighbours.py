"""Compare the nearest-neighbour join with brute force, using small cells to exercise every code path."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.brute_force import euclidean_distances
from tests.support.compare import assert_same_rows, collect_rows
from tonearm.operators.neighbours import (
    AnyCandidate,
    NeighbourIndex,
    NotBarred,
    OtherKinds,
    cells,
    index,
    parts,
)
from tonearm.operators.neighbours.scan import (
    NO_ROW,
    CellScan,
    SearchTolerance,
    CandidateFilter,
)
from tonearm.sources.literals import create_local_dataframe
from tonearm.sources.scratch import materialize

K = 5
CELL_ROWS = 40
SEED_SCHEMA = (
    "seed int, seed_name string, seed_kind string, part int, vector array<double>"
)


def generate_vector_rows(count, dimensions=3, seed=0):
    """Generate (name, kind, part, vector) rows. A third share one vector and a third are rounded to integers."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, dimensions))
    vectors[: count // 3] = 0.25
    vectors[-count // 3 :] = vectors[-count // 3 :].round()
    names, kinds = rng.integers(1 + count // 2, size=(2, count)) * (
        rng.random((2, count)) > 1 / 3
    )
    group_ids = rng.choice(4, size=count, p=[0.8, 0.15, 0.048, 0.002])
    return [
        (f"n{name}", f"k{kind}", int(group_id), vector.tolist())
        for name, kind, group_id, vector in zip(names, kinds, group_ids, vectors)
    ]


def search(spark, candidates, seeds, **options):
    candidates_df = create_local_dataframe(
        spark, candidates, "name string, kind string, part int, vector array<double>"
    )
    neighbour_index = NeighbourIndex(
        candidates_df,
        ["name", "kind"],
        len(seeds[0][-1]),
        K,
        cell_rows=CELL_ROWS,
        **options,
    )
    seeds_df = create_local_dataframe(
        spark, [(seed_id, *seed) for seed_id, seed in enumerate(seeds)], SEED_SCHEMA
    )
    return neighbour_index.search(seeds_df).select(
        "seed", "rank", "name", "kind", "dist"
    )


def brute_force_neighbours(
    candidates,
    seeds,
    is_allowed=lambda seed_id, seed, candidate: True,
    deduplicate_by_kind=False,
):
    vectors = np.array([candidate[-1] for candidate in candidates])
    for seed_id, seed in enumerate(seeds):
        pairs = zip(
            euclidean_distances(vectors, np.array(seed[-1])).tolist(),
            candidates,
            strict=True,
        )
        ranked = sorted(
            (dist, *candidate[:2])
            for dist, candidate in pairs
            if is_allowed(seed_id, seed, candidate)
        )
        if deduplicate_by_kind:
            ranked = sorted({row[2]: row for row in reversed(ranked)}.values())
        yield from (
            (seed_id, rank, name, kind, dist)
            for rank, (dist, name, kind) in enumerate(ranked[:K])
        )


@pytest.mark.parametrize("dimensions", [1, 3, 16])
def test_ungrouped_search_matches_brute_force(spark, dimensions):
    candidates = generate_vector_rows(1200, dimensions)
    seeds = generate_vector_rows(400, dimensions, seed=1)
    assert_same_rows(
        search(spark, candidates, seeds), brute_force_neighbours(candidates, seeds)
    )


@pytest.mark.parametrize("count", [300, 1200])
def test_materialized_rows_grow_linearly_when_no_cell_can_be_pruned(
    spark, monkeypatch, count
):
    materialized_dfs = []

    def materialize_spy(df, name):
        materialized_dfs.append(materialize(df, name))
        return materialized_dfs[-1]

    monkeypatch.setattr(index, "materialize", materialize_spy)
    vectors = np.random.default_rng(0).normal(size=(count, 64)).tolist()
    rows = [(f"n{i}", "k", 0, vector) for i, vector in enumerate(vectors)]
    assert_same_rows(search(spark, rows, rows), brute_force_neighbours(rows, rows))
    assert sum(df.count() for df in materialized_dfs) <= 4 * count


def test_within_groups(spark):
    candidates = generate_vector_rows(1200)
    seeds = [*generate_vector_rows(600, seed=1), ("alone", "k", 9, [0.0] * 3)]
    expected = brute_force_neighbours(
        candidates, seeds, lambda _, seed, candidate: seed[2] == candidate[2]
    )
    assert_same_rows(search(spark, candidates, seeds, within="part"), expected)


def test_within_groups_when_all_size_limits_are_exceeded(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(cells, "LEVELS_PER_STEP", 2)
    monkeypatch.setattr(index, "MAX_CUT_GROUPS", 1)
    monkeypatch.setattr(parts, "MAX_BROADCAST_KEYS", 0)
    test_within_groups(spark)


def test_other_kinds_rule_filters_and_deduplicates_candidates(spark):
    candidates = generate_vector_rows(1200)
    seeds = candidates[::3]
    rule = OtherKinds(
        kind="kind", identity="name", seed_kind="seed_kind", seed_identity="seed_name"
    )
    expected = brute_force_neighbours(
        candidates,
        seeds,
        lambda _, seed, candidate: seed[0] != candidate[0] and seed[1] != candidate[1],
        True,
    )
    assert_same_rows(search(spark, candidates, seeds, rule=rule), expected)


def test_not_barred_rule_applies_per_seed_exclusions(spark, without_broadcasts):
    candidates = generate_vector_rows(1200)
    seeds = generate_vector_rows(90, seed=1)
    rng = np.random.default_rng(2)
    exclusion_rates = rng.choice([0, 0.1, 0.9, 0.995, 1], size=len(seeds))
    exclusions = {
        (seed_id, f"k{kind}")
        for seed_id, rate in enumerate(exclusion_rates)
        for kind in range(601)
        if rng.random() < rate
    }
    rule = NotBarred(
        create_local_dataframe(spark, exclusions, "seed int, kind string"),
        seed_key="seed",
        column="kind",
    )
    expected = brute_force_neighbours(
        candidates,
        seeds,
        lambda seed_id, _, candidate: (seed_id, candidate[1]) not in exclusions,
    )
    assert_same_rows(search(spark, candidates, seeds, rule=rule), expected)


def test_task_size_is_bounded_under_data_skew(spark):
    def check_input_sizes(visits, candidates):
        if max(visits.num_rows, candidates.num_rows) > 3 * CELL_ROWS:
            raise AssertionError(
                f"{visits.num_rows} visits and {candidates.num_rows} candidates in one task"
            )

    class InputSizeCheck(AnyCandidate):
        def screen_maker(self):
            return check_input_sizes

    assert (
        search(
            spark,
            generate_vector_rows(3000),
            generate_vector_rows(3000),
            rule=InputSizeCheck(),
        ).count()
        == 3000 * K
    )


def test_large_k_search_is_split_across_more_tasks(spark):
    k, seed_count = 250, 12_000

    def check_output_size(visits, candidates):
        if visits.num_rows * k > 1_200_000:
            raise AssertionError(f"{visits.num_rows * k} finds in one task")

    class OutputSizeCheck(AnyCandidate):
        def screen_maker(self):
            return check_output_size

    points_df = spark.range(seed_count).selectExpr("id", "array(double(id)) AS vector")
    neighbour_index = NeighbourIndex(
        points_df.filter("id < 300"), ["id"], 1, k, rule=OutputSizeCheck()
    )
    assert (
        neighbour_index.search(points_df.withColumnRenamed("id", "seed")).count()
        == seed_count * k
    )


def test_ties_within_tolerance_are_broken_by_name(spark):
    unit_circle_rows = [(f"n{i:03}", [np.cos(i), np.sin(i)]) for i in range(300)]
    neighbour_index = NeighbourIndex(
        create_local_dataframe(
            spark, unit_circle_rows, "name string, vector array<double>"
        ),
        ["name"],
        2,
        K,
        cell_rows=20,
    )
    result_df = neighbour_index.search(
        create_local_dataframe(
            spark, [(0, [0.0, 0.0])], "seed int, vector array<double>"
        ),
        tie_tolerance=1e-12,
    )
    assert sorted(collect_rows(result_df.select("rank", "name"))) == [
        (rank, f"n{rank:03}") for rank in range(K)
    ]


def test_approximate_search_returns_k_neighbours_within_error_bound(spark):
    vectors = np.random.default_rng(0).normal(size=(4000, 6))
    points_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), "id int, vector array<double>"
    )
    result_df = NeighbourIndex(points_df, ["id"], 6, K, cell_rows=1500).search(
        points_df.toDF("seed", "vector"), slack=0.5
    )
    dists = np.array([row.dist for row in sorted(result_df.collect())]).reshape(
        len(vectors), K
    )
    exact_dists = np.array(
        [np.sort(euclidean_distances(vectors, vector))[:K] for vector in vectors]
    )
    assert (dists <= 1.5 * exact_dists).all() and (
        dists <= exact_dists[:, -1:] + 1e-9
    ).mean() > 0.95


def test_returns_empty_result_without_candidates(spark):
    assert search(spark, [], generate_vector_rows(5)).isEmpty()


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 3000),
    st.integers(1, 7),
    st.integers(1, 12),
    st.sampled_from([0.0, 0.5, np.inf]),
    st.booleans(),
)
def test_cell_scan_matches_brute_force(count, dimensions, k, radius, screened):
    points = (
        np.array(
            [row[-1] for row in generate_vector_rows(count, dimensions, seed=count)]
        )
        + 1e4
    )
    seeds = (
        np.array([row[-1] for row in generate_vector_rows(60, dimensions, seed=k)])
        + 1e4
    )
    candidate_filter = (
        CandidateFilter(lambda seed, row: (seed + row) % 3 > 0) if screened else None
    )
    row_indices, dists = CellScan(
        points, k, SearchTolerance(), candidate_filter
    ).search(seeds, np.full(len(seeds), radius))
    for seed_id, seed in enumerate(seeds):
        exact_dists = euclidean_distances(points, seed)
        expected_indices = [
            row
            for row in np.argsort(exact_dists, kind="stable")
            if exact_dists[row] <= radius and (not screened or (seed_id + row) % 3)
        ]
        assert row_indices[seed_id].tolist() == (expected_indices + [NO_ROW] * k)[:k]
        assert (
            dists[seed_id, : len(expected_indices)].tolist()
            == exact_dists[expected_indices[:k]].tolist()
        )
