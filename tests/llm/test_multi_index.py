from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.llm.support import read_sample_rows, table
from tests.support.compare import assert_same_rows, collect_rows
from tonearm.llm import multi_index
from tonearm.llm.multi_index import Codebooks, MultiIndex
from tonearm.llm.queries import nearest_embeddings
from tonearm.sources.scratch import materialize

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(
    results: DataFrame, vectors: np.ndarray, k: int = 20
) -> float:
    """Validate the top-k results for query ids 0, 20, ... and return recall@k against exact search."""
    results_by_query, hits = defaultdict(list), 0
    for query_id, *entry in sorted(collect_rows(results)):
        results_by_query[query_id].append(entry)
    assert list(results_by_query) == list(range(0, len(vectors), 20))
    for query_id, entries in results_by_query.items():
        ranks, ids, scores = map(list, zip(*entries, strict=True))
        true_scores = (vectors * vectors[query_id]).sum(1)
        assert (
            ranks == list(range(1, k + 1))
            and query_id not in ids
            and len(set(ids)) == k
        )
        assert scores == pytest.approx(true_scores[ids], rel=1e-12)
        assert entries == sorted(entries, key=lambda entry: (-entry[2], entry[1]))
        true_scores[query_id] = -np.inf
        hits += len(
            set(ids) & set(np.argsort(-true_scores, kind="stable")[:k].tolist())
        )
    return hits / k / len(results_by_query)


def test_query_recall(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    assert (
        validate_and_compute_recall(
            nearest_embeddings(spark, sample_dir),
            np.array([row["embedding"] for row in rows]),
        )
        >= 0.9
    )


def test_clustered_vectors_with_varying_norms_need_few_candidates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 17))[rng.integers(0, 40, 6000)] + 0.3 * rng.normal(
        size=(6000, 17)
    )
    vectors *= rng.uniform(0.5, 2, (6000, 1))
    df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = MultiIndex.build(df, training_rows=2000)
    queries = df.filter("vec_id % 20 = 0")
    num_candidates = index.calibrate(queries, 20)
    assert index.cell_sizes.sum() == 6000 and num_candidates < 1500
    assert (
        validate_and_compute_recall(index.search(queries, 20, num_candidates), vectors)
        >= 0.9
    )


def test_sharding_skewed_cell_preserves_results(spark, without_broadcasts):
    vectors = np.random.default_rng(1).normal(size=(900, 8))
    vectors[::3] = 2 * vectors[1]
    df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = MultiIndex.build(df)
    queries = df.filter("vec_id % 20 = 0")
    assert (
        validate_and_compute_recall(
            index.search(queries, 20, candidates=900, task_rows=30), vectors
        )
        == 1
    )
    assert_same_rows(
        index.search(queries, 20, 200, task_rows=30),
        collect_rows(index.search(queries, 20, 200)),
    )


@pytest.mark.parametrize("count", [400, 1600])
def test_materialized_rows_grow_linearly_when_all_shards_are_probed(
    spark, monkeypatch, count
):
    vectors = np.random.default_rng(3).normal(size=(count, 16))
    materialized_dfs = []
    df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = MultiIndex.build(df)

    def materialize_spy(df, name):
        materialized_dfs.append(materialize(df, name))
        return materialized_dfs[-1]

    monkeypatch.setattr(multi_index, "materialize", materialize_spy)
    assert (
        validate_and_compute_recall(
            index.search(
                df.filter("vec_id % 20 = 0"), 20, candidates=count, task_rows=40
            ),
            vectors,
        )
        == 1
    )
    assert (
        sum(scratch_df.count() for scratch_df in materialized_dfs)
        <= count // 20 + count // 40
    )


def test_cells_within_distance_match_traversal_prefix():
    rng = np.random.default_rng(4)
    codebooks = Codebooks(rng.normal(size=(6, 2)), rng.normal(size=(4, 3)))
    query = rng.normal(size=5)
    traversal = list(codebooks.traverse(query))
    distances = np.add.outer(*codebooks.half_distances(query)).ravel()
    for num_visited, cell in enumerate(traversal, 1):
        assert sorted(codebooks.cells_within(query, distances[cell] + 1e-12)) == sorted(
            traversal[:num_visited]
        )


def test_cells_are_traversed_in_order_of_summed_distance():
    rng = np.random.default_rng(2)
    codebooks = Codebooks(rng.normal(size=(5, 2)), rng.normal(size=(7, 3)))
    query = rng.normal(size=5)
    distances = -np.add.outer(codebooks.front @ query[:2], codebooks.back @ query[2:])
    assert list(codebooks.traverse(query)) == np.argsort(distances.ravel()).tolist()


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [0.0],
        [None],
        [float("nan")],
        [float("inf")],
        [],
        [1.0, 1.0],
    ]
    df = table(
        spark,
        [
            *enumerate(invalid_vectors, 10),
            (None, [5.0]),
            (1, [1.0]),
            (2, [-2.0]),
            (3, [-2.0]),
        ],
        VECTORS_SCHEMA,
    )
    expected = [
        (1, 1, 2, -2.0),
        (1, 2, 3, -2.0),
        (2, 1, 3, 4.0),
        (2, 2, 1, -2.0),
        (3, 1, 2, 4.0),
        (3, 2, 1, -2.0),
    ]
    index = MultiIndex.build(df)
    assert_same_rows(index.search(df, 20), expected)
    assert index.search(df.filter("vec_id >= 10"), 20).count() == 0


def test_search_preserves_duplicate_rows(spark):
    df = table(
        spark, [(1, [1.0, 0.0]), (2, [3.0, 1.0]), (2, [3.0, 1.0])], VECTORS_SCHEMA
    )
    assert_same_rows(
        MultiIndex.build(df).search(df.filter("vec_id = 1"), 5),
        [(1, 1, 2, 3.0), (1, 2, 2, 3.0)],
    )


def test_empty_input(spark):
    df = table(spark, [], VECTORS_SCHEMA)
    assert MultiIndex.build(df).search(df, 20).count() == 0
