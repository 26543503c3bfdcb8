import numpy as np
import pytest

from tests.llm.support import reference_connected_components, table
from tests.support.compare import assert_same_rows
from tonearm.llm.embedding_dedup import find_near_duplicate_vectors, principal_axes

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize(("width", "tile_rows"), [(48, None), (48, 150), (3, 400)])
def test_near_duplicates_match_brute_force(spark, without_broadcasts, width, tile_rows):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(400, width))
    vectors = centroids[
        np.minimum(rng.integers(0, 550, 1500), 399)
    ] + 0.27 * rng.normal(size=(1500, width))
    vectors[rng.random(1500) < 0.2] = vectors[0]
    vectors[::7] *= 40
    labels = rng.choice([0, 0, 0, 1], 1500)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = reference_connected_components(
        range(1500), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in components.items()
    ]
    df = table(
        spark,
        zip(range(1500), vectors.tolist(), labels.tolist(), strict=True),
        VECTORS_SCHEMA,
    )
    assert_same_rows(find_near_duplicate_vectors(df, tile_rows=tile_rows), expected)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    singletons = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (None, [1.0, 0.0], 1),
    ]
    duplicates = [
        (1, [1.0, 0.0], 1),
        (2, [1e200, 1e199], 1),
        (3, [1e-200, 0.0], 1),
        (3, [1e-200, 0.0], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (row[0], 3, 1, row[0] == 1) for row in duplicates
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            table(spark, singletons + duplicates, VECTORS_SCHEMA)
        ),
        expected,
    )


def test_cosine_threshold_is_inclusive(spark):
    df = table(
        spark,
        [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 0), (3, [4.0, -3.000000001], 0)],
        VECTORS_SCHEMA,
    )
    assert_same_rows(
        find_near_duplicate_vectors(df, 0.8),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    )


def test_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)).count() == 0


def test_principal_axes_are_orthonormal_and_sorted_by_variance(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 3)) * [1, 9, 3]
    axes = principal_axes(
        table(spark, zip(vectors.tolist()), "embedding array<double>"), 3
    )
    assert np.allclose(axes.T @ axes, np.eye(3))
    assert np.abs(axes).argmax(0).tolist() == [1, 2, 0]
