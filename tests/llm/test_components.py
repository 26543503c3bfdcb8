from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import reference_connected_components, table
from tests.support.compare import collect_rows
from tonearm.llm.components import LINKS_SCHEMA, UnionFind, connected_components


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40))
def test_union_find_root_is_smallest_node_in_component(edges):
    union_find = UnionFind(31)
    for batch in np.array_split(np.array(edges, np.int64).reshape(-1, 2), 3):
        union_find.link(*batch.T)
    assert dict(enumerate(union_find.roots.tolist())) == reference_connected_components(
        range(31), edges
    )


def test_merges_components_across_tasks(spark):
    chain = Random(1).sample(range(-500, 500), 120)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2000, leaf) for leaf in range(1000, 1060)),
        (7000, 7000),
    ]
    Random(2).shuffle(edges)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_rows(
        connected_components(
            table(spark, edges + edges[:9], LINKS_SCHEMA), links_per_task=50
        )
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
