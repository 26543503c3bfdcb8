"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import inspect

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.results import results_over
from tonearm import queries


def iter_queries_with_sql():
    for name, query in queries.discover_queries().items():
        if statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize(("query", "statement"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(
    spark, sample_dir, awkward_dir, empty_dir, data_dir, query, statement
):
    results = results_over(spark, query, sample_dir, awkward_dir, empty_dir)
    assert_matches_sql(results[data_dir].result(), data_dir, statement)
