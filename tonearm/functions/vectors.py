"""Arithmetic on points whose coordinates are columns or an array."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonearm.functions.numbers import quote_identifier


def weighted_sum(names: Sequence[str], weights: Sequence[float]) -> Column:
    """The dot product of numeric columns with fixed weights, as a double."""
    terms = (
        f"{quote_identifier(name)} * {float(weight)!r}D"
        for name, weight in zip(names, weights, strict=True)
    )
    return F.expr(" + ".join(terms))


def euclidean_distance(left: str, right: str, dimensions: int) -> Column:
    """The distance between two array columns, unrolled so that it stays in generated code."""
    gaps = (
        f"({quote_identifier(left)}[{axis}] - {quote_identifier(right)}[{axis}])"
        for axis in range(dimensions)
    )
    return F.sqrt(F.expr(" + ".join(f"{gap} * {gap}" for gap in gaps)))


def mean_vector(name: str, dimensions: int) -> Column:
    """An aggregate: the mean of an array column, position by position."""
    return F.expr(
        f"array({', '.join(f'avg({quote_identifier(name)}[{axis}])' for axis in range(dimensions))})"
    )


def is_complete_vector(vector: Column, dimensions: int) -> Column:
    """True for an array of exactly `dimensions` values, none of them null, NaN or infinite."""
    has_all_values = (F.array_size(vector) == dimensions) & (
        F.array_size(F.array_compact(vector)) == dimensions
    )
    return (
        has_all_values
        & (F.array_min(vector) > float("-inf"))
        & (F.array_max(vector) < float("inf"))
    )
