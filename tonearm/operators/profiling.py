"""Column profiling statistics, each computed in one pass with partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from tonearm.functions.numbers import finite_or_null, quote_identifier
from tonearm.operators.layout import limit_sketch_partitions

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the row count, `n`, for each non-null value of `column`."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n"))
    )


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the number of distinct values, `n`. Null counts as a value."""
    return df.select(column).distinct().agg(F.count("*").alias("n"))


def column_profile(stages: DataFrame) -> DataFrame:
    """Return the data type, row count and non-null count of each column at each stage. NaN counts as null.

    `stages` has one struct column per stage, which is null where the stage has dropped the row.
    """
    profiles = [
        _field_profile_sql(stage.name, field)
        for stage in stages.schema
        for field in stage.dataType
    ]
    return stages.selectExpr(f"array({', '.join(profiles)}) AS profiles").select(
        F.inline("profiles")
    )


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str], var_name: str
) -> DataFrame:
    """Unpivot numeric columns into `var_name` and `value` columns; NaN and infinities become null."""
    finite = df.withColumns({name: finite_or_null(name) for name in columns})
    return finite.unpivot(list(id_cols), list(columns), var_name, "value")


def describe_numeric(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.0005
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, quartiles and max of each column's finite values.

    Only the quartiles are approximate: each is a value of the column whose rank is off by at most
    `relative_error` times the count.
    """
    # One null placeholder per column keeps that column's row in the result when the table is empty.
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(columns))).alias("column_name"),
        F.lit(None).cast("double").alias("value"),
    )
    unpivoted = unpivot_finite_values(
        limit_sketch_partitions(df), columns, [], "column_name"
    ).unionByName(placeholders)
    return unpivoted.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        *_quartile_columns(relative_error),
        F.max("value").alias("max_value"),
    )


def approx_quartiles_by_key(
    df: DataFrame, key: str, columns: Sequence[str], relative_error: float = 0.004
) -> DataFrame:
    """Return the count and approximate quartiles of each column's finite values, per `key` and `feature`."""
    unpivoted = unpivot_finite_values(
        limit_sketch_partitions(df), columns, [key], "feature"
    )
    return unpivoted.groupBy(key, "feature").agg(
        F.count("value").alias("n"), *_quartile_columns(relative_error)
    )


def _field_profile_sql(stage: str, field: StructField) -> str:
    field_ref = f"{quote_identifier(stage)}.{quote_identifier(field.name)}"
    value_expr = (
        f"nanvl({field_ref}, NULL)"
        if isinstance(field.dataType, DoubleType | FloatType)
        else field_ref
    )
    return (
        f"struct({stage!r} AS stage, {field.name!r} AS column_name, {field.dataType.simpleString()!r} AS dtype, "
        f"count({quote_identifier(stage)}) AS n_rows, count({value_expr}) AS non_null)"
    )


def _quartile_columns(relative_error: float) -> list[Column]:
    quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), round(1 / relative_error)
    )
    return [quartiles[i].alias(name) for i, name in enumerate(QUARTILES)]
