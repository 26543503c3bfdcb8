"""Parse track CSV files stored as a table of lines: `line_id`, `file_name` and `csv_line`.

Each line is joined to its file's header schema, so files of any column order and size are parsed
in a single parallel pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.csv_fields import split_fields, type_name, infer_type_width
from tonearm.operators.joins import lookup_join
from tonearm.operators.layout import prevent_filter_pushdown
from tonearm.operators.ranking import limit_per_group
from tonearm.plans.cleaning import is_complete
from tonearm.schema import ACCEPTED, QUARANTINED, SKIPPED, STATUS, TRACK_COLUMNS
from tonearm.sources.scratch import materialize


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return each line with its `status` and, if accepted, its 19 track columns as strings.

    Headers, repeated headers and blank lines are skipped. Lines with malformed quoting, or a field
    count that differs from the header's, are quarantined. Only quarantined lines keep their `csv_line`.
    """
    ordered_fields = F.transform(
        "slots", lambda index: F.when((field := F.get("fields", index)) != "", field)
    )
    parsed = _classify_lines(lines, _parse_file_headers(lines)).withColumn(
        "fields", ordered_fields
    )
    field_exprs = [
        f"fields[{position}] AS {name}" for position, name in enumerate(TRACK_COLUMNS)
    ]
    malformed_line_expr = f"if({STATUS} = '{QUARANTINED}', csv_line, NULL) AS csv_line"
    return parsed.selectExpr(
        "line_id", "file_name", *field_exprs, malformed_line_expr, STATUS
    )


def build_load_report(cleaned_lines: DataFrame) -> DataFrame:
    """Count each file's lines by load outcome. Expects the cleaned output of `parse_lines`."""
    return cleaned_lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(_has_status(SKIPPED)).alias("skipped"),
        F.count_if(_has_status(QUARANTINED)).alias("malformed"),
        F.count_if(_has_status(ACCEPTED)).alias("loaded"),
        F.count_if(is_complete()).alias("complete"),
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all accepted values for each column of each file."""
    file_schemas = _parse_file_headers(lines)
    values = _classify_lines(lines, file_schemas).select(
        "file_name", F.posexplode("fields").alias("position", "value")
    )
    column_stats = (
        values.filter(F.col("value") != "")
        .groupBy("file_name", "position")
        .agg(
            F.max(infer_type_width(F.col("value"))).alias("width"),
            F.count("*").alias("n_values"),
        )
    )
    header_columns = file_schemas.select(
        "file_name", F.posexplode("names").alias("position", "column_name")
    )
    return header_columns.join(column_stats, ["file_name", "position"], "left").select(
        "file_name",
        "position",
        "column_name",
        type_name(F.col("width")).alias("inferred_type"),
        F.zeroifnull("n_values").alias("n_values"),
    )


def _parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `header`, column `names` (null if unparseable) and track column indices (`slots`)."""
    headers = limit_per_group(lines, ["file_name"], ["line_id"]).select(
        "file_name", F.col("csv_line").alias("header")
    )
    parsed_headers = headers.withColumn(
        "names", F.when(F.col("header") != "", split_fields(F.col("header")))
    )
    column_indices = F.transform(
        F.lit(list(TRACK_COLUMNS)),
        lambda name: (F.array_position("names", name) - 1).cast("int"),
    )
    return materialize(parsed_headers.withColumn("slots", column_indices), "layouts")


def _classify_lines(lines: DataFrame, file_schemas: DataFrame) -> DataFrame:
    """Join each line to its file's schema and assign a `status`. `fields` is null unless the line is accepted."""
    line = F.col("csv_line")
    schema_lookup = file_schemas.select(
        "file_name", "header", "slots", F.array_size("names").alias("field_count")
    )
    split_lines = prevent_filter_pushdown(
        lookup_join(lines, schema_lookup, "file_name").withColumn(
            "fields", split_fields(line)
        )
    )
    status = (
        F.when(line.isNull() | (line == "") | (line == F.col("header")), SKIPPED)
        .when(F.array_size("fields") == F.col("field_count"), ACCEPTED)
        .otherwise(QUARANTINED)
    )
    return split_lines.withColumn(STATUS, status).withColumn(
        "fields", F.when(_has_status(ACCEPTED), F.col("fields"))
    )


def _has_status(status: str) -> Column:
    return F.col(STATUS) == status
