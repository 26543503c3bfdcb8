"""Read and write CSV files with headers. Fields may be quoted, and embedded quotes are escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tonearm.functions.csv_fields import split_fields, type_name, infer_type_width
from tonearm.functions.numbers import DIGITS_PATTERN, parse_number, quote_identifier
from tonearm.schema import require_columns
from tonearm.sources.csv_records import CsvRecords, read_records

# Spark's default escape character is the backslash, which splits a field like "Suite ""Sol"", Pt. 1" in two.
_RECORD_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_OPTIONS = {"header": "true", **_RECORD_OPTIONS}

# Each distinct header adds a branch to the query plan, so inputs that exceed this limit are rejected.
MAX_HEADERS = 256

_INFERRED_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}


def csv_path(csv_dir: str, name: str) -> str:
    """Return a table's path in an export directory: `<name>.csv`, either a file or a directory of files."""
    return f"{csv_dir}/{name}.csv"


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read `columns` as strings, resolving them by name from each file's header. Empty fields become null.

    Files may differ in column order and have extra columns. A missing column or unterminated quoted field raises
    an error naming the file. Parsing is the same for every file size, and large files are split.
    """
    csv_data = read_records(spark, path)
    return _map_fields_by_header(
        csv_data.records, _parse_headers(csv_data, columns), columns
    )


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like `read_csv_text`, but cast the numeric columns of `schema`. Unparseable values become null."""
    return read_csv_text(spark, path, schema.names).select(*map(_cast_field, schema))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read all files using the first file's columns, inferring the narrowest type for each: bigint, double or string."""
    csv_data = read_records(spark, path)
    columns = list(dict.fromkeys(next(iter(_parse_headers(csv_data, []).values()), [])))
    if not columns:
        raise ValueError(f"{path} holds no header to infer a schema from")
    raw_df = _map_fields_by_header(
        csv_data.records, _parse_headers(csv_data, columns), columns
    )
    fields = [F.col(quote_identifier(name)) for name in columns]
    types = raw_df.agg(
        *(
            type_name(F.max(F.when(field.isNotNull(), infer_type_width(field))))
            for field in fields
        )
    ).first()
    return raw_df.select(
        *(
            _cast_field(StructField(name, _INFERRED_TYPES[dtype]))
            for name, dtype in zip(columns, types)
        )
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory of CSV files that round-trip through this module's readers."""
    df.write.options(**CSV_OPTIONS).csv(path)


def _parse_headers(
    csv_data: CsvRecords, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Map each distinct header line to its column names, in file path order, and validate that it contains `columns`."""
    distinct_headers = csv_data.headers.groupBy("header").agg(
        F.min("file_path"), split_fields(F.col("header"))
    )
    header_rows = sorted(distinct_headers.take(MAX_HEADERS + 1), key=lambda row: row[1])
    if len(header_rows) > MAX_HEADERS:
        raise ValueError(
            f"{header_rows[0][1]} and the files beside it have more than {MAX_HEADERS} different headers"
        )
    for _, file_path, names in header_rows:
        require_columns(names or [], columns, file_path)
    return {header: names or [] for header, _, names in header_rows}


def _map_fields_by_header(
    records: DataFrame, headers: dict[str, list[str]], columns: Sequence[str]
) -> DataFrame:
    max_fields = max(map(len, headers.values()), default=1)
    fields = F.from_csv(
        "record",
        ", ".join(f"_{position} string" for position in range(max_fields)),
        _RECORD_OPTIONS,
    )

    def resolve_column(name: str) -> Column:
        positions = {header: names.index(name) for header, names in headers.items()}
        field = F.col(f"_{(default_position := min(positions.values(), default=0))}")
        for header, position in positions.items():
            if position != default_position:
                field = F.when(
                    F.col("header") == header, F.col(f"_{position}")
                ).otherwise(field)
        return field.alias(name)

    return records.select("header", F.inline(F.array(fields))).select(
        *map(resolve_column, columns)
    )


def _cast_field(field: StructField) -> Column:
    raw_col = F.col(quote_identifier(field.name))
    if isinstance(field.dataType, StringType):
        return raw_col
    numeric_col = parse_number(field.name, field.dataType)
    if isinstance(field.dataType, IntegralType):
        # Cast integer strings directly; going through a double would lose precision beyond 53 bits.
        numeric_col = F.when(
            raw_col.rlike(DIGITS_PATTERN), raw_col.try_cast(field.dataType)
        ).otherwise(numeric_col)
    return numeric_col.alias(field.name)
