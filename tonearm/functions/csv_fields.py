"""Strict CSV line parsing and field type inference.

`from_csv` requires one schema for all rows and silently repairs invalid quoting, so it can neither
read files with different headers in a single pass nor identify malformed lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonearm.functions.numbers import DIGITS_PATTERN, NUMBER_PATTERN

TYPES_BY_WIDTH = ("bigint", "double", "string")

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_LINE_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = rf'"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^",]*+)"?+,'


def strip_carriage_return(line: Column | str) -> Column:
    """Remove the trailing carriage return left by Windows (CRLF) line endings."""
    return F.regexp_replace(line, r"\r\z", "")


def has_valid_quoting(line: Column) -> Column:
    """Return true if every field either has no quotes or is fully quoted with inner quotes doubled."""
    return line.rlike(_LINE_PATTERN)


def ends_inside_quotes(line: Column) -> Column:
    """Return true if the last field starts with an unclosed quote. Stray quotes elsewhere are treated as text."""
    return line.rlike(
        rf'^(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def has_closed_quotes(record: Column) -> Column:
    """Return true if every field that starts with a quote ends with its matching closing quote."""
    return F.concat(record, F.lit(",")).rlike(
        rf'^(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^,]*+),)*+\z'
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is invalid."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN), 1
    )
    unescaped = F.transform(
        fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    return F.when(
        has_valid_quoting(line),
        F.when(line.contains('""'), unescaped).otherwise(fields),
    )


def infer_type_width(field: Column) -> Column:
    """Return the index in `TYPES_BY_WIDTH` of the narrowest type that can represent a non-empty field."""
    is_long = F.when(field.rlike(DIGITS_PATTERN), field.try_cast("bigint")).isNotNull()
    return F.when(is_long, 0).when(field.rlike(NUMBER_PATTERN), 1).otherwise(2)


def type_name(width: Column) -> Column:
    """Map an `infer_type_width` result to its type name, defaulting to string for a column with no values."""
    return F.coalesce(F.get(F.lit(list(TYPES_BY_WIDTH)), width), F.lit("string"))
