"""Lenient numeric parsing and checks for null or non-finite values.

These helpers take column names and build SQL strings because they are applied to dozens of
columns at a time, and a SQL expression needs one JVM call instead of ten.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType

# Spark's cast also accepts Java literals such as `1d` and `0x1p3`, which are not valid numbers in a CSV field.
NUMBER_PATTERN = r"(?i)^ *+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|inf(?:inity)?+|nan) *+\z"
DIGITS_PATTERN = r"^ *+[+-]?+\d++ *+\z"

_PLAIN_NUMERIC_FIELDS_PATTERN = r"^[-.0-9e]++(?:\|[-.0-9e]++)*+\z"
_LONG_MAX = 2**63 - 1


def quote_identifier(col_name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + col_name.replace("`", "``") + "`"


def parse_number(
    col_name: str, data_type: DataType, is_plain_col: str | None = None
) -> Column:
    """Parse a string column as `data_type`, returning null for invalid values.

    Accepts decimal and scientific notation, infinities and NaN, ignoring case and surrounding spaces.
    For integral types, values are truncated toward zero and become null on overflow.
    `is_plain_col` optionally names an `all_plain_numeric` flag column, which lets most rows skip the regex.
    """
    quoted_col = quote_identifier(col_name)
    # A signed NaN is the only string that matches the pattern but fails the cast.
    value_sql = f"if({quoted_col} RLIKE r'{NUMBER_PATTERN}', coalesce(try_cast({quoted_col} AS double), double('NaN')), NULL)"
    if is_plain_col:
        value_sql = f"if({quote_identifier(is_plain_col)}, try_cast({quoted_col} AS double), {value_sql})"
    if isinstance(data_type, DoubleType):
        return F.expr(value_sql)
    if isinstance(data_type, IntegralType):
        # The cast clamps 2^63, which is just out of range, to the maximum long value.
        return F.expr(
            f"nullif(try_cast({value_sql} AS {data_type.simpleString()}), {_LONG_MAX})"
        )
    raise TypeError(f"cannot parse column {col_name!r} as {data_type.simpleString()}")


def to_long_exact(col_name: str) -> Column:
    """Cast an integer-valued decimal column to bigint, raising on overflow regardless of ANSI mode."""
    message = F.concat(
        F.lit(f"{col_name} does not fit a bigint: "), F.col(col_name).cast("string")
    )
    return F.when(F.abs(col_name) > _LONG_MAX, F.raise_error(message)).otherwise(
        F.col(col_name).cast("bigint")
    )


def all_plain_numeric(col_names: Sequence[str]) -> Column:
    """Return true if the string columns have no characters that could make Spark's cast accept an invalid number."""
    return F.concat_ws("|", *col_names).rlike(_PLAIN_NUMERIC_FIELDS_PATTERN)


def all_finite(col_names: Sequence[str]) -> Column:
    """Return true if none of the numeric columns is null, NaN or infinite. The result is never null."""
    condition = " AND ".join(_is_finite(col_name) for col_name in col_names)
    return F.expr(f"coalesce({condition}, false)")


def finite_or_null(col_name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinities with null."""
    return F.expr(
        f"if({_is_finite(col_name)}, double({quote_identifier(col_name)}), NULL)"
    )


def double_or_nan(col_name: str) -> Column:
    """Cast a numeric column to double, replacing null with NaN."""
    return F.expr(f"coalesce(double({quote_identifier(col_name)}), double('NaN'))")


def _is_finite(col_name: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs(double({quote_identifier(col_name)})) < double('Infinity')"
