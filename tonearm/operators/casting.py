"""Cast string columns to their declared types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tonearm.functions.numbers import all_plain_numeric, parse_number
from tonearm.functions.text import empty_to_null

_ALL_PLAIN = "_all_plain"


def cast_columns(
    df: DataFrame, schema: StructType, screened_together: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns to their types in `schema`. Empty and malformed values become null.

    The numeric columns in `screened_together` share one check for unexpected characters per row. This saves over
    a third of the runtime when all are used, but defeats column pruning: selecting one reads them all.
    """

    def cast_field(field: StructField) -> Column:
        if isinstance(field.dataType, StringType):
            return empty_to_null(field.name)
        return parse_number(
            field.name,
            field.dataType,
            _ALL_PLAIN if field.name in screened_together else None,
        )

    flagged_df = df.withColumn(_ALL_PLAIN, all_plain_numeric(screened_together))
    return flagged_df.withColumns(
        {field.name: cast_field(field) for field in schema}
    ).drop(_ALL_PLAIN)
