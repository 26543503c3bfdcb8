"""Queries over track CSV files stored line by line in `track_lines`."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.jobs import track_files as jobs
from tonearm.plans import track_files as plans
from tonearm.queries.sql_views import (
    CLEANED_FIELDS,
    IS_COMPLETE,
    format_each,
    is_number_sql,
)
from tonearm.schema import TRACK_COLUMNS
from tonearm.sources.parquet import read_repartitioned
from tonearm.sources.scratch import new_scratch_path

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*),'

# `classified`: each line with its parsed `fields`, the column `names` from its file's header and its `status`.
_CLASSIFIED_CTE = f"""split AS (
    SELECT *, CASE WHEN csv_line <> '' AND regexp_full_match(csv_line || ',', '({_CSV_FIELD_PATTERN})+')
        THEN [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
              FOR f IN regexp_extract_all(csv_line || ',', '{_CSV_FIELD_PATTERN}', 1)] END AS fields
    FROM track_lines
),
classified AS (
    SELECT *, first_value(fields) OVER file AS names,
           CASE WHEN coalesce(csv_line, '') = '' OR csv_line = first_value(csv_line) OVER file THEN 'skipped'
                WHEN len(fields) = len(first_value(fields) OVER file) THEN 'accepted' ELSE 'malformed' END AS status
    FROM split WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
)"""
_FIELDS_BY_HEADER = format_each(
    "nullif(fields[list_position(names, '{0}')], '') AS {0}", TRACK_COLUMNS
)


def parse_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of all files into one table of strings, regardless of each file's column order."""
    return jobs.parse_track_files(
        _read_track_lines(spark, data_dir), new_scratch_path(spark, "parsed")
    ).tracks


PARSE_TRACK_FILES_SQL = f"""
WITH {_CLASSIFIED_CTE}
SELECT line_id, file_name, {_FIELDS_BY_HEADER} FROM classified WHERE status = 'accepted'
"""


def load_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files into a cleaned table and return the load report."""
    loader = jobs.FileLoader(spark, new_scratch_path(spark, "loaded"))
    loader.load(_read_track_lines(spark, data_dir))
    return loader.record()


LOAD_TRACK_FILES_SQL = f"""
WITH {_CLASSIFIED_CTE},
bound AS (SELECT file_name, status, {_FIELDS_BY_HEADER} FROM classified)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (status = 'accepted') AS loaded,
       count(*) FILTER (status = 'accepted' AND {IS_COMPLETE}) AS complete
FROM (SELECT file_name, status, {CLEANED_FIELDS} FROM bound)
GROUP BY file_name
"""


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its values."""
    return plans.infer_file_schemas(_read_track_lines(spark, data_dir))


INFER_FILE_SCHEMAS_SQL = f"""
WITH {_CLASSIFIED_CTE},
cells AS (
    SELECT file_name, CAST(place - 1 AS INTEGER) AS position, names[place] AS column_name,
           CASE WHEN status = 'accepted' THEN nullif(fields[place], '') END AS value
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM classified)
)
SELECT file_name, position, column_name,
       CASE WHEN bool_and(regexp_full_match(value, ' *[+-]?[0-9]+ *'))
                 AND count(TRY_CAST(value AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and({is_number_sql("value")}) THEN 'double' ELSE 'string' END AS inferred_type,
       count(value) AS n_values
FROM cells GROUP BY file_name, position, column_name
"""


def _read_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "track_lines")
