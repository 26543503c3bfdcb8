"""Jobs to parse and ingest track CSV files provided as a DataFrame of raw lines."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonearm.operators.joins import lookup_join
from tonearm.operators.layout import prevent_filter_pushdown
from tonearm.plans.cleaning import clean_tracks
from tonearm.plans.track_files import build_load_report, parse_lines
from tonearm.schema import (
    ACCEPTED,
    LINE_SOURCE_SCHEMA,
    LOAD_REPORT_SCHEMA,
    QUARANTINED,
    SKIPPED,
    STATUS,
    TRACK_LINES_SCHEMA,
    TRACKS_SCHEMA,
)
from tonearm.sources.commits import AppendLog
from tonearm.sources.parquet import save_table


class ParsedFiles(NamedTuple):
    """Valid lines parsed into string columns, and malformed lines in their raw form."""

    tracks: DataFrame
    quarantine: DataFrame


def parse_track_files(lines: DataFrame, output_path: str) -> ParsedFiles:
    """Parse the files and save them as one tracks table with string columns, quarantining malformed lines."""
    parsed_df = save_table(
        parse_lines(lines).filter(F.col(STATUS) != SKIPPED),
        output_path,
        partition_by=[STATUS],
    )
    return ParsedFiles(
        tracks=parsed_df.filter(F.col(STATUS) == ACCEPTED).drop("csv_line", STATUS),
        quarantine=parsed_df.filter(F.col(STATUS) == QUARANTINED).select(
            TRACK_LINES_SCHEMA.names
        ),
    )


class FileLoader:
    """Idempotent loader that appends each file to a cleaned table exactly once.

    A run's rows, quarantined lines and load report are committed atomically, so an
    interrupted run is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._log = AppendLog(spark, folder)

    def load(self, lines: DataFrame) -> None:
        """Ingest files that have not been loaded yet. `lines` must contain every line of each file."""
        new_lines = lookup_join(
            lines, self.record().select("file_name"), "file_name", "left_anti"
        )
        if new_lines.isEmpty():
            return
        cleaned_df = clean_tracks(prevent_filter_pushdown(parse_lines(new_lines)))
        with self._log.extend("load") as (folder, commits_to_compact):
            existing_dfs = (
                self._log.read([commit], cleaned_df.schema, "lines")
                for commit in commits_to_compact
            )
            reduce(DataFrame.unionByName, existing_dfs, cleaned_df).write.partitionBy(
                STATUS
            ).parquet(f"{folder}/lines")
            written_df = lines.sparkSession.read.schema(cleaned_df.schema).parquet(
                f"{folder}/lines"
            )
            build_load_report(written_df).write.parquet(f"{folder}/record")

    def tracks(self) -> DataFrame:
        """Return the cleaned rows from all loaded files, with their `line_id` and `file_name`."""
        return self._read(
            f"lines/{STATUS}={ACCEPTED}",
            StructType([*LINE_SOURCE_SCHEMA, *TRACKS_SCHEMA]),
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed lines from all loaded files."""
        return self._read(f"lines/{STATUS}={QUARANTINED}", TRACK_LINES_SCHEMA)

    def record(self) -> DataFrame:
        """Return the load report: one row per loaded file, summarizing the status of its lines."""
        return self._read("record", LOAD_REPORT_SCHEMA)

    def superseded_folders(self) -> list[str]:
        """List the directories whose rows have been compacted into a later commit."""
        return self._log.superseded_folders()

    def _read(self, subdir: str, schema: StructType) -> DataFrame:
        return self._log.read(self._log.live(), schema, subdir)
