"""Parallel record splitting for CSV files whose quoted fields may contain line breaks.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot know whether it is
inside a quoted field. Here each task tracks both possible quote states through its block of lines, and a summary
with one row per block then resolves the actual state. The files are read once, and only the lines of multiline
records are shuffled. Parsing a record into fields is left to Spark.

A quote opens a quoted field only at the start of the field. Outside quotes, both LF and CRLF end a record.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonearm.functions.csv_fields import (
    has_closed_quotes,
    ends_inside_quotes,
    strip_carriage_return,
)
from tonearm.sources.scratch import materialize

MAX_RECORD_BYTES = 64 << 20

# Sentinels for a record's start line: the line is a complete record, or the record starts in an earlier block.
_WHOLE, _EARLIER = -2, -1
_ENTRIES = {"outside": _WHOLE, "inside": _EARLIER}
_TRACED = (
    "file_path string, block long, value string, is_blank boolean, line long, first_line string, "
    + ", ".join(f"start_{state} long, open_{state} boolean" for state in _ENTRIES)
)


class CsvRecords(NamedTuple):
    """`headers` has one row per file (`file_path`, `header`); `records` has one per record (`header`, `record`)."""

    headers: DataFrame
    records: DataFrame


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read the CSV records at `path`, skipping blank lines. An unclosed quote raises an error."""
    lines = materialize(
        _read_lines(spark, path).mapInArrow(_track_quote_state, _TRACED), "lines"
    )
    blocks = materialize(_resolve_block_states(lines), "blocks")
    start = F.when(F.col("starts_inside"), F.col("start_inside")).otherwise(
        F.col("start_outside")
    )
    body = lines.join(blocks, ["file_path", "block"]).filter(
        F.struct("block", "line") > F.col("header_at")
    )
    single_line = body.filter((start == _WHOLE) & ~F.col("is_blank")).select(
        "header", "value"
    )
    records = single_line.union(
        _merge_multiline_records(
            body.withColumn("start", start).filter(F.col("start") != _WHOLE)
        )
    )
    return CsvRecords(
        headers=blocks.filter(F.col("block") == F.col("header_at.block")).select(
            "file_path", "header"
        ),
        records=records.select(
            "header", strip_carriage_return("value").alias("record")
        ),
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    value = F.col("value")
    return spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        value,
        value.isin("", "\r").alias("is_blank"),
        (value.contains('"') & ends_inside_quotes(value)).alias("opens"),
        (~value.contains('"') | ends_inside_quotes(F.concat(F.lit('"'), value))).alias(
            "stays_open"
        ),
    )


def _track_quote_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each line's record start and ending quote state, for both possible initial states of its block."""
    block = None
    for lines in (chunk for batch in batches for chunk in _split_by_block(batch)):
        if (lines["file_path"][0], lines["block"][0]) != block:
            block = (lines["file_path"][0], lines["block"][0])
            offset = 0
            has_text = False
            open_starts = dict(_ENTRIES)
        opens, stays_open, is_blank = (
            np.array(lines[name]) for name in ("opens", "stays_open", "is_blank")
        )
        line_nums = offset + np.arange(len(lines))
        is_first = ~is_blank & (np.cumsum(~is_blank) == 1) & (not has_text)
        columns = {
            name: lines[name] for name in ("file_path", "block", "value", "is_blank")
        }
        columns |= {
            "line": line_nums,
            "first_line": lines["value"].take(
                pa.array(line_nums - offset, mask=~is_first)
            ),
        }
        for state, start in open_starts.items():
            after = _in_quotes_after_lines(opens, stays_open, start != _WHOLE)
            before = np.append(start != _WHOLE, after[:-1])
            starts = np.where(
                before | after,
                np.maximum.accumulate(np.where(before, start, line_nums)),
                _WHOLE,
            )
            columns |= {f"start_{state}": starts, f"open_{state}": after}
            open_starts[state] = starts[-1] if after[-1] else _WHOLE
        offset = offset + len(lines)
        has_text = has_text or is_first.any()
        yield pa.record_batch(columns)


def _split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    is_boundary = pc.or_(
        *(
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("file_path", "block")
        )
    )
    boundaries = [0, *(np.flatnonzero(np.array(is_boundary)) + 1), len(batch)]
    return (
        batch[start:stop]
        for start, stop in zip(boundaries, boundaries[1:], strict=False)
    )


def _in_quotes_after_lines(
    opens: np.ndarray, stays_open: np.ndarray, starts_in_quotes: bool
) -> np.ndarray:
    """Return whether each line ends inside quotes.

    A line preserves, toggles or resets the quote state, so only the toggles since the last reset matter.
    """
    toggles = np.cumsum(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), -1)
    )
    return (
        toggles
        + np.where(last_reset < 0, starts_in_quotes, (opens - toggles)[last_reset])
    ) % 2 == 1


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    """Return each block's file header, its initial quote state, and the start of the record it continues."""
    last_line = F.struct(
        *(f"{name}_{state}" for state in _ENTRIES for name in ("start", "open"))
    )
    blocks = lines.groupBy("file_path", "block").agg(
        F.max_by(last_line, "line").alias("last"),
        F.min(
            F.when(
                F.col("first_line").isNotNull(), F.struct("block", "line", "first_line")
            )
        ).alias("first"),
    )
    by_file = Window.partitionBy("file_path")
    ordered = by_file.orderBy("block")
    opens = F.col("last.open_outside")
    stays_open = F.col("last.open_inside")
    blocks = blocks.withColumn("flips", F.count_if(opens & ~stays_open).over(ordered))
    reset_offset = F.last(
        F.when(opens == stays_open, opens.cast("int") - F.col("flips")), True
    ).over(ordered)
    blocks = blocks.withColumn(
        "ends_inside", (F.col("flips") + F.coalesce(reset_offset, F.lit(0))) % 2 == 1
    )
    blocks = blocks.withColumn(
        "starts_inside", F.lag("ends_inside", 1, False).over(ordered)
    )

    start = F.when(F.col("starts_inside"), F.col("last.start_inside")).otherwise(
        F.col("last.start_outside")
    )
    latest_start = F.max(F.when(start >= 0, F.struct("block", start.alias("start"))))
    header = F.min("first").over(by_file)
    is_unclosed = F.col("ends_inside") & F.lead("block").over(ordered).isNull()
    return blocks.select(
        "file_path",
        "block",
        F.when(is_unclosed, _unclosed_quote_error())
        .otherwise(F.col("starts_inside"))
        .alias("starts_inside"),
        latest_start.over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias(
            "carried"
        ),
        F.struct(header["block"].alias("block"), header["line"].alias("line")).alias(
            "header_at"
        ),
        strip_carriage_return(header["first_line"]).alias("header"),
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records. An oversized or badly quoted one implies a truncated field and raises an error."""
    origin = F.when(F.col("start") == _EARLIER, F.col("carried")).otherwise(
        F.struct("block", "start")
    )
    size = F.sum(F.octet_length("value") + 1).over(
        Window.partitionBy("file_path", "origin")
    )
    part = F.when(size > MAX_RECORD_BYTES, _unclosed_quote_error()).otherwise(
        F.struct("block", "line", "value")
    )
    by_record = (
        lines.withColumn("origin", origin)
        .withColumn("piece", part)
        .groupBy("file_path", "origin", "header")
    )
    records = by_record.agg(
        F.array_join(F.sort_array(F.collect_list("piece"))["value"], "\n").alias(
            "value"
        )
    )
    is_complete = has_closed_quotes(strip_carriage_return("value"))
    return records.select(
        "header", F.when(is_complete, F.col("value")).otherwise(_unclosed_quote_error())
    )


def _unclosed_quote_error() -> Column:
    return F.raise_error(
        F.concat("file_path", F.lit(" has a quoted field that is not closed"))
    )
