"""Tests for reading and writing CSV. The edge-case field values are synthetic."""

import csv
import io
import itertools
import random

import pytest

from tests.support.compare import assert_same_rows
from tonearm.schema import ARTIST_STATS_SCHEMA
from tonearm.sources import csv_records
from tonearm.sources.csv_files import (
    read_csv_inferred,
    read_csv_text,
    read_csv_typed,
    write_csv,
)
from tonearm.sources.literals import create_local_dataframe

EDGE_CASE_TEXTS = [
    "".join(chars)
    for size in (1, 2, 3)
    for chars in itertools.product('a ,"\\\n\r\t#', repeat=size)
]
EDGE_CASE_TEXTS += [
    "NULL",
    "\\N",
    'Suite "Sol", Pt. 1',
    "Ночь 🎷",
    "\ufeffa",
    "a\u2028b",
    "a\x00b",
]
EDGE_CASE_TEXTS += ["x" * 20_000, "y\n" * 2000]
EDGE_CASE_ROWS = [(text, str(i), text) for i, text in enumerate(EDGE_CASE_TEXTS)]
EDGE_CASE_ROWS += [(None, None, None), ("first", "number", "last")]
COLUMNS = ["first", "number", "last"]


@pytest.fixture(params=["whole files", "split files"], autouse=True)
def file_handling(request, configure):
    """Run each test a second time with files split into roughly 1 KB blocks and read in small Arrow batches."""
    if request.param == "split files":
        configure("spark.sql.files.maxPartitionBytes", "997")
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return request.param


def test_round_trip_is_exact(spark, tmp_path):
    write_csv(
        create_local_dataframe(
            spark, EDGE_CASE_ROWS, "first string, number string, last string"
        ),
        f"{tmp_path}/out",
    )
    assert_same_rows(read_csv_text(spark, f"{tmp_path}/out", COLUMNS), EDGE_CASE_ROWS)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_reads_files_from_other_writers(spark, tmp_path, line_end, encoding):
    with open(tmp_path / "a.csv", "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows([COLUMNS, *EDGE_CASE_ROWS])
    actual = read_csv_text(spark, str(tmp_path / "a.csv"), COLUMNS)
    assert_same_rows(actual, EDGE_CASE_ROWS)


@pytest.mark.parametrize(("header_end", "row_end"), [("\r\n", "\n"), ("\n", "\r\n")])
def test_reads_mixed_line_endings(spark, tmp_path, header_end, row_end):
    rows = [(str(i), "7") for i in range(500)]
    (tmp_path / "a.csv").write_text(
        f"id,n{header_end}" + "".join(f"{a},{b}{row_end}" for a, b in rows), newline=""
    )
    assert_same_rows(read_csv_text(spark, str(tmp_path), ["id", "n"]), rows)


def test_matches_stdlib_csv_reader_on_random_files(spark, tmp_path):
    rng, expected = random.Random(0), []
    fields = [
        "",
        "a",
        '12"',
        'a"b"',
        '""',
        '"a,b"',
        '"\n"',
        '"""\r\n,"""',
        '"\n\n""a"",\n"',
        '",\n,"',
    ]
    for i in range(4):
        body = "".join(
            ",".join(rng.choices(fields, k=3)) + rng.choice(["\n", "\r\n"])
            for _ in range(250)
        )
        (tmp_path / f"{i}.csv").write_text(f"first,number,last\n{body}", newline="")
        expected += [
            [field or None for field in row]
            for row in csv.reader(io.StringIO(body, newline=""))
        ]
    assert_same_rows(read_csv_text(spark, str(tmp_path), COLUMNS), expected)


@pytest.mark.parametrize("last_name", ["plain", '"quoted"', "x" * 9000 + '"'], ids=len)
def test_unterminated_quoted_field_raises(spark, tmp_path, monkeypatch, last_name):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 8000)
    (tmp_path / "cut.csv").write_text(
        'id,name\n1,"cut off\n' + "2,album\n" * 500 + f"3,{last_name}\n"
    )
    with pytest.raises(
        Exception, match=r"cut\.csv has a quoted field that is not closed"
    ):
        read_csv_text(spark, str(tmp_path), ["id", "name"]).collect()


def test_files_are_scanned_once_including_headers(spark, tmp_path, file_handling):
    (tmp_path / "a.csv").write_text("a,b\n" + '1,"x\ny"\n' * 600 + "0.5,z\n")
    result = csv_records.read_records(spark, str(tmp_path))
    assert not any(path.endswith(".csv") for df in result for path in df.inputFiles())
    assert result.headers.count() == 1 and all(
        "/blocks-" in path for path in result.headers.inputFiles()
    )
    inferred = read_csv_inferred(spark, str(tmp_path))
    assert inferred.dtypes == [("a", "double"), ("b", "string")]
    assert sum("/lines-" in path for path in inferred.inputFiles()) == (
        5 if file_handling == "split files" else 1
    )


def test_quote_in_unquoted_field_does_not_drop_rows(spark, tmp_path):
    rows = [(str(i), '12" single' if i % 100 == 7 else "album") for i in range(500)]
    (tmp_path / "a.csv").write_text(
        "".join(f"{row_id},{name}\n" for row_id, name in [("id", "name"), *rows])
    )
    assert_same_rows(read_csv_text(spark, str(tmp_path), ["id", "name"]), rows)


def test_columns_are_resolved_per_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name\n1,name\n2,""\n')
    (tmp_path / "b 100%.csv").write_text('\n"name",extra,id\nTwo,x,3\n')
    (tmp_path / "c.csv").write_text("ID,id,name,id,\n0,4,Three,0,0\n")
    (tmp_path / "empty.csv").write_text("")
    expected = [("1", "name"), ("2", None), ("3", "Two"), ("4", "Three")]
    assert_same_rows(read_csv_text(spark, str(tmp_path), ["id", "name"]), expected)


@pytest.mark.parametrize(
    ("content", "absent"), [("name,x\na,b\n", "id"), ("1,One\nid,name\n", "name")]
)
def test_missing_column_error_includes_file_name(spark, tmp_path, content, absent):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(ValueError, match=rf"bad\.csv.* {absent}"):
        read_csv_text(spark, str(tmp_path), ["id", "name"])


def test_typed_read_casts_leniently(spark, tmp_path):
    (tmp_path / "a.csv").write_text("count,popularity,artists\n3.0,n/a,Ana \n,1e1,\n")
    assert_same_rows(
        read_csv_typed(spark, str(tmp_path), ARTIST_STATS_SCHEMA),
        [("Ana ", 3, None), (None, None, 10.0)],
    )


def test_large_counts_do_not_lose_precision(spark, tmp_path):
    counts = [2**53 + 1, 2**63 - 1]
    (tmp_path / "a.csv").write_text(
        "count,popularity,artists\n" + "".join(f"{count},,\n" for count in counts)
    )
    assert_same_rows(
        read_csv_typed(spark, str(tmp_path), ARTIST_STATS_SCHEMA).select("count"),
        zip(counts),
    )


def test_inferred_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b,c\n1,0.5,"x,""y"""\n')
    assert read_csv_inferred(spark, str(tmp_path)).collect() == [(1, 0.5, 'x,"y"')]
