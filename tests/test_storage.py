"""Tests for table storage, scratch space and Parquet scans."""

import os
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.stops import stopped_before_marking
from tonearm.schema import build_schema
from tonearm.sources import commits, files, parquet, tables
from tonearm.sources.commits import CommitLog, AppendLog
from tonearm.sources.literals import create_local_dataframe
from tonearm.sources.scratch import materialize, scratch_scope, get_shared_dir
from tonearm.sources.tables import AppendTable, MergeTable, RunningTotalsTable

VERSIONED_SCHEMA = build_schema(key=StringType(), part=StringType(), version=LongType())
COUNTS_SCHEMA = build_schema(key=StringType(), n=LongType())
BASE_ROWS = [
    ("a", "x", None),
    ("a", "y", None),
    ("b", "x", None),
    ("b", "x", None),
    (None, "x", None),
]


@pytest.fixture
def table(spark, tmp_path):
    table = MergeTable(
        spark,
        str(tmp_path),
        VERSIONED_SCHEMA,
        "key",
        ["version"],
        partition_by=["part"],
    )
    table.replace(
        create_local_dataframe(spark, BASE_ROWS, VERSIONED_SCHEMA).drop("version")
    )
    return table


def test_commit_log_lists_only_complete_commits_newest_first(spark, tmp_path):
    log = CommitLog(spark, f"{tmp_path}/odd [name]")
    for batch_id in range(12):
        with log.commit(f"batch-{batch_id}"):
            pass
    for name in ("000000012-unfinished", "notes"):
        Path(log.path, name).mkdir()
    assert [commit.tag for commit in log.newest_first()] == [
        f"batch-{batch_id}" for batch_id in reversed(range(12))
    ]


def test_merge_keeps_latest_version_across_compactions(
    spark, table, without_broadcasts
):
    table.merge(
        create_local_dataframe(
            spark, [("a", None, 5), ("a", "old", 4), ("c", "x", 1)], VERSIONED_SCHEMA
        )
    )
    table.compact()
    table.merge(
        create_local_dataframe(
            spark, [("a", "late", 3), ("c", "y", 2), ("c", "y", 2)], VERSIONED_SCHEMA
        )
    )
    assert_same_rows(table.read(), [("a", None, 5), ("c", "y", 2), *BASE_ROWS[2:]])


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(spark, table):
    changes = create_local_dataframe(spark, [("a", "new", 1)], VERSIONED_SCHEMA)
    with stopped_before_marking("changes"):
        table.merge(changes)
    before_retry = table.read()
    table.merge(changes)
    assert_same_rows(before_retry, BASE_ROWS)
    assert_same_rows(table.read(), [("a", "new", 1), *BASE_ROWS[2:]])


def test_changes_are_compacted_at_size_threshold(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "COMPACTION_CHECK_INTERVAL", 2)
    table.merge(create_local_dataframe(spark, [("a", "x", 1)], VERSIONED_SCHEMA))
    assert table.superseded_folders() == []
    table.merge(create_local_dataframe(spark, [("b", "x", 2)], VERSIONED_SCHEMA))
    assert [Path(folder).is_dir() for folder in table.superseded_folders()] == [
        True
    ] * 3
    assert_same_rows(table.read(), [("a", "x", 1), ("b", "x", 2), BASE_ROWS[-1]])


def test_merge_on_read_uses_skew_join_for_hot_base_key(
    spark, table, without_broadcasts, configure
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    table.replace(
        spark.range(40_000).selectExpr(
            "'hot' AS key", "string(id % 8) AS part", "id AS version"
        )
    )
    table.merge(create_local_dataframe(spark, [("a", "x", 1)], VERSIONED_SCHEMA))
    merged = table.read()
    assert len(merged.collect()) == 40_001
    assert "skew=true" in get_physical_plan(merged)


def test_compaction_splits_large_partition_across_write_tasks(spark, table, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(40_000).selectExpr(
        "string(id) AS key", "if(id < 99, 'small', 'huge') AS part", "id % 8 AS lot"
    )
    table.replace(df, split_by=["lot"])
    table.merge(create_local_dataframe(spark, [("0", None, 1)], VERSIONED_SCHEMA))
    table.compact()
    rows_per_partition = table.read().groupBy("part").agg(F.count("*")).collect()
    assert dict(rows_per_partition) == {None: 1, "small": 98, "huge": 39_901}
    partition_dirs = [Path(file).parent.name for file in table.read().inputFiles()]
    assert (
        partition_dirs.count("part=small") == 1
        and partition_dirs.count("part=huge") > 1
    )


def test_batch_replay_is_idempotent(spark, tmp_path):
    append_table = AppendTable(spark, f"{tmp_path}/a", COUNTS_SCHEMA)
    totals_table = RunningTotalsTable(spark, f"{tmp_path}/t", COUNTS_SCHEMA, ["key"])
    assert append_table.read().isEmpty() and totals_table.read().isEmpty()
    for batch_tag in ("batch-0", "batch-1", "batch-1"):
        append_table.append(
            create_local_dataframe(spark, [("a", 2)], COUNTS_SCHEMA), batch_tag
        )
        totals_table.add(
            create_local_dataframe(spark, [("a", 2), (batch_tag, -1)], COUNTS_SCHEMA),
            batch_tag,
        )
    assert_same_rows(append_table.read(), [("a", 2), ("a", 2)])
    assert_same_rows(totals_table.read(), [("a", 4), ("batch-0", -1), ("batch-1", -1)])


def test_load_table_applies_changes_and_rejects_unknown_table_type(
    spark, table, tmp_path
):
    table.merge(create_local_dataframe(spark, [("a", "new", 1)], VERSIONED_SCHEMA))
    assert_same_rows(
        parquet.load_table(spark, str(tmp_path)), [("a", "new", 1), *BASE_ROWS[2:]]
    )
    with CommitLog(spark, f"{tmp_path}/other").commit("something") as folder:
        spark.range(1).write.parquet(folder)
    with pytest.raises(ValueError, match="no table of a known kind"):
        parquet.load_table(spark, f"{tmp_path}/other")


def test_appended_batches_are_compacted_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "FOLDERS_PER_MERGE", 2)
    append_table = AppendTable(spark, str(tmp_path), COUNTS_SCHEMA)
    for batch_id in range(5):
        append_table.append(
            create_local_dataframe(spark, [("a", batch_id)], COUNTS_SCHEMA),
            f"batch-{batch_id}",
        )
    assert_same_rows(
        parquet.load_table(spark, str(tmp_path)),
        [("a", batch_id) for batch_id in range(5)],
    )
    assert len(append_table.superseded_folders()) == 3


def test_listing_live_commits_avoids_per_commit_filesystem_calls(
    spark, tmp_path, monkeypatch
):
    log = AppendLog(spark, str(tmp_path))
    batches_by_path = {}
    with monkeypatch.context() as patch:
        patch.setattr(
            files, "write_text", lambda _, path, text: Path(path).write_text(text)
        )
        patch.setattr(files, "read_text", lambda _, path: Path(path).read_text())
        patch.setattr(files, "exists", lambda _, path: Path(path).exists())
        patch.setattr(
            files,
            "names_last_first",
            lambda *_: iter(sorted(os.listdir(tmp_path), reverse=True)),
        )
        for batch_id in range(1000):
            with log.extend(f"batch-{batch_id}") as (folder, compacted_commits):
                Path(folder).mkdir()
                batches_by_path[folder] = [
                    batch_id,
                    *(
                        batch
                        for commit in compacted_commits
                        for batch in batches_by_path[commit.path]
                    ),
                ]
    monkeypatch.setattr(
        files, "hadoop_path", hadoop_path_spy := Mock(wraps=files.hadoop_path)
    )
    live_commits = log.live()
    assert hadoop_path_spy.call_count < 6 and len(live_commits) < 32
    assert sorted(
        batch for commit in live_commits for batch in batches_by_path[commit.path]
    ) == list(range(1000))


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_file, *_] = materialize(spark.range(3)).inputFiles()
    assert get_shared_dir(spark).removeprefix("file:") in scoped_file
    assert not files.exists(spark, scoped_file)
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///x"}, sparkContext=context
    )
    assert get_shared_dir(configured_session) == "hdfs:///x"


@pytest.mark.parametrize(
    ("row_group_size", "split_size", "is_shuffled"),
    [(1000, "128m", True), (1, "128m", True), (1, "1k", False)],
)
def test_scan_is_repartitioned_only_when_parallelism_is_low(
    spark, tmp_path, monkeypatch, configure, row_group_size, split_size, is_shuffled
):
    monkeypatch.setattr(parquet, "SPREAD_FROM_BYTES", 0)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    configure("spark.sql.files.maxPartitionBytes", split_size)
    (folder := tmp_path / "with space").mkdir()
    pq.write_table(
        pa.table({"x": [1] * 1000}), folder / "t.parquet", row_group_size=row_group_size
    )
    df = parquet.read_repartitioned(spark, str(folder), "t")
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 250
    assert ("Exchange" in get_physical_plan(df)) == is_shuffled
