"""Parquet I/O for input tables in a data directory and output tables that are overwritten in full."""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tonearm.operators.layout import estimate_size_in_bytes
from tonearm.session import parquet_codec
from tonearm.sources.commits import CommitLog
from tonearm.sources.files import hadoop_path, java_class
from tonearm.sources.tables import open_table

# Below this size, a single task is faster than a shuffle.
SPREAD_FROM_BYTES = 1 << 20
_MAX_FOOTERS_READ = 16
_WHOLE_TABLE = "table"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but repartition if the scan would leave most cores idle. Use before expensive parsing.

    Each row group is read by a single task. Tables with enough row groups and splits, which includes all
    large tables, are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        estimate_size_in_bytes(df) < SPREAD_FROM_BYTES
        or len(file_uris := df.inputFiles()) > _MAX_FOOTERS_READ
    ):
        return df
    num_row_groups = sum(_count_row_groups(spark, file_uri) for file_uri in file_uris)
    if (
        2 * num_row_groups >= parallelism
        and 2 * df.rdd.getNumPartitions() >= parallelism
    ):
        return df
    return df.repartition(parallelism, "_metadata.row_index")


def save_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Overwrite the table at `path` with `df`, and return a DataFrame that reads the written files.

    Each version is written to a new subdirectory, so the previous one stays readable until the write commits.
    """
    with CommitLog(df.sparkSession, path).commit(_WHOLE_TABLE) as folder:
        df.write.partitionBy(*partition_by).parquet(
            folder, compression=parquet_codec(df.sparkSession)
        )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of an overwritten, merged or appended table, or a plain Parquet dataset."""
    latest_commit = CommitLog(spark, path).newest()
    if latest_commit is None or latest_commit.tag == _WHOLE_TABLE:
        return spark.read.parquet(latest_commit.path if latest_commit else path)
    return open_table(spark, path).read()


def current_version_dir(spark: SparkSession, path: str) -> str:
    """Return the directory last written by `save_table` under `path`. It is plain Parquet, readable by any tool."""
    latest_commit = CommitLog(spark, path).newest()
    if latest_commit is None or latest_commit.tag != _WHOLE_TABLE:
        raise ValueError(f"no single folder holds the rows of {path}")
    return latest_commit.path


def _count_row_groups(spark: SparkSession, file_uri: str) -> int:
    fs, jvm_path = hadoop_path(spark, unquote(file_uri))
    reader = java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    return reader.readFooter(fs.getConf(), jvm_path).getBlocks().size()
