"""Intermediate tables on the cluster's shared storage, where they survive executor loss.

Each application uses a new, randomly named directory under `spark.checkpoint.dir`. This package
never deletes anything outside that directory.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tonearm.session import is_local, parquet_codec
from tonearm.sources.files import hadoop_path

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_application_dirs: dict[str, str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tonearm-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path. Its contents are deleted when the application or scratch scope ends."""
    return (
        f"{_scope_dir.get() or _get_application_dir(spark)}/{name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, name: str = "rows") -> DataFrame:
    """Compute `df` once, write it to a scratch table, and return a DataFrame that reads it.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    # Dictionary encoding costs more time than it saves on high-cardinality ids and measures.
    df.write.option("parquet.enable.dictionary", False).parquet(
        path, compression=parquet_codec(spark)
    )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit. DataFrames that read them must not outlive it."""
    scope_path = new_scratch_path(spark, "scope")
    fs, jvm_path = hadoop_path(spark, scope_path)
    fs.mkdirs(jvm_path)
    token = _scope_dir.set(scope_path)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        fs.delete(jvm_path, True)


def _get_application_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_dirs:
        app_dir = f"{get_shared_dir(spark).rstrip('/')}/tonearm-{uuid.uuid4().hex}"
        fs, jvm_path = hadoop_path(spark, app_dir)
        fs.mkdirs(jvm_path)
        fs.deleteOnExit(jvm_path)
        _application_dirs[app_id] = app_dir
    return _application_dirs[app_id]
