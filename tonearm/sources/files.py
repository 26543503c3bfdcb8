"""File utilities for any Hadoop-compatible file system available to the session."""

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a class in the session's JVM."""
    return getattr(spark._jvm, name)


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile()


def names_last_first(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Yield the names in `folder` that match a glob pattern, in descending order. A missing folder yields nothing.

    Names are fetched lazily from the JVM, so reading only the last few of a long listing is cheap.
    """
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, jvm_path = hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return (
        status.getPath().getName() for status in reversed(fs.globStatus(jvm_path) or [])
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getContentSummary(jvm_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as a marker or a model. Fails if the file already exists."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.create(jvm_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file written by `write_text`."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
