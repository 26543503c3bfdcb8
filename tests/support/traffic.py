"""Collect Spark I/O and shuffle metrics from an event log scoped to the jobs under test."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from tonearm.sources.files import java_class


@dataclass
class IOMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    bytes_written: int = 0


@contextmanager
def measured_traffic(spark: SparkSession, folder: Path) -> Iterator[IOMetrics]:
    """Yield metrics summed over all tasks run in the block, populated on exit. The event log is written to `folder`."""
    sc = spark.sparkContext._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    attempt_id = java_class(spark, "scala.Option").empty()
    uri = java_class(spark, "java.net.URI")(folder.as_uri())
    listener = java_class(spark, "org.apache.spark.scheduler.EventLoggingListener")(
        log_name, attempt_id, uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    totals = IOMetrics()
    try:
        yield totals
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            totals.rows_read += metrics["Input Metrics"]["Records Read"]
            totals.rows_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals.bytes_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            totals.bytes_written += metrics["Output Metrics"]["Bytes Written"]
