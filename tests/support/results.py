"""Run a query on several data directories concurrently, since a single small query leaves most cores idle."""

from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tonearm.queries import Query


@cache
def results_over(
    spark: SparkSession, query: Query, *data_dirs: str
) -> dict[str, Future[DataFrame]]:
    """Return a completed future for each directory, holding the query's materialized result or exception."""

    def run_query(data_dir: str) -> DataFrame:
        result = query(spark, data_dir)
        return spark.createDataFrame(result.toArrow(), result.schema)

    with ThreadPoolExecutor(len(data_dirs)) as pool:
        return {data_dir: pool.submit(run_query, data_dir) for data_dir in data_dirs}
