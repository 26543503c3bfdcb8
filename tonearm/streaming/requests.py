"""Streaming jobs that process song requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from tonearm.jobs.index import load_index
from tonearm.plans.recommendations import build_request_playlists, build_neighbour_index
from tonearm.plans.seeds import hourly_coverage
from tonearm.schema import LABEL, build_schema
from tonearm.sources.lookups import materialize_for_lookup, prefilter_by_join_keys
from tonearm.sources.tables import AppendTable, RunningTotalsTable
from tonearm.streaming.runner import deduplicate_stream, start_foreach_batch

PLAYLISTS_SCHEMA = build_schema(
    request_id=LongType(),
    rank=IntegerType(),
    id=StringType(),
    dist=DoubleType(),
    title=StringType(),
    cover_url=StringType(),
)
COVERAGE_SCHEMA = build_schema(
    day=DateType(),
    hour=IntegerType(),
    requests=LongType(),
    resolved=LongType(),
    unresolved=LongType(),
)


def start_playlists_stream(
    requests: DataFrame,
    index_dir: str,
    metadata: DataFrame,
    folder: str,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Build one playlist per distinct request, using snapshots of the index and metadata taken at startup."""
    spark = requests.sparkSession
    tracks = load_index(spark, index_dir).tracks()
    neighbour_index = build_neighbour_index(tracks)
    metadata_lookup = materialize_for_lookup(metadata, "id")
    playlists = _get_playlists_table(spark, folder)

    def append_playlists(batch: DataFrame, batch_name: str) -> None:
        playlists.append(
            build_request_playlists(tracks, neighbour_index, metadata_lookup, batch),
            batch_name,
        )

    deduplicated = deduplicate_stream(
        requests.select("request_id", LABEL), "request_id"
    )
    return start_foreach_batch(deduplicated, append_playlists, folder, poll_interval)


def read_playlists(spark: SparkSession, folder: str) -> DataFrame:
    """Read the playlists written by `start_playlists_stream`."""
    return _get_playlists_table(spark, folder).read()


def start_coverage_stream(
    requests: DataFrame,
    prepared_tracks: DataFrame,
    folder: str,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Count distinct requests per hour, and how many match a prepared track. Late data is always counted."""
    labels = materialize_for_lookup(prepared_tracks.select(LABEL).distinct(), LABEL)
    coverage = _get_coverage_table(requests.sparkSession, folder)

    def update_coverage(batch: DataFrame, batch_name: str) -> None:
        coverage.add(
            hourly_coverage(batch, prefilter_by_join_keys(labels, batch, LABEL)),
            batch_name,
        )

    deduplicated = deduplicate_stream(
        requests.select("request_id", "requested_at", LABEL), "request_id"
    )
    return start_foreach_batch(deduplicated, update_coverage, folder, poll_interval)


def read_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current counts written by `start_coverage_stream`."""
    return _get_coverage_table(spark, folder).read()


def _get_playlists_table(spark: SparkSession, folder: str) -> AppendTable:
    return AppendTable(spark, f"{folder}/playlists", PLAYLISTS_SCHEMA)


def _get_coverage_table(spark: SparkSession, folder: str) -> RunningTotalsTable:
    return RunningTotalsTable(
        spark, f"{folder}/counts", COVERAGE_SCHEMA, ["day", "hour"]
    )
