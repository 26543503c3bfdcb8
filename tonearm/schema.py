"""Column names and declared schemas of the catalogue's tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The columns of a track export, grouped by the type they take once cleaned.
TEXT_COLUMNS = ("id", "name", "artists", "release_date")
AUDIO_MEASURES = (
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
    "valence",
)
INTEGER_FEATURES = ("duration_ms", "mode", "popularity", "key", "explicit")

FEATURES = ("year", *AUDIO_MEASURES, *INTEGER_FEATURES)
TRACK_COLUMNS = (*TEXT_COLUMNS, *FEATURES)

# The audio measures on a scale of 0 to 1, which are the ones the provider averages per year.
UNIT_INTERVAL_MEASURES = tuple(
    name for name in AUDIO_MEASURES if name not in ("loudness", "tempo")
)

# What a summary of a year, an artist or a genre averages.
SUMMARY_MEASURES = (*AUDIO_MEASURES, "duration_ms", "popularity")

LABEL = "artists_song"
CLUSTER = "cluster_pca"
ARTIST_LIST = "artist_list"

# What became of an input line or document. Tables are partitioned by it, so one pass also fills the quarantine.
STATUS = "status"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
SKIPPED = "skipped"

# Breaks every tie between tracks, so that no result depends on how rows are stored.
TRACK_ORDER = ("id", LABEL, *FEATURES)

# Among the versions of one track, or the documents about it, the greatest in these columns counts.
UPDATE_VERSION_COLUMNS = ("sent_at", "update_id")
DOCUMENT_VERSION_COLUMNS = ("fetched_at", "fetch_id")


def require_columns(
    present: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a `ValueError` that names every required column which `source` lacks."""
    known = set(present)
    absent = [name for name in required if name not in known]
    if absent:
        raise ValueError(f"{source} lacks the column(s) {', '.join(absent)}")


def build_schema(**types: DataType) -> StructType:
    """A schema of nullable columns. Unlike a DDL string, it can be made before there is a session."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


RAW_TRACKS_SCHEMA = build_schema(**dict.fromkeys(TRACK_COLUMNS, StringType()))
TRACKS_SCHEMA = build_schema(
    **dict.fromkeys(TEXT_COLUMNS, StringType()),
    year=IntegerType(),
    **dict.fromkeys(AUDIO_MEASURES, DoubleType()),
    **dict.fromkeys(INTEGER_FEATURES, LongType()),
)

UPDATE_VERSION_SCHEMA = build_schema(update_id=LongType(), sent_at=TimestampNTZType())
TRACK_UPDATES_SCHEMA = StructType([*UPDATE_VERSION_SCHEMA, *RAW_TRACKS_SCHEMA])
VERSIONED_TRACKS_SCHEMA = StructType([*TRACKS_SCHEMA, *UPDATE_VERSION_SCHEMA])

LINE_SOURCE_SCHEMA = build_schema(line_id=LongType(), file_name=StringType())
TRACK_LINES_SCHEMA = StructType(
    [*LINE_SOURCE_SCHEMA, StructField("csv_line", StringType())]
)
LOAD_REPORT_SCHEMA = build_schema(
    file_name=StringType(),
    **dict.fromkeys(
        ("n_lines", "skipped", "malformed", "loaded", "complete"), LongType()
    ),
)

TRACK_DOCUMENTS_SCHEMA = build_schema(
    fetch_id=LongType(), fetched_at=TimestampNTZType(), payload=StringType()
)
TRACK_METADATA_SCHEMA = build_schema(
    id=StringType(),
    fetch_id=LongType(),
    fetched_at=TimestampNTZType(),
    title=StringType(),
    cover_url=StringType(),
)

SONG_REQUESTS_SCHEMA = build_schema(
    request_id=LongType(),
    requested_at=TimestampNTZType(),
    listener_id=LongType(),
    artists_song=StringType(),
)

ARTIST_STATS_SCHEMA = build_schema(
    artists=StringType(), count=LongType(), popularity=DoubleType()
)
ARTIST_GENRES_SCHEMA = build_schema(artists=StringType(), genres=StringType())
YEAR_STATS_SCHEMA = build_schema(
    year=IntegerType(),
    duration_ms=DoubleType(),
    **dict.fromkeys(UNIT_INTERVAL_MEASURES, DoubleType()),
)
