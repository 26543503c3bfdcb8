"""Common table expressions (CTEs) shared by the SQL queries."""

from collections.abc import Sequence

from tonearm.schema import (
    AUDIO_MEASURES,
    FEATURES,
    TEXT_COLUMNS,
    TRACK_COLUMNS,
    INTEGER_FEATURES,
)

_NUMBER_PATTERN = r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)"
_LIST_ELEMENT_PATTERN = r"""(?s:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""


def format_each(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Substitute each name for `{0}` in `template` and join the results with `separator`."""
    return separator.join(template.format(name) for name in names)


def is_number_sql(expr: str) -> str:
    """Build a SQL predicate that checks whether the string expression `expr` is numeric."""
    return f"regexp_full_match(lower(trim({expr}, ' ')), '{_NUMBER_PATTERN}')"


def parse_list_sql(expr: str) -> str:
    """Build a SQL expression that parses a string-encoded list into its non-empty elements."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *\[ *{_LIST_ELEMENT_PATTERN}( *, *{_LIST_ELEMENT_PATTERN})* *\] *')
        THEN [regexp_replace(e[2:-2], '\\([''"\\])', '\1', 'g')
              FOR e IN regexp_extract_all({expr}, '{_LIST_ELEMENT_PATTERN}') IF length(e) > 2]
        ELSE [] END"""


_CAST_DOUBLE_TEMPLATE = (
    f"CASE WHEN {is_number_sql('{0}')} THEN CAST(trim({{0}}, ' ') AS DOUBLE) END"
)

TRACK_FIELDS = ", ".join(TRACK_COLUMNS)
CLEANED_FIELDS = f"""
    nullif(id, '') AS id,
    nullif(name, '') AS name,
    translate(nullif(artists, ''), ',[]''', ';') AS artists,
    nullif(release_date, '') AS release_date,
    TRY_CAST(trunc({_CAST_DOUBLE_TEMPLATE.format("year")}) AS INTEGER) AS year,
    {format_each(_CAST_DOUBLE_TEMPLATE + " AS {0}", AUDIO_MEASURES)},
    {format_each("TRY_CAST(trunc(" + _CAST_DOUBLE_TEMPLATE + ") AS BIGINT) AS {0}", INTEGER_FEATURES)}"""
IS_COMPLETE = f"{format_each('{0} IS NOT NULL', TEXT_COLUMNS, ' AND ')} AND {format_each('isfinite({0})', FEATURES, ' AND ')}"
DECADE = "CAST(floor(year / 10) * 10 AS BIGINT) || 's'"

# `cleaned`: all tracks, with `credits` parsed from the raw artist list.
CLEANED_CTE = f"cleaned AS (SELECT {CLEANED_FIELDS}, {parse_list_sql('tracks_raw.artists')} AS credits FROM tracks_raw)"

# `prepared`: complete tracks with their label. Also defines `cleaned`.
PREPARED_CTE = f"""{CLEANED_CTE},
prepared AS (SELECT *, artists || ' - ' || name AS artists_song FROM cleaned WHERE {IS_COMPLETE})"""

# `updates`: cleaned, deduplicated updates. `latest`: the latest version of each track.
UPDATES_CTE = f"""updates AS (SELECT DISTINCT update_id, sent_at, {CLEANED_FIELDS} FROM track_updates),
latest AS (
    SELECT * FROM updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, update_id DESC) = 1
)"""

# `pairs`: distinct (artist, genre) pairs.
GENRE_PAIRS_CTE = f"""pairs AS (
    SELECT DISTINCT artists AS artist, unnest({parse_list_sql("genres")}) AS genre FROM artist_genres WHERE artists <> ''
)"""

# `metadata`: the latest valid document for each track.
METADATA_CTE = """metadata AS (
    SELECT body ->> '$.id' AS id, fetch_id, fetched_at,
           body ->> '$.name' AS title, body ->> '$.album.images[1].url' AS cover_url
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM track_documents)
    WHERE json_type(body, '$.id') = 'VARCHAR' AND (body ->> '$.id') <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""
