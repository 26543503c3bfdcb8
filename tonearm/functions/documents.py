"""Parsing of the JSON track documents returned by the provider's API."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# `id` is a variant because a string field would silently coerce a number or an object to a string.
DOCUMENT_SCHEMA = "struct<id: variant, name: string, album: struct<images: array<struct<url: string>>>>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Images are ordered largest first; the second is the right size for a playlist.
COVER_POSITION = 1

# Randomly generated so that it cannot collide with payload content.
_END_SENTINEL = uuid.uuid4().hex


def parse_document(payload: Column) -> Column:
    """Parse a payload into a struct of `id`, `title` and `cover_url`.

    Returns null unless the payload is a single JSON object with a string id. The JSON parser stops after the
    first value, so the payload is wrapped in an array and followed by a sentinel to detect trailing content.
    """
    wrapped = F.concat(F.lit("["), payload, F.lit(f',{{"name":"{_END_SENTINEL}"}}]'))
    values = F.from_json(wrapped, f"array<{DOCUMENT_SCHEMA}>", STRICT_JSON)
    # Bind the parsed values to a lambda variable so the payload is parsed only once for all three fields.
    return F.get(F.transform(F.array(values), _extract_document_fields), 0)


def _extract_document_fields(values: Column) -> Column:
    document = F.get(values, 0)
    track_id = F.when(
        F.schema_of_variant(document["id"]) == "STRING", document["id"].cast("string")
    )
    fields = F.struct(
        track_id.alias("id"),
        document["name"].alias("title"),
        F.get(document["album"]["images"], COVER_POSITION)["url"].alias("cover_url"),
    )
    return F.when(
        (F.get(values, 1)["name"] == _END_SENTINEL) & (track_id != ""), fields
    )
