"""Clean raw text fields into the typed catalogue and select complete tracks for modelling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.numbers import all_finite
from tonearm.functions.text import (
    empty_to_null,
    replace_separator,
    strip_list_syntax,
    track_label,
)
from tonearm.operators.casting import cast_columns
from tonearm.operators.layout import prevent_filter_pushdown
from tonearm.operators.profiling import column_profile
from tonearm.operators.ranking import top_n
from tonearm.schema import (
    ARTIST_LIST,
    FEATURES,
    LABEL,
    RAW_TRACKS_SCHEMA,
    TEXT_COLUMNS,
    TRACK_COLUMNS,
    TRACKS_SCHEMA,
    require_columns,
)


def clean_tracks(raw_df: DataFrame) -> DataFrame:
    """Cast the 19 track columns and flatten `artists` to `Ana; Bo`, preserving all rows and extra columns.

    Flattening also removes apostrophes and replaces commas inside names. Song labels use the flattened
    form; call `with_artist_list` first if the original names are needed.
    """
    require_columns(raw_df.columns, TRACK_COLUMNS, "the track table")
    # Validate `year` separately because many reports need no other numeric column.
    typed_df = cast_columns(
        raw_df,
        TRACKS_SCHEMA,
        screened_together=[name for name in FEATURES if name != "year"],
    )
    return typed_df.withColumn(
        "artists", replace_separator(strip_list_syntax("artists"))
    )


def with_artist_list(raw_df: DataFrame) -> DataFrame:
    """Copy the raw `artists` text to a column that cleaning leaves unchanged."""
    return raw_df.withColumn(ARTIST_LIST, F.col("artists"))


def is_complete() -> Column:
    """Return a predicate matching cleaned tracks with no null, NaN or infinite values."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in TEXT_COLUMNS)
    ) & all_finite(FEATURES)


def prepare_tracks(tracks_df: DataFrame) -> DataFrame:
    """Filter the cleaned catalogue to complete rows and add the song label."""
    return tracks_df.filter(is_complete()).withColumn(
        LABEL, track_label("artists", "name")
    )


def prepare_raw_tracks(raw_df: DataFrame) -> DataFrame:
    """Clean and prepare raw tracks, parsing each field only once."""
    return prepare_tracks(prevent_filter_pushdown(clean_tracks(raw_df)))


def get_rejected_tracks(raw_df: DataFrame) -> DataFrame:
    """Return the original raw rows rejected during preparation, with the names of their invalid columns.

    `missing` lists the null or empty fields. `unusable` lists those that cannot be parsed as a finite
    number of the column's type.
    """
    cleaned_df = prevent_filter_pushdown(
        clean_tracks(raw_df.withColumn("_raw", F.struct("*")))
    )
    return prevent_filter_pushdown(cleaned_df.filter(~is_complete())).select(
        "_raw.*",
        _concat_matching_names(TRACK_COLUMNS, lambda name: ~_has_raw_text(name)).alias(
            "missing"
        ),
        _concat_matching_names(
            FEATURES, lambda name: _has_raw_text(name) & ~all_finite([name])
        ).alias("unusable"),
    )


def profile_stages(raw_df: DataFrame) -> DataFrame:
    """Profile the track columns at the raw, cleaned and prepared stages in a single pass."""
    typed_df = cast_columns(raw_df, RAW_TRACKS_SCHEMA).withColumn(
        "raw", F.struct(*TRACK_COLUMNS)
    )
    prepared_struct = F.when(
        is_complete(),
        F.struct(*TRACK_COLUMNS, track_label("artists", "name").alias(LABEL)),
    )
    cleaned_df = prevent_filter_pushdown(clean_tracks(typed_df))
    stages_df = cleaned_df.select(
        "raw",
        F.struct(*TRACK_COLUMNS).alias("cleaned"),
        prepared_struct.alias("prepared"),
    )
    return column_profile(prevent_filter_pushdown(stages_df))


def preview_artist_cleanup(raw_df: DataFrame, n: int = 9) -> DataFrame:
    """Return the first `n` tracks by id, with their raw artists and the result of both cleanup steps."""
    artists_df = raw_df.select(
        empty_to_null("id").alias("id"), empty_to_null("artists").alias("raw_artists")
    )
    preview_df = top_n(
        artists_df, [F.asc_nulls_last("id"), F.asc_nulls_last("raw_artists")], n
    )
    stripped_df = preview_df.withColumn("stripped", strip_list_syntax("raw_artists"))
    return stripped_df.withColumn("artists", replace_separator("stripped"))


def _has_raw_text(col_name: str) -> Column:
    return F.expr(f"coalesce(_raw.{col_name} != '', false)")


def _concat_matching_names(
    col_names: Sequence[str], predicate: Callable[[str], Column]
) -> Column:
    return F.concat_ws(
        ",", *(F.when(predicate(name), name) for name in sorted(col_names))
    )
