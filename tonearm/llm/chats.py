"""Deduplicate chat logs and format them as training text using only DataFrame operations.

A service that logs the full history with every request produces many snapshots of a conversation, each a
prefix of the next. Training on all of them would repeat the early turns. To deduplicate them, each turn gets a
rolling prefix hash, and an anti-join drops any conversation whose final hash matches a proper prefix of another.
Deduplication shuffles only hashes; the text is shuffled once, for rendering.

The input has one row per turn: `conv_id`, `turn` (starting at or near 0), `role` and `text`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.sources.scratch import materialize

TURNS_PER_PART = 4096
UNKNOWN_ROLE = "unknown"

_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn as `opening + role + separator + text + closing + spacing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    spacing: str = "\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template to the conversations retained by `deduplicate_conversations`.

    Returns `conv_id`, `part`, `n_turns`, `text` and `trained_spans`. `trained_spans` defines the loss mask: the
    `start` and `stop`, as zero-based code point offsets, of the text and closing token of each turn with the
    template's `trained_role`. Text is not escaped.

    A conversation is normally one row, with `part` 0. Turns numbered `turns_per_part` or higher go into additional
    parts to bound task memory. Concatenate the text of the parts in order to rebuild the conversation.
    """
    template = template or ChatTemplate()
    normalized_df = _normalize_turns(turns, turns_per_part)
    sorted_turns = F.array_sort(
        F.collect_set(F.struct("turn", "role", "digest", "text"))
    )
    parts = normalized_df.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))
    deduplicated_df = parts.join(
        _get_deduplicated_parts(normalized_df), ["conv_id", "part"], "left_semi"
    )
    return deduplicated_df.select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(
            F.transform("turns", lambda turn: _render_turn(turn, template)), ""
        ).alias("text"),
        _compute_trained_spans(F.col("turns"), template).alias("trained_spans"),
    )


def deduplicate_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the `conv_id` of each conversation whose (role, text) sequence is not a prefix of a longer one.

    For exact duplicates, the smallest id is kept. Turns are ordered by `turn`, nulls first, with ties broken
    by role and then by text digest. Duplicate rows count once. A null role becomes `unknown` and a null
    text becomes an empty string. Rows with a null `conv_id` are dropped.
    Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    return (
        _get_deduplicated_parts(_normalize_turns(turns, turns_per_part))
        .select("conv_id")
        .distinct()
    )


def _normalize_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.floor(F.greatest("turn", F.lit(0)) / turns_per_part).alias("part"),
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.unhex(F.md5(text)).alias("digest"),
        text.alias("text"),
    )


def _get_deduplicated_parts(normalized_df: DataFrame) -> DataFrame:
    """Return `conv_id` and `part` for every part of the conversations retained after deduplication."""
    rolling_hashes = materialize(_compute_prefix_hashes(normalized_df), "prefixes")
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    parts = rolling_hashes.filter("ends_part").select(
        "conv_id",
        "part",
        F.lead("part").over(conv_window).isNull().alias("is_last"),
        *(
            F.bit_xor(half)
            .over(conv_window)
            .bitwiseXOR(F.col(half))
            .alias(f"{half}_before")
            for half in _HASH_HALVES
        ),
    )
    prefixes = rolling_hashes.join(parts, ["conv_id", "part"]).select(
        "conv_id",
        (F.col("ends_part") & F.col("is_last")).alias("is_whole"),
        *(
            F.col(half).bitwiseXOR(F.col(f"{half}_before")).alias(half)
            for half in _HASH_HALVES
        ),
    )
    # Aggregate both sides before the join to avoid skew: a first turn shared by all conversations becomes one row.
    full_hashes = (
        prefixes.filter("is_whole")
        .groupBy(*_HASH_HALVES)
        .agg(F.min("conv_id").alias("conv_id"))
    )
    proper_prefix_hashes = (
        prefixes.filter(~F.col("is_whole")).select(*_HASH_HALVES).distinct()
    )
    deduplicated_df = full_hashes.join(
        proper_prefix_hashes, list(_HASH_HALVES), "left_anti"
    )
    return parts.join(deduplicated_df.select("conv_id"), "conv_id", "left_semi").select(
        "conv_id", "part"
    )


def _compute_prefix_hashes(normalized_df: DataFrame) -> DataFrame:
    """Compute each turn's 128-bit prefix hash within its part as the running XOR of (position, role, text) hashes."""
    part_window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "role", "digest"
    )
    numbered_df = (
        normalized_df.drop("text")
        .distinct()
        .withColumn("place", F.row_number().over(part_window))
    )
    turn_hashes = {
        half: F.xxhash64(F.lit(half), "part", "place", "role", "digest")
        for half in _HASH_HALVES
    }
    return numbered_df.select(
        "conv_id",
        "part",
        F.lead("place").over(part_window).isNull().alias("ends_part"),
        *(
            F.bit_xor(turn_hash).over(part_window).alias(half)
            for half, turn_hash in turn_hashes.items()
        ),
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    suffix = template.closing + template.spacing
    return F.concat(
        F.lit(template.opening),
        turn["role"],
        F.lit(template.separator),
        turn["text"],
        F.lit(suffix),
    )


def _compute_trained_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc["at"]
            + len(template.opening)
            + F.length(turn["role"])
            + len(template.separator)
        )
        stop = start + F.length(turn["text"]) + len(template.closing)
        appended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(turn["role"] == template.trained_role, appended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(
            (stop + len(template.spacing)).alias("at"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: long, stop: long>>")
    return F.aggregate(
        turns,
        F.struct(F.lit(0).cast("long").alias("at"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]
