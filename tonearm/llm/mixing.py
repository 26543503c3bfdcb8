"""Resample sources to target weights by entropy balancing, using only DataFrame operations.

Each document gets a sampling rate: its expected number of copies in the mix. Of all rates that meet each source's
target word count and respect the copy limit, entropy balancing (Hainmueller, 2012) picks those closest to 1 in
relative entropy. The solution is an exponential tilt, `min(limit, exp(tilt * size))`, with one multiplier per
source. A downsampled source therefore drops its longest documents first and retains as many distinct documents as
possible. The multipliers solve the convex dual by Newton's method, where each step aggregates a size histogram.

Rates are then rounded to integer copy counts by Pareto sampling, with a cutoff where the source meets its target.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.operators.joins import lookup_join
from tonearm.sources.scratch import materialize

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_NEWTON_STEPS = 100

# Adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `budget` times the corpus word count, with at most `max_copies` copies per document.

    Each source's expected word count meets its target within the relative `tolerance`, or within half a word.
    """

    budget: float = 1.0
    max_copies: int = 3
    tolerance: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "budget must not be negative, and max_copies must be at least 1"
            )


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. The key `None` matches the null source, and unlisted sources get `default`."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign `weights` round-robin to the sources, sorted in code point order with null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = sources.orderBy(F.asc_nulls_last("source"))
        indexed = ordered.withColumns(
            {"range": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
        indexed = materialize(indexed, "sources")
        # The unpartitioned window only processes one row per range partition.
        partitions = indexed.groupBy("range").agg(
            F.count("*").alias("count"), F.min("number").alias("first")
        )
        offset = (
            F.sum("count").over(Window.orderBy("range"))
            - F.col("count")
            - F.col("first")
        )
        with_offsets = indexed.join(
            partitions.select("range", offset.alias("shift")), "range"
        )
        index = F.pmod(F.col("number") + F.col("shift"), F.lit(len(weights))).cast(
            "int"
        )
        return with_offsets.select(
            *sources.columns,
            F.get(F.lit(list(map(float, weights))), index).alias("weight"),
        )

    return assign_weights


def plan_mix(
    docs: DataFrame, weights: Weights, settings: MixSettings | None = None
) -> DataFrame:
    """Compute the number of copies in the mix for each row of `docs` (`doc_id`, `text`, `source`).

    The output columns are `doc_id`, `source`, `size` (word count; 0 for null text), `source_size`, `target` (the
    source's target word count), `rate` and `copies` (the rate rounded up or down). The budget is allocated to
    sources by weight. Each target is capped at `max_copies` times the source size, and the excess is redistributed.
    A source's sampled word count is within half a document of its target, and results are deterministic.

    Null is treated as a regular source. A null or non-positive weight gives a target of 0. A document with no words
    gets one copy. Duplicate rows all count and are rounded together, like one larger document. Other columns are
    ignored, and empty input gives empty output.
    """
    settings = settings or MixSettings()
    doc_sizes = materialize(
        docs.select("doc_id", *_build_sampling_columns(settings)), "sizes"
    )
    plan = _with_copies(
        doc_sizes, _fit_sampling_rules(doc_sizes, weights, settings), settings
    )
    return plan.select(
        "doc_id", "group.source", "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(
    docs: DataFrame, weights: Weights, settings: MixSettings | None = None
) -> DataFrame:
    """Return each row of `docs`, unchanged, repeated by its copy count from `plan_mix`.

    Sampling rules apply to each row independently, so the text is not shuffled as long as there are few sources.
    """
    settings = settings or MixSettings()
    rules = _fit_sampling_rules(
        materialize(docs.select(*_build_sampling_columns(settings)), "sizes"),
        weights,
        settings,
    )
    plan = _with_copies(
        docs.select(F.struct("*").alias("row"), *_build_sampling_columns(settings)),
        rules,
        settings,
    )
    return plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null.

    Each word is replaced with one character, since `regexp_count` would allocate an object per word of a long text.
    """
    word_markers = F.regexp_replace(text, rf"{WORD_PATTERN}\s*", "w")
    return F.coalesce(
        F.octet_length(F.ltrim(word_markers, F.lit(WHITESPACE))), F.lit(0)
    ).cast("long")


def _build_sampling_columns(settings: MixSettings) -> list[Column]:
    """Build a null-safe join key (the source in a struct), the word count and a deterministic draw from (0, 1)."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(settings.seed), "doc_id", "text"), 12
    )
    return [
        F.struct("source").alias("group"),
        word_count("text").alias("size"),
        ((hash_bits + 0.5) / 2.0**52).alias("draw"),
    ]


def _fit_sampling_rules(
    doc_sizes: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    """Fit each source's sampling rule: its size, target, tilt and priority cutoff for rounding up."""
    size_counts = materialize(doc_sizes.groupBy("group", "size").count(), "counts")
    sources = size_counts.groupBy("group").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size"),
        F.sum("count").alias("documents"),
        F.min(F.nullif("size", F.lit(0))).alias("shortest"),
    )
    weighted = weights(sources.withColumn("source", F.col("group.source"))).drop(
        "source"
    )
    weighted = materialize(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0))), "sources"
    )
    tilts = _solve_tilts(size_counts, _with_targets(weighted, settings), settings)
    rules = tilts.join(_compute_cutoffs(doc_sizes, tilts, settings), "group", "left")
    return materialize(
        rules.select("group", "source_size", "target", "tilt", "cutoff"), "rules"
    )


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add `target` by water-filling: allocate the budget by weight and redistribute the excess of capped sources."""
    capacity = F.col("source_size") * settings.max_copies
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity <= weight * words_per_weight
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * settings.budget
            - F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight).cast("decimal(38, 18)")).cast("double"),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), weight * words_per_weight)
            )
        words_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _rate(settings: MixSettings) -> Column:
    capped_rate = F.least(
        F.lit(float(settings.max_copies)), F.exp(F.col("tilt") * F.col("size"))
    )
    return F.when(F.col("size") == 0, 1.0).otherwise(capped_rate)


def _solve_tilts(
    size_counts: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Solve for the tilts by Newton's method on the dual, which has gradient `target - words` and a diagonal Hessian.

    Steps use the log of the word count, which is nearly linear in the tilt. If a step would leave the interval
    that brackets the solution, the solver falls back to bisection.
    """
    tilt, target, words, low, high = map(
        F.col, ("tilt", "target", "words", "low", "high")
    )
    is_capped = target >= F.col("source_size") * settings.max_copies
    static_cols = ["group", "source_size", "documents", "target"]
    state = sources.select(
        *static_cols,
        F.when(is_capped, float("inf"))
        .when(target == 0, float("-inf"))
        .otherwise(0.0)
        .alias("tilt"),
        (
            F.least(F.lit(0.0), F.log(F.try_divide(target, "source_size")))
            / F.col("shortest")
        ).alias("low"),
        (F.log(F.lit(float(settings.max_copies))) / F.col("shortest")).alias("high"),
    )
    expected = F.col("count") * F.col("size") * _rate(settings)
    slope = F.when(_rate(settings) < settings.max_copies, expected * F.col("size"))
    converged = F.abs(words - target) <= F.greatest(
        target * settings.tolerance, F.lit(0.5)
    )
    for _ in range(MAX_NEWTON_STEPS):
        # Sum as decimals so that the result does not depend on row order.
        grouped = lookup_join(size_counts, state, "group").groupBy(*state.columns)
        state = grouped.agg(
            *(
                F.sum(term.cast("decimal(38, 9)")).cast("double")
                for term in (expected, slope)
            )
        ).toDF(*state.columns, "words", "slope")
        state = materialize(state, "tilts")
        if state.filter(~converged).count() == 0:
            return state.select(*static_cols, "tilt")
        lower = F.when(words < target, tilt).otherwise(low)
        upper = F.when(words > target, tilt).otherwise(high)
        newton = tilt + F.log(F.try_divide(target, words)) * F.try_divide(
            words, "slope"
        )
        next_tilt = (
            F.when(converged, tilt)
            .when(newton.between(lower, upper), newton)
            .otherwise((lower + upper) / 2)
        )
        state = state.select(
            *static_cols,
            next_tilt.alias("tilt"),
            lower.alias("low"),
            upper.alias("high"),
        )
    raise ArithmeticError(
        f"the rates did not meet their targets in {MAX_NEWTON_STEPS} Newton steps"
    )


def _with_priority(
    doc_sizes: DataFrame, rules: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add `rate` and the Pareto sampling `priority`. Lower priorities round up first; integer rates get null."""
    with_rates = lookup_join(doc_sizes, rules, "group").withColumn(
        "rate", _rate(settings)
    )
    fraction = F.col("rate") - F.floor("rate")
    log_odds_ratio = (
        F.log("draw") - F.log1p(-F.col("draw")) - F.log(fraction) + F.log1p(-fraction)
    )
    return with_rates.withColumn("priority", F.when(fraction > 0, log_odds_ratio))


def _compute_cutoffs(
    doc_sizes: DataFrame, tilts: DataFrame, settings: MixSettings
) -> DataFrame:
    """Find the priority cutoff for rounding up that brings each source closest to its target.

    The running sum is computed over priority buckets (`band`) first, then only within the bucket that reaches the
    target. For a source of `n` documents, each window holds on the order of `sqrt(n)` rows.
    """
    bucket = F.floor(F.col("priority") * F.sqrt("documents") / 4)
    bucketed = _with_priority(doc_sizes, tilts, settings).withColumn("band", bucket)
    buckets = bucketed.groupBy("group", "target", "band").agg(
        F.sum(F.floor("rate") * F.col("size")).alias("certain"),
        F.sum(F.when(F.col("band").isNotNull(), F.col("size"))).alias("extra"),
    )
    source_window = Window.partitionBy("group")
    preceding_extra = F.sum("extra").over(source_window.orderBy("band")) - F.col(
        "extra"
    )
    buckets = buckets.withColumn(
        "lacking",
        F.col("target") - F.sum("certain").over(source_window) - preceding_extra,
    )
    below_target = buckets.filter(F.col("lacking") > 0).groupBy("group")
    boundary = materialize(
        below_target.agg(
            F.max("band").alias("band"), F.min("lacking").alias("lacking")
        ),
        "bands",
    )

    candidates = lookup_join(bucketed, boundary, ["group", "band"])
    candidates = candidates.groupBy("group", "lacking", "priority").agg(
        F.sum("size").alias("extra")
    )
    reduces_error = F.sum("extra").over(source_window.orderBy("priority")) - F.col(
        "extra"
    ) / 2 < F.col("lacking")
    cutoff = F.coalesce(
        F.max(
            F.when(F.col("helps"), F.struct("priority", F.lit(True).alias("included")))
        ),
        F.struct(F.min("priority").alias("priority"), F.lit(False).alias("included")),
    )
    return (
        candidates.withColumn("helps", reduces_error)
        .groupBy("group")
        .agg(cutoff.alias("cutoff"))
    )


def _with_copies(
    doc_sizes: DataFrame, rules: DataFrame, settings: MixSettings
) -> DataFrame:
    priority = F.col("priority")
    cutoff = F.col("cutoff")
    rounds_up = (priority < cutoff["priority"]) | (
        (priority == cutoff["priority"]) & cutoff["included"]
    )
    copies = F.floor("rate").cast("int") + F.when(rounds_up, 1).otherwise(0)
    return _with_priority(doc_sizes, rules, settings).withColumn("copies", copies)
