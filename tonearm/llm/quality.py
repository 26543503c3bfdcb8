"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Each task trains
on one shard of the examples, and the weights are averaged across shards.

Features are n-grams of words (split on ASCII whitespace) and of word shapes. A shape encodes how a word begins
and ends and whether it repeats the previous word, which lets the model detect all-caps text, symbol sequences
and repetition in out-of-vocabulary words. Each feature value is the square root of its relative frequency among
the text's n-grams, so feature vectors have unit L2 norm regardless of text length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm.arrays import (
    Ragged,
    split_at_word_boundaries,
    tally_chunks,
    batch_texts,
)
from tonearm.operators.ranking import limit_per_group
from tonearm.sources.scratch import materialize

THRESHOLD = 0.7

_RUN_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Weights are summed as integer multiples of this unit (fixed point), so the sum is independent of shard order.
_WEIGHT_UNIT = 2.0**-30


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters. Training uses at most `max_examples` labelled documents, chosen by smallest id hash."""

    longest_ngram: int = 2
    feature_bits: int = 20
    max_examples: int = 20_000
    shard_examples: int = 2_500
    epochs: int = 6
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format with one row per text, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class Ftrl:
    """Follow-the-regularised-leader optimiser state, from which the weights are computed in closed form."""

    def __init__(self, size: int, settings: QualitySettings):
        self._settings = settings
        self._sums = np.zeros(size)
        self._squares = np.zeros(size)

    def weights(self, columns: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self._sums[columns]
        settings = self._settings
        denominator = (
            settings.beta + np.sqrt(self._squares[columns])
        ) / settings.alpha + settings.l2
        return (sums.clip(-settings.l1, settings.l1) - sums) / denominator

    def update(self, columns: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(columns)
        sum_sq = self._squares[columns]
        gradient = (_sigmoid(weights @ values) - label) * values
        new_sum_sq = sum_sq + np.square(gradient)
        self._sums[columns] += (
            gradient
            - (np.sqrt(new_sum_sq) - np.sqrt(sum_sq)) / self._settings.alpha * weights
        )
        self._squares[columns] = new_sum_sq


@dataclass(frozen=True)
class QualityModel:
    """A sparse model of non-zero `weights` indexed by `columns`. The column after the last feature holds the bias."""

    settings: QualitySettings
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, settings: QualitySettings | None = None
    ) -> "QualityModel":
        """Train on the `docs` (`doc_id`, `text`) that are labelled 0 or 1 in `labels` (`doc_id`, `quality`).

        Null ids, other label values, unmatched labels and extra columns are ignored. Examples are deduplicated by
        id, keeping the minimum label. The result does not depend on row order or partitioning.
        """
        settings = settings or QualitySettings()
        valid_labels = labels.filter(F.col("quality").isin(0, 1)).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        doc_labels = valid_labels.groupBy("doc_id").agg(
            F.min("quality").cast("int").alias("label")
        )
        sample = materialize(
            doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
                settings.max_examples
            ),
            "labels",
        )
        num_shards = max(1, math.ceil(sample.count() / settings.shard_examples))

        labelled_docs = docs.select("doc_id", "text").join(
            F.broadcast(sample), "doc_id"
        )
        examples = limit_per_group(labelled_docs, ["doc_id"], [F.xxhash64("text")])
        examples = examples.select(
            "text", "label", F.xxhash64(F.lit("order"), "doc_id").alias("order")
        )
        shard_weights = examples.groupBy(
            F.pmod("order", F.lit(num_shards))
        ).applyInArrow(lambda shard: _train(shard, settings), "column int, units long")
        totals = (
            shard_weights.groupBy("column")
            .agg(F.sum("units").alias("units"))
            .toArrow()
            .sort_by("column")
        )
        return cls(
            settings,
            totals["column"].to_numpy(),
            totals["units"].to_numpy() * _WEIGHT_UNIT / num_shards,
        )

    def score(self, text: Column | str) -> Column:
        """Return the predicted probability of label 1, computed over the full text.

        Null or blank texts are scored by the bias alone, and very long texts are processed in chunks. A model
        trained on no examples returns 0.5.
        """
        settings = self.settings
        model_columns = self.columns
        model_weights = self.weights

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            weights = np.zeros((1 << settings.feature_bits) + 1)
            margins = np.zeros(len(texts))
            weights[model_columns] = model_weights
            for batch in batch_texts(texts, _RUN_BYTES):
                rows, columns, values = hash_ngrams(texts[batch], settings)
                margins[batch] = np.bincount(
                    rows, weights[columns] * values, batch.stop - batch.start
                )
            return pa.array(_sigmoid(margins + weights[-1]))

        return score_texts(text)

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter `docs` to rows scoring at least `threshold`. A model trained on no examples keeps all rows."""
        return (
            docs.filter(self.score("text") >= threshold) if len(self.columns) else docs
        )


def hash_ngrams(texts: pa.Array, settings: QualitySettings) -> SparseFeatures:
    """Compute hashed n-gram features for a small batch of texts, or for a single text of any length."""
    key_chunks = (
        _iter_chunk_keys(texts[0], settings)
        if len(texts) == 1
        else iter([_ngram_keys(texts, settings)])
    )
    unique_keys, counts = tally_chunks(key_chunks)
    rows = unique_keys >> settings.feature_bits
    columns = unique_keys & ((1 << settings.feature_bits) - 1)
    return SparseFeatures(
        rows, columns, np.sqrt(counts / np.bincount(rows, counts)[rows])
    )


def _iter_chunk_keys(
    text: pa.Scalar, settings: QualitySettings
) -> Iterator[np.ndarray]:
    """Yield a text's n-gram keys by chunk, carrying over trailing words for n-grams that span a chunk boundary."""
    context: list[bytes] = []
    for chunk in split_at_word_boundaries(
        text.cast(pa.large_binary()).as_py() or b"", _RUN_BYTES
    ):
        words = b" ".join([*context, chunk])
        yield _ngram_keys(
            pa.array([words], pa.binary()).view(pa.string()), settings, len(context)
        )
        context = words.rsplit(None, settings.longest_ngram)[-settings.longest_ngram :]


def _ngram_keys(
    texts: pa.Array, settings: QualitySettings, context_words: int = 0
) -> np.ndarray:
    """Return a packed (row, column) key for each n-gram that ends after the first `context_words` words."""
    word_lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    is_word = pc.not_equal(word_lists.flatten(), "")
    rows = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    words = (
        word_lists.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    )
    word_ids = words.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    shapes = _word_shapes(Ragged.of_texts(words.dictionary))[word_ids] << np.uint64(1)
    shapes[1:] |= (word_ids[1:] == word_ids[:-1]) & (rows[1:] == rows[:-1])

    keys, row_keys = [], rows << settings.feature_bits
    for tokens in (hashes[word_ids], shapes):
        ngrams = np.ones(len(tokens), np.uint64)
        for offset in range(settings.longest_ngram):
            count = max(0, len(tokens) - offset)
            ngrams = (
                ngrams[:count] ^ (ngrams[:count] >> np.uint64(32)) ^ tokens[offset:]
            ) * _MULTIPLIER
            columns = (ngrams >> np.uint64(64 - settings.feature_bits)).view(np.int64)
            keys.append(
                (row_keys[:count] | columns)[rows[:count] == rows[offset:]][
                    max(0, context_words - offset) :
                ]
            )
    return np.concatenate(keys)


def _word_shapes(words: Ragged) -> np.ndarray:
    """Encode each word's first and last two bytes by class: lowercase/non-ASCII, uppercase, digit or literal byte."""
    classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    classes[128:] = ord("a")
    starts = words.offsets[:-1]
    ends = words.offsets[1:] - 1
    first, second_last, last = (
        classes[words.values[idx]]
        for idx in (starts, np.maximum(starts, ends - 1), ends)
    )
    return first << np.uint64(16) | second_last << np.uint64(8) | last


def _iter_examples(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature columns and values of each text, with the constant bias feature appended."""
    bias_column = np.int32(1 << settings.feature_bits)
    for batch in batch_texts(texts, _RUN_BYTES):
        rows, columns, values = hash_ngrams(texts[batch], settings)
        row_splits = np.searchsorted(rows, np.arange(1, batch.stop - batch.start))
        for row_columns, row_values in zip(
            np.split(columns, row_splits), np.split(values, row_splits), strict=True
        ):
            yield np.append(row_columns.astype(np.int32), bias_column), np.append(
                row_values, 1
            ).astype(np.float32)


def _train(shard: pa.Table, settings: QualitySettings) -> pa.Table:
    shard = shard.sort_by("order")
    examples = list(_iter_examples(shard["text"].combine_chunks(), settings))
    labels = shard["label"].to_pylist()
    learner = Ftrl((1 << settings.feature_bits) + 1, settings)
    for epoch in range(settings.epochs):
        for i in np.random.default_rng(epoch).permutation(len(labels)):
            learner.update(*examples[i], labels[i])
    fixed_point_weights = np.rint(learner.weights() / _WEIGHT_UNIT).astype(np.int64)
    columns = np.flatnonzero(fixed_point_weights).astype(np.int32)
    return pa.table({"column": columns, "units": fixed_point_weights[columns]})


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
