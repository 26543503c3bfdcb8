"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. A trigram binds its letters by multiplying their vectors,
each rotated by its position. A text bundles its trigrams by summing them, and a language prototype bundles its
training texts. Each text is assigned the language whose prototype has the highest cosine similarity.

Letters are lower-cased, and any run of non-letters is one word separator. A trigram that occurs `n` times in a
text has weight `1 + floor(log2(n))`, so repeated boilerplate does not dominate. All sums are integers, which
makes the result independent of partitioning.
"""

import hashlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm.arrays import sizes_to_offsets, is_run_start, tally_chunks, batch_texts
from tonearm.operators.matrices import reduce_batches

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2048

# Unrelated 2,048-dimensional vectors, e.g. from text in an unknown script, rarely reach this cosine similarity.
CHANCE_SCORE = 0.05

_GAP = ord(" ")
# Limits a batch to 256 texts, so a text index and a trigram code over any alphabet fit in one int64.
_RUN_BYTES, _TEXT_COST = 1 << 20, 1 << 12
_CHARACTERS_AT_ONCE = 1 << 20
_TRIGRAMS_AT_ONCE = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """Language classifier with one row of `prototypes` per entry in `languages`, which is sorted ascending."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = DIMENSIONS) -> "LanguageProfiles":
        """Fit language prototypes to `docs` (`text`, `lang`) in one pass, counting duplicate rows every time.

        Rows with a null `lang` or no letters do not contribute, and other columns are ignored.
        """
        if dimensions < 8 or dimensions % 8:
            raise ValueError("dimensions must be a positive multiple of 8")
        labelled = docs.select(F.make_valid_utf8("text").alias("text"), "lang").filter(
            F.col("lang").isNotNull()
        )
        languages = sorted(
            row.lang
            for row in labelled.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        if not languages:
            return cls((), np.zeros((0, dimensions)))

        def bundle_by_language(batch: pa.RecordBatch) -> np.ndarray:
            sums = np.zeros((len(languages), dimensions))
            lang_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for batch_slice in batch_texts(batch["text"], _RUN_BYTES, _TEXT_COST):
                batch_langs, group_ids = np.unique(
                    lang_indices[batch_slice], return_inverse=True
                )
                trigrams = _count_trigrams(batch["text"][batch_slice])
                sums[batch_langs] += _bundle_trigrams(
                    trigrams._replace(owners=group_ids[trigrams.owners]),
                    len(batch_langs),
                    dimensions,
                )
            return sums

        prototypes = reduce_batches(
            labelled, bundle_by_language, np.zeros((len(languages), dimensions))
        )
        is_fitted = prototypes.any(axis=1)
        return cls(
            tuple(
                lang
                for lang, fitted in zip(languages, is_fitted, strict=True)
                if fitted
            ),
            prototypes[is_fitted],
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted `lang` and its `score`, the text's cosine similarity floored at 0.

        Ties go to the first language. The result is `und` with score 0 if the text is null or has no letters,
        or if no language was fitted. Long texts are processed in chunks without truncation. Invalid UTF-8
        bytes are treated as non-letters.
        """

        @F.arrow_udf("lang string, score double")
        def identify_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._identify(texts[rows])
                    for rows in batch_texts(texts, _RUN_BYTES, _TEXT_COST)
                ]
            )

        return identify_batch(F.make_valid_utf8(text))

    def keep_identified(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = CHANCE_SCORE,
    ) -> DataFrame:
        """Filter `docs` to rows whose `text` is identified as one of `languages` with at least `min_score`.

        `languages` defaults to all fitted languages. If no language was fitted, all rows are returned.
        """
        if not self.languages:
            return docs
        prediction = self.identify("text")
        allowed_languages = list(self.languages if languages is None else languages)
        return docs.filter(
            prediction["lang"].isin(allowed_languages)
            & (prediction["score"] >= min_score)
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        vectors = text_vectors(texts, self.prototypes.shape[1])
        norms = np.linalg.norm(vectors, axis=1)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            is_nonzero = norms > 0
            dot_products = vectors[is_nonzero] @ self.prototypes.T
            cosines = dot_products / np.outer(
                norms[is_nonzero], np.linalg.norm(self.prototypes, axis=1)
            )
            labels[is_nonzero] = np.array(self.languages, object)[cosines.argmax(1)]
            scores[is_nonzero] = cosines.max(1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )


def text_vectors(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return the hypervector of each text in a small batch. Texts with no letters get the zero vector."""
    return _bundle_trigrams(_count_trigrams(texts), len(texts), dimensions)


def letter_vector(letter: str, dimensions: int) -> np.ndarray:
    """Return the random vector of a letter or the space separator. It is hash-derived, so it needs no storage."""
    bits = np.unpackbits(
        np.frombuffer(
            hashlib.shake_128(letter.encode()).digest(dimensions // 8), np.uint8
        )
    )
    return 1 - 2 * bits.astype(np.int8)


class _Trigrams(NamedTuple):
    """Weights per trigram and owner (text or language), sorted by code: three digits in base `len(alphabet)`."""

    alphabet: list[str]
    codes: np.ndarray
    owners: np.ndarray
    weights: np.ndarray


def _count_trigrams(texts: pa.Array) -> _Trigrams:
    strings = [text or "" for text in texts.to_pylist()]
    joined = " ".join(["", *strings, " "])
    offsets = sizes_to_offsets([len(text) + 1 for text in strings])

    def iter_chunks() -> Iterator[tuple[int, np.ndarray]]:
        """Yield each chunk's start offset and code points, with one character of context on either side."""
        for start in range(0, offsets[-1], _CHARACTERS_AT_ONCE):
            yield start, np.frombuffer(
                joined[start : start + _CHARACTERS_AT_ONCE + 2].encode("utf-32-le"),
                "<u4",
            )

    charset = np.unique(
        np.concatenate(
            [
                np.flatnonzero(np.bincount(code_points))
                for _, code_points in iter_chunks()
            ]
        )
    )
    normalized = [
        ord(char.lower()[0]) if char.isalpha() else _GAP
        for char in map(chr, charset.tolist())
    ]
    # The separator sorts before every letter, so its digit is 0.
    alphabet, charset_digits = np.unique(normalized, return_inverse=True)
    digit_lookup = np.zeros(charset[-1] + 1, np.int64)
    digit_lookup[charset] = charset_digits

    def compute_trigram_keys(start: int, code_points: np.ndarray) -> np.ndarray:
        digits = digit_lookup[code_points]
        text_indices = np.repeat(
            np.arange(len(texts)),
            np.diff(offsets.clip(start, start + _CHARACTERS_AT_ONCE)),
        )
        # Trigrams are centred on a letter, so none crosses a separator into another word or text.
        codes = (digits[:-2] * len(alphabet) + digits[1:-1]) * len(alphabet) + digits[
            2:
        ]
        return (codes * len(texts) + text_indices)[digits[1:-1] > 0]

    keys, counts = tally_chunks(starmap(compute_trigram_keys, iter_chunks()))
    return _Trigrams(
        list(map(chr, alphabet.tolist())),
        *np.divmod(keys, len(texts)),
        np.frexp(counts)[1],
    )


def _bundle_trigrams(
    trigrams: _Trigrams, owner_count: int, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of trigram vectors for each owner (text or language)."""
    # Encoding -1 as a set bit turns element-wise multiplication into XOR.
    signs = np.array(
        [letter_vector(letter, dimensions) < 0 for letter in trigrams.alphabet]
    )
    first, middle, last = (
        np.packbits(np.roll(signs, shift, axis=1), axis=1) for shift in (2, 1, 0)
    )
    base = len(signs)
    is_new = is_run_start(trigrams.codes)
    columns = np.cumsum(is_new) - 1
    distinct_codes = trigrams.codes[is_new]
    negative_sums = np.zeros((owner_count, dimensions))
    for start in range(0, len(distinct_codes), _TRIGRAMS_AT_ONCE):
        codes = distinct_codes[start : start + _TRIGRAMS_AT_ONCE]
        trigram_bits = (
            first[codes // base**2] ^ middle[codes // base % base] ^ last[codes % base]
        )
        batch_slice = slice(*np.searchsorted(columns, [start, start + len(codes)]))
        flat_indices = (
            trigrams.owners[batch_slice] * len(codes) + columns[batch_slice] - start
        )
        weights = np.bincount(
            flat_indices, trigrams.weights[batch_slice], owner_count * len(codes)
        ).astype(np.float32)
        negative_sums += weights.reshape(owner_count, -1) @ np.unpackbits(
            trigram_bits, axis=1
        ).astype(np.float32)
    return (
        np.bincount(trigrams.owners, trigrams.weights, owner_count)[:, None]
        - 2 * negative_sums
    )
