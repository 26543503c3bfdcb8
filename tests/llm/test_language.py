import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, read_sample_rows, table
from tests.support.compare import collect_rows
from tonearm.llm import language
from tonearm.llm.language import LanguageProfiles, letter_vector, text_vectors
from tonearm.llm.queries import document_languages

DOCS_SCHEMA = "text string, lang string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ren"],
    "bb": ["str", "üch", "ng", "ei"],
    "cc": ["да", "ми", "ро", "ст"],
}
TRAINING_ROWS = [
    (generate_text(Random(seed), 40, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(5)
]


def reference_text_vector(text: str | None, dimensions: int) -> np.ndarray:
    letters = "".join(
        letter.lower()[0] if letter.isalpha() else " " for letter in text or ""
    )
    trigrams = Counter(
        gram
        for word in letters.split()
        for gram in re.findall("(?=(...))", f" {word} ")
    )
    total = np.zeros(dimensions)
    for trigram, count in trigrams.items():
        rotated = [
            np.roll(letter_vector(letter, dimensions), 2 - position)
            for position, letter in enumerate(trigram)
        ]
        total += count.bit_length() * np.prod(rotated, axis=0)
    return total


@pytest.mark.parametrize("piece_length", [7, 1000, 1 << 20])
def test_text_vectors_match_reference_trigram_encoding(monkeypatch, piece_length):
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", piece_length)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(Random(0), 3000, list("abcdefghijklmnopq")),
    ]
    assert np.array_equal(
        text_vectors(pa.array(texts), 64),
        [reference_text_vector(text, 64) for text in texts],
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    predictions = collect_rows(document_languages(spark, sample_dir))
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert len(predictions) == len(labels) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert len(is_correct) > len(labels) / 5 and np.mean(is_correct) >= 0.97


def test_edge_case_rows(spark):
    profiles = LanguageProfiles.fit(
        table(
            spark,
            [*TRAINING_ROWS, (None, "dd"), ("12", "dd"), ("xyz", None)],
            DOCS_SCHEMA,
        )
    )
    assert profiles.languages == ("aa", "bb", "cc")
    mixed_text = (
        generate_text(Random(1), 5, SYLLABLES["aa"])
        + " 1" * 600_000
        + generate_text(Random(2), 300, SYLLABLES["cc"])
    )
    docs = table(
        spark,
        [(text, None) for text in [*EDGE_CASE_TEXTS, "STRÜCH", "STRÜCH", mixed_text]],
        DOCS_SCHEMA,
    )
    predictions = {
        text: prediction
        for text, prediction in collect_rows(
            docs.select("text", profiles.identify("text"))
        )
    }
    texts_with_letters = [
        text for text in predictions if any(map(str.isalpha, text or ""))
    ]
    assert all(
        (predictions[text] == {"lang": "und", "score": 0.0})
        != (text in texts_with_letters)
        for text in predictions
    )
    assert (predictions["STRÜCH"]["lang"], predictions[mixed_text]["lang"]) == (
        "bb",
        "cc",
    )
    assert (
        profiles.keep_identified(docs, min_score=0).count()
        == len(texts_with_letters) + 1
    )
    assert profiles.keep_identified(docs.filter("text LIKE '日本語%'")).count() == 0
    assert collect_rows(profiles.keep_identified(docs, ["bb"], 0.3)) == collect_rows(
        docs.filter("text = 'STRÜCH'")
    )


def test_invalid_utf8_bytes_are_word_separators(spark):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    corrupt_docs = table(
        spark, [(b"kalo\xffmi", "aa"), (b"\xc3", "bb")], "text binary, lang string"
    )
    docs = corrupt_docs.withColumn("text", corrupt_docs.text.cast("string"))
    profiles = LanguageProfiles.fit(docs)
    assert np.array_equal(
        profiles.prototypes, [reference_text_vector("kalo mi", language.DIMENSIONS)]
    )
    assert collect_rows(docs.select(profiles.identify("text")["lang"])) == [
        ("aa",),
        ("und",),
    ]


def test_ties_break_alphabetically_regardless_of_partitioning(spark):
    docs = table(
        spark, [("same words", "zz"), ("same words", "yy"), *TRAINING_ROWS], DOCS_SCHEMA
    )
    profiles = LanguageProfiles.fit(docs)
    assert np.array_equal(
        profiles.prototypes, LanguageProfiles.fit(docs.repartition(5)).prototypes
    )
    assert (
        docs.filter("lang = 'zz'").select(profiles.identify("text")["lang"]).first()[0]
        == "yy"
    )


def test_empty_input(spark):
    empty_docs = table(spark, [], DOCS_SCHEMA)
    docs = table(spark, TRAINING_ROWS, DOCS_SCHEMA)
    empty_profiles = LanguageProfiles.fit(empty_docs)
    assert set(collect_rows(docs.select(empty_profiles.identify("text")["lang"]))) == {
        ("und",)
    }
    assert empty_profiles.keep_identified(docs).count() == len(TRAINING_ROWS)
    assert LanguageProfiles.fit(docs).keep_identified(empty_docs).count() == 0
