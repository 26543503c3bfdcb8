import hashlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, read_sample_rows, table
from tests.support.compare import assert_same_rows, collect_rows
from tonearm.llm import chunked_bpe
from tonearm.llm.arrays import Ragged
from tonearm.llm.chunked_bpe import (
    ByteVocabulary,
    find_chunk_boundaries,
    decode_ids,
    encode_documents,
    with_shared_chunks,
)
from tonearm.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tonearm.llm.word_encoder import WordEncoder, resolve_tokenizer_path

DOCS_SCHEMA = "doc_id long, text string"
FRAGMENTS = [
    *"    \n\t\xa0aAsz'.,=<|>1é語🙂\N{COMBINING ACUTE ACCENT}\N{EM SPACE}",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def encoder(request) -> WordEncoder:
    return WordEncoder(resolve_tokenizer_path(request.param))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_by_words(encoder: WordEncoder, texts: list[str]) -> list[list[int]]:
    return [
        ids.tolist()
        for ids in encoder.encode(Ragged.of_texts(pa.array(texts, pa.string()))).items()
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=9),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_by_words(encoder, texts) == [
        reference_token_ids(encoder.tokenizer, text) for text in texts
    ]


def test_falls_back_to_full_text_when_splitting_changes_tokens(path, tmp_path):
    prefix_tokenizer = Tokenizer.from_file(path)
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    prefix_tokenizer.save(str(tmp_path / "spaced.json"))
    assert encode_by_words(
        WordEncoder(str(tmp_path / "spaced.json")), ["one, two."]
    ) == [reference_token_ids(prefix_tokenizer, "one, two.")]


@pytest.mark.parametrize("word_bytes", [5, 400])
def test_encoder_cache_memory_is_bounded(path, tokenizer, word_bytes):
    encoder = WordEncoder(path, chunked_bpe.MAX_CACHED_WORDS)
    rng = np.random.default_rng(0)
    baseline_bytes = pa.total_allocated_bytes()
    for _ in range(6):
        # Generate synthetic text from random letters so that almost every word is unique.
        letters = rng.integers(ord("a"), ord("z") + 1, 500_000, np.uint8)
        letters[::word_bytes] = ord(" ")
        text = letters.tobytes().decode()
        ids = encode_by_words(encoder, [text])
        assert pa.total_allocated_bytes() - baseline_bytes < 6_000_000
    assert ids == [reference_token_ids(tokenizer, text)]


def test_chunk_boundaries_are_content_defined():
    def get_chunks(text: str) -> set[bytes]:
        texts = Ragged.of_texts(pa.array([text]))
        return {
            bytes(chunk)
            for chunk in Ragged(texts.values, find_chunk_boundaries(texts, 128)).items()
        }

    passage = generate_text(Random(0), 3000)
    shared_chunks = get_chunks(f"Before. {passage}") & get_chunks(
        f"{generate_text(Random(1), 77)} {passage} After."
    )
    assert len(shared_chunks) > 50 and sum(map(len, shared_chunks)) > 0.95 * len(
        passage.encode()
    )


@pytest.mark.parametrize("chunk_bytes", [24, 512])
def test_chunked_encoding_matches_full_text_encoding(
    spark, without_broadcasts, path, tokenizer, chunk_bytes
):
    rng = Random(chunk_bytes)
    passages = ["".join(rng.choices(FRAGMENTS, k=900)) for _ in range(8)]
    passages += [
        generate_text(rng, 400),
        generate_text(rng, 300).replace(" ", ""),
        *filter(None, EDGE_CASE_TEXTS),
    ]
    texts = [
        "".join(part[rng.randrange(9) :] for part in rng.choices(passages, k=4))
        for _ in range(80)
    ]
    rows = [
        *enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *[texts[0]] * 60,
                generate_text(rng, 20_000) * 2,
            ]
        )
    ]
    rows += [rows[1], (2, texts[3]), (None, texts[4]), (None, None)]
    encoded = encode_documents(table(spark, rows, DOCS_SCHEMA), path, chunk_bytes)
    expected = [
        (doc_id, reference_token_ids(tokenizer, text), text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(
        encoded.withColumn("decoded", decode_ids("token_ids", path)), expected
    )


def test_duplicate_rows_reuse_each_chunk_once_without_task_skew(
    spark, configure, without_broadcasts
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    passage = generate_text(Random(0), 200)
    docs = spark.range(0, 800, 1, 16).select(
        F.least("id", F.lit(1)).alias("doc_id"), F.lit(passage).alias("text")
    )
    rows = (
        with_shared_chunks(docs, lambda chunk: chunk, 64)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [b"".join(chunk.ids for chunk in row.reused) for row in rows] == [
        passage.encode()
    ] * 800
    assert max(Counter(row.task for row in rows).values()) <= 800 / 2


def test_decoding_invalid_id_sequences_matches_tokenizer(spark, path, tokenizer):
    rng = Random(0)
    sequences = [
        [],
        [50256, 99_999, 13],
        *(rng.choices(range(90, 260), k=8) for _ in range(300)),
    ]
    decoded = table(spark, zip([None, *sequences]), "ids array<int>").select(
        decode_ids("ids", path)
    )
    assert collect_rows(decoded) == [
        ("",),
        *((tokenizer.decode(ids, skip_special_tokens=False),) for ids in sequences),
    ]


def test_query_digests(spark, sample_dir, tokenizer):
    expected = []
    for row in read_sample_rows(sample_dir, "documents"):
        ids = reference_token_ids(tokenizer, row["text"])
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(bpe_round_trip(spark, sample_dir), expected)


def test_empty_input(spark, path):
    assert encode_documents(table(spark, [], DOCS_SCHEMA), path).count() == 0


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteVocabulary(resolve_tokenizer_path(WORD_TOKENIZER))
