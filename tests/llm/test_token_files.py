import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, read_sample_rows, table
from tests.support.compare import assert_same_rows, collect_rows
from tonearm.llm.queries import WORD_TOKENIZER, token_file_contents
from tonearm.llm.token_files import (
    BATCH_IDS,
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tonearm.llm.word_encoder import resolve_tokenizer_path

DOCS_SCHEMA = "doc_id long, text string"


def reference_layout(
    rows: list[tuple[int | None, str | None]],
) -> list[tuple[int | None, int, list[int]]]:
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER)
    ).encode_batch_fast([text or "" for _, text in rows], add_special_tokens=False)
    token_ids = [[*encoding.ids, 2] for encoding in encodings]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, token_ids), initial=0),
            token_ids,
            strict=False,
        )
    )


def test_query_checksums_match_reference(spark, sample_dir):
    layout = reference_layout(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_sample_rows(sample_dir, "documents")
        )
    )
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, offset, ids in layout
    ]
    assert_same_rows(token_file_contents(spark, sample_dir), expected)


def test_edge_case_rows_round_trip_and_sequences_are_zero_copy(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "##! the end id inside",
        "1 " * (2 * BATCH_IDS),
        *(generate_text(Random(n), n) for n in range(90)),
    ]
    rows = [*enumerate(texts, -5), (500, "twice"), (500, "twice"), (None, "no id")]
    docs = table(spark, Random(0).sample(rows, len(rows)), DOCS_SCHEMA)
    output_dir = tmp_path / "token files"
    write_token_files(
        docs,
        str(output_dir),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        sequence_length=1000,
        shards=4,
    )
    # Simulate a partial shard file left by a lost executor.
    (output_dir / "shard-0000001-unfinished.arrows").write_bytes(b"cut off")
    layout = reference_layout(rows)
    assert (
        sorted(
            collect_rows(read_token_files(spark, str(output_dir))),
            key=lambda row: row[1],
        )
        == layout
    )

    sequences = TokenSequences(str(output_dir))
    allocated_before = pa.total_allocated_bytes()
    views = [sequences[i] for i in range(len(sequences))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert all(
        len(ids) == len(mask) == 1000 and not ids.flags.owndata for ids, mask in views
    )
    unpadded = np.concatenate([ids[np.array(mask)] for ids, mask in views])
    assert unpadded.tolist() == [token for *_, ids in layout for token in ids]
    assert len(sequences) <= len(unpadded) // 1000 + 4


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    args = (
        table(spark, [], DOCS_SCHEMA),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    write_token_files(*args)
    assert (
        read_token_files(spark, str(tmp_path)).count()
        == len(TokenSequences(str(tmp_path)))
        == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args)
