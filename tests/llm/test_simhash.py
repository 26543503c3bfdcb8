import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_rows,
    reference_connected_components,
    table,
)
from tests.support.compare import assert_same_rows, collect_rows
from tonearm.llm import simhash
from tonearm.llm.queries import simhash_duplicates
from tonearm.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
    probe_masks,
)

DOCS_SCHEMA = "doc_id long, text string"


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_query_matches_all_pairs_reference(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    }
    groups = reference_groups(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(simhash_duplicates(spark, sample_dir), expected)


def test_edge_case_rows_match_reference(spark):
    near_duplicates = [
        f"{generate_text(Random(1), 500)} {generate_text(Random(num_words), num_words)}"
        for num_words in range(2, 12)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "TWO\nWORDS",
                "É",
                "é",
                generate_text(Random(0), 70_000),
                *near_duplicates,
            ]
        )
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    assert len(set(reference_groups(fingerprints).values())) < len(
        set(fingerprints.values())
    )
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), group)
        for doc_id, group in reference_groups(fingerprints).items()
    ]
    docs = table(
        spark, [*texts.items(), (4, "x"), (None, "X"), (None, "no id")], DOCS_SCHEMA
    )
    extra_expected = [
        expected[4],
        (None, *expected[4][1:]),
        (None, to_signed_int64(reference_fingerprint("no id")), None),
    ]
    assert_same_rows(find_near_duplicate_groups(docs), expected + extra_expected)


@pytest.mark.parametrize(("piece_bytes", "length"), [(1, 1), (1, 3), (9, 5)])
def test_chunking_preserves_all_shingles(spark, monkeypatch, piece_bytes, length):
    monkeypatch.setattr(simhash, "_PIECE_BYTES", piece_bytes)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(Random(num_words), num_words) for num_words in range(12)),
    ]
    actual = table(spark, enumerate(texts), DOCS_SCHEMA).select(
        "doc_id", simhash.simhash("text", length)
    )
    assert_same_rows(
        actual,
        [
            (doc_id, to_signed_int64(reference_fingerprint(text, length)))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b c"),
        (1, "A b  c"),
        (1, "A b  c"),
        (None, "a b c"),
        (5, None),
        (6, ""),
        (7, "d"),
    ]
    docs = table(spark, rows, DOCS_SCHEMA)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [(1, "A b  c"), (5, None), (7, "d")]
    )


def test_empty_input(spark):
    assert drop_near_duplicates(table(spark, [], DOCS_SCHEMA)).count() == 0


@pytest.mark.parametrize("distance", range(8))
def test_pairs_within_hamming_distance_match_on_a_probe_mask(distance):
    masks = probe_masks(distance)
    for differing_bytes in combinations(range(8), distance):
        assert any(
            not mask & sum(1 << 8 * position for position in differing_bytes)
            for mask in masks
        )


@pytest.mark.parametrize("distance", [3, 7])
def test_tiling_skewed_buckets_preserves_connected_components(
    spark, without_broadcasts, distance
):
    rng = Random(distance)
    fingerprints = {
        0xF00D << 48 | rng.getrandbits(20 + 3 * distance) for _ in range(300)
    }
    for _ in range(150):
        base, flipped_bits = rng.getrandbits(64), rng.sample(
            range(64), rng.choice([distance, distance + 1])
        )
        fingerprints |= {base, base ^ sum(1 << bit for bit in flipped_bits)}
    nodes = {to_signed_int64(value): value for value in fingerprints}
    edges = link_fingerprints(
        table(spark, zip(nodes), "node long"), distance, tile_rows=128
    )
    assert reference_connected_components(
        nodes, collect_rows(edges)
    ) == reference_groups(nodes, distance)
