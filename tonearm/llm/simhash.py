"""SimHash near-duplicate detection using a byte-position inverted index with count filtering.

Two 64-bit fingerprints within Hamming distance `d` match in at least `8 - d` of their eight bytes. The index
maps each (position, byte) to a posting list of fingerprints. The lists are scanned to count matching bytes per
pair, and Hamming distance is computed only for candidate pairs with at least `8 - d` matches.

A single-byte posting list would hold 1/256 of the corpus, so Spark partitions the index by intersections of
posting lists, called probes, chosen so that any `8 - d` positions contain one. Each task then counts matches at
the remaining positions among the few fingerprints that share a probe. No pair within the distance is missed.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm.arrays import (
    split_at_word_boundaries,
    concat_ranges,
    batch_by_size,
    is_run_start,
    tally,
)
from tonearm.llm.components import LINKS_SCHEMA, UnionFind, with_component_id
from tonearm.llm.tiles import group_by_tile_pairs
from tonearm.operators.joins import lookup_join
from tonearm.operators.ranking import limit_per_group
from tonearm.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TILE_ROWS = 8192

_BYTES = 8
_PIECE_BYTES = 1 << 18
_TALLIED_AT_ONCE = 1 << 20


def simhash(text: Column | str, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every shingle of `shingle_size` words
    is hashed with XXH64, including duplicates; a shorter text is a single shingle. A fingerprint bit is set if
    it is set in more than half of the hashes. Null or blank texts have fingerprint 0. Very long texts are
    processed in chunks, without truncation.
    """
    if shingle_size < 1:
        raise ValueError("shingle_words must be positive")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = (item.as_py() or b"" for item in texts.cast(pa.large_binary()))
        return pa.array(
            [_fingerprint(item, shingle_size) for item in encoded], pa.int64()
        )

    return compute_fingerprints(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs` (`doc_id`, `text`).

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest `doc_id`
    in the connected component. Null and blank texts form one group. Duplicate rows are preserved. Null ids are
    skipped when choosing `component_id`, so it is null only if every id in the group is null. Extra columns are
    ignored, and empty input returns an empty result.
    """
    return _group_by_simhash(docs, shingle_size, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the smallest id in each `find_near_duplicate_groups` group."""
    order = [F.asc_nulls_last("doc_id"), "text_hash"]
    representatives = limit_per_group(
        _group_by_simhash(docs, shingle_size, max_distance), ["component_id"], order
    )
    id_hash = F.xxhash64("doc_id").alias("id_hash")
    keys = ["id_hash", "text_hash"]
    distinct_rows = limit_per_group(
        docs.select(id_hash, _text_hash(), F.struct("*").alias("row")), keys, keys
    )
    return distinct_rows.join(
        representatives.select(id_hash, "text_hash"), keys, "left_semi"
    ).select("row.*")


def link_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges that connect the distinct fingerprints in the `node` column into near-duplicate components.

    Each task emits a spanning forest of the pairs it finds. This gives the same components as emitting every
    pair within `max_distance`, while the edge count stays linear in the size of a near-duplicate cluster.
    """
    masks = probe_masks(max_distance)
    num_buckets = max(1, math.ceil(2 * len(masks) * nodes.count() / tile_rows))
    probes = nodes.select(
        "node", F.explode(F.lit(masks).cast("array<long>")).alias("mask")
    )
    bucket = F.pmod(
        F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask"))), F.lit(num_buckets)
    )
    tile_pairs = group_by_tile_pairs(
        probes.withColumn("bucket", bucket), "bucket", F.col("node"), tile_rows
    )
    return tile_pairs.applyInArrow(
        lambda key, table: _link_bucket(table, key[1] != key[2], max_distance),
        LINKS_SCHEMA,
    )


def probe_masks(max_distance: int) -> list[int]:
    """Return byte-position bit masks such that any pair within `max_distance` matches fully on at least one.

    Each probe has one position fewer than such a pair must share, which needs far fewer probes: 14 instead of 56
    for a distance of 3.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            f"max_distance must be 0 to {_BYTES - 1}, or close pairs need not share a byte"
        )
    min_shared_bytes = _BYTES - max_distance
    uncovered = [
        set(positions) for positions in combinations(range(_BYTES), min_shared_bytes)
    ]
    candidates = [
        set(positions)
        for positions in combinations(range(_BYTES), max(1, min_shared_bytes - 1))
    ]
    masks = []
    while uncovered:
        probe = max(candidates, key=partial(_count_covered_sets, uncovered))
        uncovered = [positions for positions in uncovered if not probe <= positions]
        masks.append(
            int.from_bytes(
                [255 * (pos in probe) for pos in range(_BYTES)], "little", signed=True
            )
        )
    return masks


def _count_covered_sets(position_sets: list[set[int]], probe: set[int]) -> int:
    return sum(probe <= positions for positions in position_sets)


def _text_hash() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return F.xxhash64("text").alias("text_hash")


def _group_by_simhash(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    hashed = materialize(
        docs.select(
            "doc_id", _text_hash(), simhash("text", shingle_size).alias("node")
        ),
        "printed",
    )
    nodes = materialize(
        hashed.groupBy("node").agg(F.min("doc_id").alias("first_id")), "fingerprints"
    )
    components = materialize(
        with_component_id(nodes, link_fingerprints(nodes, max_distance)), "groups"
    )
    return lookup_join(hashed, components, "node").withColumnRenamed(
        "node", "fingerprint"
    )


def _fingerprint(text: bytes, shingle_size: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_chunks(text, shingle_size):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(bit_counts > num_shingles // 2).view("<i8")[0])


def _iter_shingle_chunks(
    text: bytes, shingle_size: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield shingles by chunk, carrying trailing words across boundaries so that each is emitted exactly once."""
    words, num_words = [], 0
    for chunk in split_at_word_boundaries(text, _PIECE_BYTES):
        chunk_words = chunk.lower().split()
        words, num_words = words[
            max(0, len(words) - shingle_size + 1) :
        ] + chunk_words, num_words + len(chunk_words)
        yield zip(*(words[offset:] for offset in range(shingle_size)), strict=False)
    if 0 < num_words < shingle_size:
        yield [words]


def _link_bucket(table: pa.Table, is_cross_tile: bool, max_distance: int) -> pa.Table:
    nodes, masks, in_second_tile = (
        table[name].to_numpy() for name in ("node", "mask", "second")
    )
    probed_bytes = np.bitwise_count(masks.view(np.uint64)) // 8
    union_find = UnionFind(len(nodes))
    for left, right, extra_bytes in _count_shared_bytes(
        nodes, masks, in_second_tile if is_cross_tile else None
    ):
        is_candidate = probed_bytes[left] + extra_bytes >= _BYTES - max_distance
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
            <= max_distance
        )
        union_find.link(left[is_match], right[is_match])
    return pa.Table.from_batches([union_find.links_between(nodes)])


def _count_shared_bytes(
    nodes: np.ndarray, masks: np.ndarray, in_second_tile: np.ndarray | None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row pairs that match on their probe, with the number of matching bytes outside the probe.

    If `in_second_tile` is given, only cross-tile pairs are included. Pairs are yielded in batches of bounded size.
    """
    num_rows = len(nodes)
    order = np.lexsort((nodes & masks, masks))
    probe_ids = np.empty(num_rows, np.int64)
    probe_ids[order] = np.cumsum(
        is_run_start(masks[order]) | is_run_start((nodes & masks)[order])
    )

    # Also index the first byte of the probe, so that pairs with no other matching bytes are still found.
    in_probe = masks.astype("<i8").view(np.uint8).reshape(num_rows, _BYTES) > 0
    rows, positions = np.nonzero(
        ~in_probe | (np.arange(_BYTES) == in_probe.argmax(1)[:, None])
    )
    values = (
        nodes.astype("<i8").view(np.uint8).reshape(num_rows, _BYTES)[rows, positions]
    )
    is_second = (
        np.zeros(len(rows), bool) if in_second_tile is None else in_second_tile[rows]
    )
    terms = ((probe_ids[rows] * _BYTES + positions) * 256 + values) * 2
    postings = np.sort((terms + is_second) * num_rows + rows)

    # Within a tile, pair each row with later rows in its posting lists; across tiles, with the second tile's rows.
    starts = np.searchsorted(
        postings,
        (
            terms * num_rows + rows + 1
            if in_second_tile is None
            else (terms + 1) * num_rows
        ),
    )
    lengths = np.where(
        is_second, 0, np.searchsorted(postings, (terms + 2) * num_rows) - starts
    )
    posting_rows = postings % num_rows
    for batch in batch_by_size(
        np.bincount(rows, lengths, num_rows).astype(np.int64), _TALLIED_AT_ONCE
    ):
        term_slice = slice(*np.searchsorted(rows, [batch.start, batch.stop]))
        matched_rows = posting_rows[
            concat_ranges(starts[term_slice], lengths[term_slice])
        ]
        pairs, counts = tally(
            np.repeat(rows[term_slice], lengths[term_slice]) * num_rows + matched_rows
        )
        yield pairs // num_rows, pairs % num_rows, counts - 1
