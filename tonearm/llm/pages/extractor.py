"""Train a CRF on labelled pages and use it to extract the main text from crawled pages."""

from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tonearm.llm.pages.blocks import extract_leaf_blocks
from tonearm.llm.pages.crf import Chain, ChainModel
from tonearm.llm.pages.features import (
    NUM_TRANSITION_TYPES,
    extract_block_features,
    get_transition_types,
)

MAX_TRAINING_PAGES = 2500

_CHAIN_SCHEMA = pa.schema(
    {
        "order": pa.int64(),
        "features": pa.list_(pa.list_(pa.string())),
        "steps": pa.list_(pa.int32()),
        "labels": pa.list_(pa.bool_()),
    }
)


@dataclass(frozen=True)
class MainTextExtractor:
    model: ChainModel

    @classmethod
    def fit(
        cls, labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
    ) -> "MainTextExtractor":
        """Train on the `max_pages` rows of `labelled_pages` (`html`, `text`) with the smallest hashes.

        `text` is the page's main text with one block per line; null in either column is treated as empty. Pages are
        parsed on the executors, and only the features of this bounded sample are collected to the driver for
        optimisation. A model trained on no blocks extracts nothing.
        """
        hashed = labelled_pages.select(
            "html", "text", F.xxhash64("html", "text").alias("order")
        )
        sample = hashed.orderBy("order").limit(max_pages)
        repartitioned = sample.repartition(
            labelled_pages.sparkSession.sparkContext.defaultParallelism
        )
        rows = sorted(
            repartitioned.mapInArrow(
                _build_chain_batches, from_arrow_schema(_CHAIN_SCHEMA)
            ).collect()
        )
        return cls(
            ChainModel.fit(
                [Chain(row.features, row.steps, row.labels) for row in rows],
                NUM_TRANSITION_TYPES,
            )
        )

    def main_text(self, html: Column | str) -> Column:
        """Return the blocks labelled as main text by Viterbi decoding of the whole page, in order, one per line.

        Character references are decoded, and whitespace within a block, including `<br>`, collapses to one space.
        A page that is null, empty or has no main text gives an empty string. Rows are processed independently.
        """

        @F.arrow_udf("string")
        def extract_batch(pages: pa.Array) -> pa.Array:
            return pa.array(
                (self.extract(page.as_py()) for page in pages),
                pa.string(),
                size=len(pages),
            )

        return extract_batch(F.make_valid_utf8(html))

    def extract(self, html: str | None) -> str:
        """Extract the main text of a single page. See `main_text`."""
        blocks = extract_leaf_blocks(html)
        labels = self.model.decode(
            extract_block_features(blocks), get_transition_types(blocks)
        )
        return "\n".join(block.text for block in compress(blocks, labels))


def build_labelled_chain(html: str | None, text: str | None) -> Chain:
    """Build a training sequence, labelling a page's blocks by aligning them with the lines of its main text."""
    blocks = extract_leaf_blocks(html)
    lines = [
        " ".join(line.split()) for line in (text or "").splitlines() if line.strip()
    ]
    labels = [False] * len(blocks)
    for start, _, size in SequenceMatcher(
        None, [block.text for block in blocks], lines, False
    ).get_matching_blocks():
        labels[start : start + size] = [True] * size
    return Chain(extract_block_features(blocks), get_transition_types(blocks), labels)


def _build_chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chains = [
            page | build_labelled_chain(page["html"], page["text"])._asdict()
            for page in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(chains, _CHAIN_SCHEMA)
